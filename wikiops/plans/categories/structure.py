"""Category graph analysis: member counts, descendants and cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wikiops.conventions import CATEGORY, CONTAINER_CATEGORIES, DRAFT
from wikiops.operators.categories import (
    count_members,
    page_memberships,
    subcategory_links,
)
from wikiops.operators.graph.components import cyclic_components
from wikiops.operators.graph.reach import compute_reachability
from wikiops.operators.graph.rollup import sum_per_root
from wikiops.operators.pages import filter_pages
from wikiops.operators.tuning import prepare_for_skew_join
from wikiops.scratch import materialize
from wikiops.sources.snapshot import Source, open_snapshot


def category_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Count every category's direct members by type, even if it has no members or no page.

    Returns ``category``, ``has_page``, ``members``, ``page_members``, ``subcats``, ``files``,
    ``drafts`` and ``vanished`` (the number of members whose page no longer exists).
    """
    wiki = open_snapshot(spark, source)
    counts = (
        wiki.categorylinks.join(wiki.page, expr("cl_from = page_id"), "left")
        .groupBy(col("cl_to").alias("category"))
        .agg(
            expr("count(*) AS members"),
            expr("count_if(cl_type = 'page') AS page_members"),
            expr("count_if(cl_type = 'subcat') AS subcats"),
            expr("count_if(cl_type = 'file') AS files"),
            expr(f"count_if(page_namespace = {DRAFT}) AS drafts"),
            expr("count_if(page_id IS NULL) AS vanished"),
        )
    )
    pages = filter_pages(wiki.page, [CATEGORY])
    categories_with_page = pages.selectExpr(
        "page_title AS category", "true AS has_page"
    ).distinct()
    return categories_with_page.join(counts, "category", "full").fillna(0).fillna(False)


def container_category_descendants(spark: SparkSession, source: Source) -> DataFrame:
    """Compute subtree statistics for each container category, counting each descendant once.

    Returns ``category``, the number of ``subcategories``, their maximum ``depth``, and page counts
    for the category itself (``direct_pages``) and for its entire subtree (``tree_pages``).
    """
    wiki = open_snapshot(spark, source)
    links = subcategory_links(wiki.page, wiki.categorylinks)
    edges = materialize(links.selectExpr("parent AS src", "child AS dst"))
    containers = (
        edges.filter(col("src") == CONTAINER_CATEGORIES).select("dst").distinct()
    )
    reachability = compute_reachability(edges, containers)
    memberships = page_memberships(wiki.categorylinks)
    members = memberships.selectExpr(
        "cl_to AS node", "cl_from AS member", "1L AS tree_pages"
    )
    class_sizes = reachability.classes.groupBy(col("class").alias("node")).count()
    subcategory_counts = (
        reachability.closure.join(prepare_for_skew_join(class_sizes), "node")
        .groupBy(col("root").alias("class"))
        .agg(expr("sum(count) - 1 AS subcategories"))
    )
    return (
        sum_per_root(reachability, members, ["tree_pages"])
        .join(prepare_for_skew_join(subcategory_counts), "class")
        .join(count_members(memberships).toDF("root", "direct_pages"), "root", "left")
        .fillna(0)
        .selectExpr(
            "root AS category", "subcategories", "depth", "direct_pages", "tree_pages"
        )
    )


def category_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find the categories that contain themselves, directly or transitively.

    Returns ``page_id`` and ``category``, with the ``cycle_id`` (smallest page id) and
    ``cycle_size`` of the category's strongly connected component.
    """
    wiki = open_snapshot(spark, source)
    categories = filter_pages(wiki.page, [CATEGORY]).select("page_id", "page_title")
    edges = (
        subcategory_links(wiki.page, wiki.categorylinks)
        .join(categories, expr("parent = page_title"))
        .selectExpr("child_id AS src", "page_id AS dst")
    )
    cycles = cyclic_components(edges).toDF("page_id", "cycle_id", "cycle_size")
    return categories.toDF("page_id", "category").join(cycles, "page_id")
