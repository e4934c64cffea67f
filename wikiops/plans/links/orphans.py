"""Detect orphaned articles, check orphan tags and suggest sources of incoming links."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    when,
)

from wikiops.conventions import MAIN, ORPHANS
from wikiops.operators.categories import category_members, flag_members
from wikiops.operators.links import article_links, links_to, filter_edges_by_source
from wikiops.operators.lookups import keep_listed, shared_items
from wikiops.operators.pages import articles, filter_pages
from wikiops.operators.pruning import bloom_filter
from wikiops.plans.reports.ranked import MIN_LINKS
from wikiops.scratch import materialize
from wikiops.sources.snapshot import Snapshot, Source, open_snapshot


def _get_tagged_orphans(wiki: Snapshot) -> DataFrame:
    return category_members(articles(wiki.page), wiki.categorylinks, ORPHANS)


def orphan_tag_corrections(
    spark: SparkSession, source: Source, *, min_links: int = MIN_LINKS
) -> DataFrame:
    """Determine for every article whether the orphan tag should be added or removed.

    Returns ``page_id``, the number of ``links`` from other articles, whether it is ``tagged``, and
    the ``correction``: 'add' if untagged with no links, 'remove' if tagged with at least
    `min_links`, otherwise null.
    """
    wiki = open_snapshot(spark, source)
    edges = article_links(wiki.page, wiki.linktarget, wiki.pagelinks)
    in_degrees = edges.groupBy(col("dst").alias("page_id")).agg(
        count("*").alias("links")
    )
    link_counts = (
        articles(wiki.page)
        .select("page_id")
        .join(in_degrees, "page_id", "left")
        .fillna(0)
    )
    tagged, links = col("tagged"), col("links")
    correction = when(~tagged & (links == 0), "add").when(
        tagged & (links >= min_links), "remove"
    )
    flagged = flag_members(link_counts, wiki.categorylinks, ORPHANS, "tagged")
    return flagged.withColumn("correction", correction)


def orphans_linked_via_redirects(spark: SparkSession, source: Source) -> DataFrame:
    """Find the tagged orphans that other articles link to through a redirect.

    The orphan report counts only direct links and misses these. Returns ``page_id``, ``title``,
    ``direct_sources``, ``redirect_sources`` and ``all_sources`` (distinct articles in either set).
    """
    wiki = open_snapshot(spark, source)
    orphans = _get_tagged_orphans(wiki)
    incoming = materialize(links_to(orphans, wiki.linktarget, wiki.pagelinks))
    second_hops = incoming.toDF("page_id", "orphan_id")
    all_redirects = filter_pages(wiki.page, [MAIN], redirect=True)
    redirects = keep_listed(all_redirects, "page_id", incoming.select("src"))
    indirect_links = (
        links_to(redirects, wiki.linktarget, wiki.pagelinks)
        .join(second_hops, expr("dst = page_id"))
        .selectExpr("src", "orphan_id AS dst", "false AS direct")
    )
    all_links = indirect_links.union(incoming.withColumn("direct", lit(True))).filter(
        "src != dst"
    )
    source_counts = (
        filter_edges_by_source(all_links, articles(wiki.page))
        .groupBy("dst", "src")
        .agg(
            expr("bool_or(direct) AS directly"),
            expr("bool_or(NOT direct) AS redirected"),
        )
        .groupBy(col("dst").alias("page_id"))
        .agg(
            count_if("directly").alias("direct_sources"),
            count_if("redirected").alias("redirect_sources"),
            count("*").alias("all_sources"),
        )
        .filter("redirect_sources > 0")
    )
    return orphans.selectExpr("page_id", "page_title AS title").join(
        source_counts, "page_id"
    )


def suggest_orphan_link_sources(
    spark: SparkSession, source: Source, *, per_orphan: int = 3
) -> DataFrame:
    """Suggest the most similar articles that could link back to each tagged orphan.

    Candidates are non-orphan articles that the orphan links to and that don't link back yet,
    ranked by the number of shared categories. Returns ``orphan_id``, ``pos``, ``source_id`` and
    ``shared_categories``.
    """
    wiki = open_snapshot(spark, source)
    orphans = _get_tagged_orphans(wiki)
    non_orphans = articles(wiki.page).join(orphans, "page_id", "left_anti")
    from_orphans = bloom_filter(wiki.pagelinks, "pl_from", orphans.select("page_id"))
    to_non_orphans = links_to(
        non_orphans, wiki.linktarget, from_orphans, selective=False
    )
    outgoing = filter_edges_by_source(to_non_orphans, orphans)
    backlinks = links_to(orphans, wiki.linktarget, wiki.pagelinks).select("dst", "src")
    candidates = outgoing.subtract(backlinks).toDF("orphan_id", "source_id")
    memberships = wiki.categorylinks.select("cl_from", "cl_to")
    # Spark applies the per-orphan top-N limit before the window's shuffle.
    rank_window = Window.partitionBy("orphan_id").orderBy(
        desc("shared_categories"), "source_id"
    )
    return (
        shared_items(candidates, memberships, memberships)
        .groupBy("orphan_id", "source_id")
        .agg(count("*").alias("shared_categories"))
        .withColumn("pos", row_number().over(rank_window))
        .filter(col("pos") <= per_orphan)
        .select("orphan_id", "pos", "source_id", "shared_categories")
    )
