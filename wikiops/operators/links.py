"""The link and transclusion graphs, resolved from page names to edges between page ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wikiops.conventions import MAIN
from wikiops.operators.pages import PAGE_NAME_KEY, articles
from wikiops.operators.pruning import bloom_filter
from wikiops.operators.tuning import prepare_for_skew_join


def rename_target_columns(linktarget: DataFrame) -> DataFrame:
    """Rename the link target columns to match the join keys of the link and page tables."""
    return linktarget.selectExpr(
        "lt_id AS pl_target_id",
        "lt_namespace AS page_namespace",
        "lt_title AS page_title",
    )


def link_targets(pages: DataFrame, linktarget: DataFrame) -> DataFrame:
    """Add the ``pl_target_id`` by which links refer to each page, dropping pages without one."""
    return pages.join(rename_target_columns(linktarget), PAGE_NAME_KEY)


def count_incoming_links(
    targets: DataFrame, pagelinks: DataFrame, page: DataFrame
) -> DataFrame:
    """Add each target's count of incoming ``links`` from non-redirect main-namespace pages.

    Links are aggregated before joining to the targets, so heavily linked pages don't skew the join.
    Targets without such links are dropped.
    """
    main_links = pagelinks.filter(col("pl_from_namespace") == MAIN)
    sources = page.filter("page_is_redirect = 0").selectExpr("page_id AS pl_from")
    counts = (
        bloom_filter(main_links, "pl_target_id", targets.select("pl_target_id"))
        .join(sources, "pl_from", "left_semi")
        .groupBy("pl_target_id")
        .agg(count("*").alias("links"))
    )
    return targets.join(counts, "pl_target_id")


def in_degree(linked_targets: DataFrame, min_links: int) -> DataFrame:
    """Sum ``links`` per stored title, across namespaces, and keep sums of `min_links` or more."""
    sums = linked_targets.groupBy("page_title").agg(F.sum("links").alias("links"))
    return sums.filter(col("links") >= min_links)


def links_to(
    pages: DataFrame,
    linktarget: DataFrame,
    pagelinks: DataFrame,
    selective: bool = True,
) -> DataFrame:
    """Return the incoming links of `pages` as edges (``src``, ``dst``).

    An edge is duplicated if two link targets share a name. Disable `selective` to skip the Bloom
    filter when most of the wiki's links point to `pages`. Adaptive query execution handles the skew
    from heavily linked pages.
    """
    targets = link_targets(pages, linktarget).selectExpr(
        "pl_target_id", "page_id AS dst"
    )
    if selective:
        pagelinks = bloom_filter(
            pagelinks, "pl_target_id", targets.select("pl_target_id")
        )
    return pagelinks.join(targets, "pl_target_id").selectExpr("pl_from AS src", "dst")


def filter_edges_by_source(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Keep the edges whose ``src`` is one of `pages`."""
    return edges.join(
        prepare_for_skew_join(pages.selectExpr("page_id AS src")), "src", "left_semi"
    )


def article_links(
    page: DataFrame, linktarget: DataFrame, pagelinks: DataFrame
) -> DataFrame:
    """Return the distinct edges (``src``, ``dst``) from one article directly to another."""
    nodes = articles(page)
    edges = filter_edges_by_source(
        links_to(nodes, linktarget, pagelinks, selective=False), nodes
    )
    return prepare_for_skew_join(edges.filter("src != dst")).distinct()


def transclusions(templatelinks: DataFrame, page: DataFrame) -> DataFrame:
    """Return (``user_id``, ``used_id``) for each direct transclusion of an existing page."""
    links = templatelinks.selectExpr(
        "tl_from AS user_id", "tl_namespace AS page_namespace", "tl_title AS page_title"
    )
    return links.join(page, PAGE_NAME_KEY).selectExpr("user_id", "page_id AS used_id")
