"""Resolve redirect chains and find near-duplicate titles that should be redirects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wikiops.conventions import MAIN
from wikiops.functions.redirects import markup_target
from wikiops.functions.titles import fold_title
from wikiops.operators.graph.search import follow_chains
from wikiops.operators.pages import filter_pages, with_titles
from wikiops.operators.pruning import prefilter_by_ids
from wikiops.operators.tuning import prepare_for_skew_join
from wikiops.sources.snapshot import Source, open_snapshot


def resolve_redirect_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve every main-namespace redirect to its final target page.

    Returns ``page_id`` and the ``outcome``: 'broken', 'loop', or 'ok' with the ``final_page_id``
    and the number of ``hops``. More than one hop is a double redirect.
    """
    wiki = open_snapshot(spark, source)
    redirects = filter_pages(wiki.page, [MAIN], redirect=True)
    revisions = prefilter_by_ids(
        wiki.current_revisions(MAIN), "rev_id", redirects.select("page_latest")
    )
    targets = revisions.select(
        col("rev_id").alias("page_latest"), markup_target("rev_text").alias("target")
    )
    target_pages = (
        filter_pages(wiki.page, [MAIN])
        .groupBy(col("page_title").alias("target"))
        .agg(
            expr("min(page_id) AS next"),
            expr("min_by(page_is_redirect, page_id) AS onward"),
        )
    )
    edges = (
        redirects.join(targets, "page_latest", "left")
        .join(prepare_for_skew_join(target_pages), "target", "left")
        .selectExpr("page_id AS node", "next", "onward IS DISTINCT FROM 1 AS ended")
    )
    return follow_chains(edges).selectExpr(
        "node AS page_id",
        "CASE WHEN NOT ended THEN 'loop' WHEN next IS NULL THEN 'broken' ELSE 'ok' END AS outcome",
        "if(ended, next, NULL) AS final_page_id",
        "if(ended AND next IS NOT NULL, int(hops), NULL) AS hops",
    )


def equivalent_title_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find the main-namespace pages whose titles differ only in case or accents.

    Returns ``page_id``, ``title``, ``group_id`` (the group's smallest page id), ``group_size`` and
    the number of ``articles`` in the group; two or more indicate a possible duplicate.
    """
    pages = with_titles(filter_pages(open_snapshot(spark, source).page, [MAIN]))
    normalized = pages.withColumn("letters", fold_title("title"))
    groups = normalized.groupBy("letters").agg(
        expr("min(page_id) AS group_id"),
        expr("count(*) AS group_size"),
        expr("count_if(page_is_redirect = 0) AS articles"),
    )
    members = normalized.join(groups.filter("group_size > 1"), "letters")
    return members.select("page_id", "title", "group_id", "group_size", "articles")
