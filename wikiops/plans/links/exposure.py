"""Incoming link statistics, computed without shuffling individual link rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    pmod,
    xxhash64,
)

from wikiops.conventions import ORPHANS
from wikiops.operators.categories import flag_members
from wikiops.operators.links import link_targets, rename_target_columns
from wikiops.operators.pages import PAGE_NAME_KEY, page_name_lookup
from wikiops.operators.pruning import bloom_filter
from wikiops.operators.tuning import prepare_for_skew_join
from wikiops.scratch import MaterializedTable, materialize
from wikiops.sources.snapshot import Source, open_snapshot

# HyperLogLog sketches of 2**13 registers have a standard error of about 1.2%.
SKETCH_PRECISION = 13

# Bucket count for heavy-hitter detection, small enough for every task to keep in memory.
NUM_HASH_BUCKETS = 2**16


def approx_category_linkers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate how many distinct pages link to the members of each category.

    The most-linked categories have cleanup priority. Each link target's sources are aggregated into
    a HyperLogLog sketch before the category join, so links don't fan out by membership. Returns
    ``category``, the exact number of ``linked_members`` and the estimated ``linkers``.
    """
    wiki = open_snapshot(spark, source)
    targets = link_targets(wiki.page, wiki.linktarget).select("pl_target_id", "page_id")
    page_sketches = (
        wiki.pagelinks.groupBy("pl_target_id")
        .agg(hll_sketch_agg("pl_from", SKETCH_PRECISION).alias("sources"))
        .join(targets, "pl_target_id")
        .groupBy("page_id")
        .agg(hll_union_agg("sources").alias("sources"))
    )
    return (
        wiki.categorylinks.join(
            prepare_for_skew_join(page_sketches), expr("cl_from = page_id")
        )
        .groupBy(col("cl_to").alias("category"))
        .agg(
            count("*").alias("linked_members"),
            hll_sketch_estimate(hll_union_agg("sources")).alias("linkers"),
        )
    )


def approx_most_linked_targets(
    spark: SparkSession, source: Source, *, one_in: int = 1000
) -> DataFrame:
    """Find the targets that receive at least 1 / `one_in` of all links, with their page details.

    Returns ``target_id``, ``lt_namespace``, ``lt_title``, the ``page_id`` (null for a missing
    page), whether that page is ``tagged`` as an orphan, and the number of ``links``.
    """
    wiki = open_snapshot(spark, source)
    heavy_hitters = materialize(_find_heavy_hitter_targets(wiki.pagelinks, one_in))
    # There are at most `one_in` heavy hitters, so broadcast them for the metadata lookups.
    names = rename_target_columns(wiki.linktarget).join(
        broadcast(heavy_hitters), "pl_target_id", "left_semi"
    )
    pages = page_name_lookup(
        wiki.page.join(broadcast(names), PAGE_NAME_KEY, "left_semi")
    )
    enriched = heavy_hitters.join(names, "pl_target_id", "left").join(
        pages, PAGE_NAME_KEY, "left"
    )
    memberships = bloom_filter(wiki.categorylinks, "cl_from", pages.select("page_id"))
    return flag_members(enriched, memberships, ORPHANS, "tagged").selectExpr(
        "pl_target_id AS target_id",
        "page_namespace AS lt_namespace",
        "page_title AS lt_title",
        "page_id",
        "tagged",
        "links",
    )


def _find_heavy_hitter_targets(pagelinks: DataFrame, one_in: int) -> DataFrame:
    """Count links per hash bucket, then per target within the buckets that meet the threshold.

    A heavy hitter's bucket always qualifies, so none is missed, and the long tail isn't shuffled.
    """
    links = pagelinks.withColumn(
        "counter", pmod(xxhash64("pl_target_id"), NUM_HASH_BUCKETS)
    )
    link_count = count("*").alias("links")
    buckets = MaterializedTable(
        links.groupBy("counter").agg(link_count), total=F.sum("links")
    )
    meets_threshold = col("links") * one_in >= (buckets.measures["total"] or 0)
    candidates = links.join(
        broadcast(buckets.rows.filter(meets_threshold)), "counter", "left_semi"
    )
    return candidates.groupBy("pl_target_id").agg(link_count).filter(meets_threshold)
