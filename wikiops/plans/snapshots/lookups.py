"""Referential integrity checks and lookups across a snapshot's tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct

from wikiops.operators.pages import with_titles
from wikiops.operators.texts import with_text_by_name
from wikiops.sources.snapshot import Snapshot, Source, open_snapshot

# Maps each primary key to the foreign keys that reference it, all as (table, column).
FOREIGN_KEYS = {
    ("wiki_page", "page_id"): (
        ("revision", "rev_page"),
        ("categorylinks", "cl_from"),
        ("pagelinks", "pl_from"),
        ("templatelinks", "tl_from"),
        ("pagetriage_page", "ptrp_page_id"),
        ("pending_changes", "page_id"),
    ),
    ("revision", "rev_id"): (
        ("wiki_page", "page_latest"),
        ("revision", "rev_parent_id"),
        ("pending_changes", "stable_revid"),
        ("pending_changes", "revid"),
    ),
    ("linktarget", "lt_id"): (("pagelinks", "pl_target_id"),),
    ("actor", "actor_id"): (("revision", "rev_actor"),),
}


def check_snapshot_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count dangling foreign keys, whose rows would be silently dropped by downstream joins.

    A spike in these counts means that the tables were copied during replication lag. Returns
    ``source_column``, the ``checked`` and ``dangling`` row counts, and the number of distinct
    ``dangling_ids``.
    """
    wiki = open_snapshot(spark, source)
    return reduce(
        DataFrame.union, (_check_foreign_keys(wiki, key) for key in FOREIGN_KEYS)
    )


def _check_foreign_keys(wiki: Snapshot, primary_key: tuple[str, str]) -> DataFrame:
    """Check all references to `primary_key` in one aggregation over a union of the key columns."""
    key_dfs = [
        wiki.table(table).selectExpr(f"{column} AS id", f"{position} AS place")
        for position, (table, column) in enumerate(
            [primary_key, *FOREIGN_KEYS[primary_key]]
        )
    ]
    fk_cols = [column for _, column in FOREIGN_KEYS[primary_key]]
    count_exprs = [
        expr(f"count_if(place = {n}) AS {column}")
        for n, column in enumerate(fk_cols, 1)
    ]
    counts_by_id = (
        reduce(DataFrame.union, key_dfs)
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(expr("min(place) > 0 AS absent"), *count_exprs)
    )
    column_stats = [
        struct(
            lit(column).alias("source_column"),
            expr(f"coalesce(sum({column}), 0) AS checked"),
            expr(f"coalesce(sum(if(absent, {column}, 0)), 0) AS dangling"),
            expr(f"count_if(absent AND {column} > 0) AS dangling_ids"),
        )
        for column in fk_cols
    ]
    return counts_by_id.agg(array(*column_stats).alias("tallies")).select(
        inline("tallies")
    )


def fetch_text_by_title(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the page and current text for every link target.

    Redirects are not followed. Returns ``lt_id``, ``full_title``, ``page_id``, ``rev_id`` and
    ``page_text``; the last three are null if the page does not exist.
    """
    wiki = open_snapshot(spark, source)
    link_targets = wiki.linktarget.toDF("lt_id", "page_namespace", "page_title")
    pages = with_titles(
        with_text_by_name(link_targets, wiki.page, wiki.current_revisions())
    )
    return pages.selectExpr(
        "lt_id", "full_title", "page_id", "page_latest AS rev_id", "page_text"
    )
