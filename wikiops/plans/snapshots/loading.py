"""Load raw files into a validated snapshot."""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat_ws, count, expr, when

from wikiops.conventions import AUTOPATROLLED, UNREVIEWED
from wikiops.plans.snapshots.indexing import index_current_texts, index_revision_digests
from wikiops.session import map_concurrently, create_summary_df
from wikiops.sinks.output import Destination, Output
from wikiops.sinks.tables import Table
from wikiops.sources.schemas import SCHEMAS
from wikiops.sources.snapshot import Snapshot, Source, open_snapshot

MAX_TITLE_BYTES = 255


def _build_title_rule(column: str) -> dict[str, str]:
    length_check = f"octet_length({column}) BETWEEN 1 AND {MAX_TITLE_BYTES}"
    return {
        "illegal title": rf"{length_check} AND {column} NOT RLIKE r'[ #<>\[\]|{{}}]'"
    }


# Per table, maps each rejection reason to the SQL condition that a valid row must satisfy.
VALIDATION_RULES = {
    "wiki_page": {
        **_build_title_rule("page_title"),
        "unknown redirect flag": "page_is_redirect IN (0, 1)",
    },
    "categorylinks": {
        **_build_title_rule("cl_to"),
        "unknown member type": "cl_type IN ('page', 'subcat', 'file')",
    },
    "linktarget": _build_title_rule("lt_title"),
    "templatelinks": _build_title_rule("tl_title"),
    "pagetriage_page": {
        "unknown review status": f"ptrp_reviewed BETWEEN {UNREVIEWED} AND {AUTOPATROLLED}"
    },
    "pending_changes": {
        f"no {column}": f"{column} IS NOT NULL"
        for column in SCHEMAS["pending_changes"].names
    },
    "recentchanges": {
        **_build_title_rule("rc_title"),
        "save without revision": "rc_type NOT IN ('new', 'edit') OR rc_this_oldid IS NOT NULL",
    },
}

# These tables have very wide rows, so check for duplicate ids before deduplicating full rows.
TEXT_TABLES = ("revision", "recentchanges")

SUMMARY_SCHEMA = "table_name string, rows_read bigint, repeats bigint, rejected bigint, loaded bigint"


def load_wiki_snapshot(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Load raw wiki files into validated tables, dropping duplicates and quarantining invalid rows.

    Every table is checked against its declared schema before anything is written. Afterwards
    `output` can be used as the `source` of any job, and includes the text and digest indexes.
    ``quarantine/<table>`` holds the rejected rows with their ``reason``. Returns ``table_name``,
    ``rows_read``, ``repeats`` (duplicates dropped), ``rejected`` and ``loaded``.
    """
    raw = open_snapshot(spark, source).reopened(verify=True)
    map_concurrently(spark, raw.table, SCHEMAS)
    out = Output(spark, output)
    load_stats = map_concurrently(spark, partial(_load_table, raw, out), SCHEMAS)
    index_jobs = index_current_texts, index_revision_digests
    map_concurrently(spark, lambda job: job(spark, out.path, out.path), index_jobs)
    return create_summary_df(spark, load_stats, SUMMARY_SCHEMA)


def _load_table(
    raw: Snapshot, out: Output, name: str
) -> tuple[str, int, int, int, int]:
    raw_df = raw.table(name)
    checked_df = raw_df.withColumn("reason", _rejection_reason(name))
    valid_df = checked_df.filter("reason = ''").drop("reason")
    if name not in TEXT_TABLES or _has_duplicate_ids(raw_df):
        valid_df = valid_df.distinct()
    rows_loaded = _write_and_count(out.table(name), valid_df)
    rejected_df = checked_df.filter("reason != ''").distinct()
    rows_rejected = (
        _write_and_count(out.table(f"quarantine/{name}"), rejected_df)
        if name in VALIDATION_RULES
        else 0
    )
    rows_read = raw_df.count()
    return (
        name,
        rows_read,
        rows_read - rows_rejected - rows_loaded,
        rows_rejected,
        rows_loaded,
    )


def _rejection_reason(table_name: str) -> Column:
    """Build a column listing each row's failed validation rules; empty for a valid row."""
    rules = VALIDATION_RULES.get(table_name, {})
    violations = [
        when(expr(f"({condition}) IS NOT TRUE"), reason)
        for reason, condition in rules.items()
    ]
    return concat_ws("; ", *violations)


def _has_duplicate_ids(df: DataFrame) -> bool:
    return not df.groupBy(df.columns[0]).count().filter("count > 1").isEmpty()


def _write_and_count(table: Table, df: DataFrame) -> int:
    observation = Observation()
    table.replace(df.observe(observation, count("*").alias("rows")))
    return observation.get["rows"]
