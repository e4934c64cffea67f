"""Streaming upserts that keep pages and their texts up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from wikiops.operators.feed import EVENT_ORDER, saves_and_deletions
from wikiops.operators.ordering import latest_per_key
from wikiops.operators.pruning import bloom_filter
from wikiops.operators.texts import with_text
from wikiops.sinks.output import Destination, Output
from wikiops.sinks.tables import REMOVED
from wikiops.sources.snapshot import Snapshot, Source, open_snapshot
from wikiops.streaming.microbatches import run_micro_batches


def _get_snapshot_pages(snapshot: Snapshot) -> DataFrame:
    return with_text(snapshot.page, snapshot.current_revisions()).selectExpr(
        "page_id",
        "page_namespace",
        "page_title",
        "page_latest AS rev_id",
        "page_text",
        f"false AS {REMOVED}",
        "CAST(NULL AS timestamp_ltz) AS rc_timestamp",
        "CAST(NULL AS bigint) AS rc_id",
    )


def _filter_after_snapshot(
    events: DataFrame, pages: DataFrame, max_rev_id: int | None
) -> DataFrame:
    """Filter out saves that are already reflected in the snapshot.

    Only saves up to the snapshot's `max_rev_id` need a lookup, and the feed soon moves past that ID.
    """
    needs_lookup = (~col(REMOVED) & (col("rev_id") <= lit(max_rev_id))).eqNullSafe(True)
    candidates = events.filter(needs_lookup)
    page_lookup = bloom_filter(pages, "page_id", candidates.select("page_id")).select(
        "page_id", "page_latest"
    )
    new_saves = candidates.join(page_lookup, "page_id", "left").filter(
        "(rev_id <= page_latest) IS NOT TRUE"
    )
    return events.filter(~needs_lookup).unionByName(new_saves.drop("page_latest"))


def stream_page_upserts(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Merge the feed's creations, edits and deletions into the snapshot's pages and texts.

    The ``pages`` table keeps a tombstone for each deleted page, so a late-arriving older save
    cannot restore it. Returns ``page_id``, ``page_namespace``, ``page_title``, ``rev_id``,
    ``page_text`` and ``origin`` ('snapshot' or 'feed').
    """
    snapshot = open_snapshot(spark, source)
    events = (
        saves_and_deletions(snapshot.stream("recentchanges", every))
        .filter("deleted OR rc_this_oldid IS NOT NULL")
        .selectExpr(
            "rc_cur_id AS page_id",
            "rc_namespace AS page_namespace",
            "rc_title AS page_title",
            "rc_this_oldid AS rev_id",
            "rc_text AS page_text",
            f"deleted AS {REMOVED}",
            *EVENT_ORDER,
        )
    )
    job_output = Output(spark, output)
    pages = job_output.keyed_table("pages", ["page_id"], events.schema)
    if not pages.exists():
        pages.replace(_get_snapshot_pages(snapshot))
    max_rev_id = snapshot.page.select(F.max("page_latest")).first()[0]

    def merge_batch(batch: DataFrame) -> None:
        new_events = _filter_after_snapshot(batch, snapshot.page, max_rev_id)
        pages.upsert_newer(
            latest_per_key(new_events, ["page_id"], EVENT_ORDER), EVENT_ORDER
        )

    run_micro_batches(events, merge_batch, job_output, every)
    origin = expr("if(rc_id IS NULL, 'snapshot', 'feed')")
    return pages.read().withColumn("origin", origin).drop(*EVENT_ORDER)
