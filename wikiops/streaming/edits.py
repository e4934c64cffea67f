"""Streaming jobs that plan edits as pages are saved."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull, lit, max_by, struct, when

from wikiops.conventions import DRAFT, NOTICEBOARD, SANDBOX, SANDBOX_BASELINE
from wikiops.functions.cases import releasable_holds, release_holds
from wikiops.functions.category_links import disable_categories
from wikiops.functions.expressions import let
from wikiops.functions.times import period_start, add_duration
from wikiops.functions.titles import qualified_title
from wikiops.operators.feed import (
    EVENT_ORDER,
    saves_and_deletions,
    filter_project_saves,
)
from wikiops.operators.ordering import latest_per_key
from wikiops.operators.pruning import bloom_filter, within_range
from wikiops.plans.rewrites.tasks import CLOSED_CASE_SUMMARY
from wikiops.sinks.output import Destination, Output
from wikiops.sinks.tables import REMOVED
from wikiops.sources.snapshot import Source, open_snapshot
from wikiops.streaming.microbatches import run_micro_batches

RESET_INTERVAL = timedelta(hours=1)


def stream_case_cleanup(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    board: str = NOTICEBOARD,
    every: str | None = None,
) -> DataFrame:
    """Release the archive holds on closed cases in each incoming noticeboard revision.

    Appends each edit once to the ``edits`` table. Returns ``rc_id``, ``page_id``, ``base_rev_id``,
    ``released`` (the number of holds released) and ``new_text``.
    """
    planned_edits = (
        filter_project_saves(
            open_snapshot(spark, source).stream("recentchanges", every), board
        )
        .select(
            "rc_id",
            col("rc_cur_id").alias("page_id"),
            col("rc_this_oldid").alias("base_rev_id"),
            releasable_holds("rc_text").alias("released"),
            release_holds("rc_text").alias("new_text"),
            lit(CLOSED_CASE_SUMMARY).alias("summary"),
            lit(True).alias("minor"),
        )
        .filter("released > 0")
    )
    job_output = Output(spark, output)
    edits = job_output.table("edits", planned_edits.schema)
    run_micro_batches(planned_edits, edits.append_events, job_output, every)
    return edits.read().drop("summary", "minor")


def _plan_open_edits(events: DataFrame) -> DataFrame:
    """Return each page's latest event with its ``new_text``, or a tombstone if no edit is needed."""
    text = col("draft_text")
    new_text = let(disable_categories(text), lambda fixed: when(fixed != text, fixed))
    latest_events = latest_per_key(events, ["page_id"], EVENT_ORDER)
    planned_edits = latest_events.withColumn("new_text", new_text).drop("draft_text")
    return planned_edits.withColumn(REMOVED, isnull("new_text"))


def stream_draft_fixes(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain a planned edit for each draft whose latest text has active categories.

    The ``draft_fixes`` table keeps tombstones for pages that need no edit, so a late-arriving
    older save cannot reopen them. Returns ``page_id``, ``title``, ``base_rev_id`` and
    ``new_text``.
    """
    is_draft = expr(f"NOT deleted AND rc_namespace = {DRAFT} AND rc_snippet IS NULL")
    feed = open_snapshot(spark, source).stream("recentchanges", every)
    events = saves_and_deletions(feed).select(
        col("rc_cur_id").alias("page_id"),
        *EVENT_ORDER,
        qualified_title("rc_namespace", "rc_title").alias("title"),
        col("rc_this_oldid").alias("base_rev_id"),
        when(is_draft, col("rc_text")).alias("draft_text"),
    )
    job_output = Output(spark, output)
    fixes = job_output.keyed_table(
        "draft_fixes", ["page_id"], _plan_open_edits(events).schema
    )
    run_micro_batches(
        events,
        lambda batch: fixes.upsert_newer(_plan_open_edits(batch), EVENT_ORDER),
        job_output,
        every,
    )
    return fixes.read().drop(*EVENT_ORDER)


def _plan_resets(saves: DataFrame) -> DataFrame:
    latest_save = max_by(struct("base_rev_id", "needs_reset"), struct(*EVENT_ORDER))
    return (
        saves.groupBy("page_id", "reset_at")
        .agg(count("*").alias("saves"), latest_save.alias("latest"))
        .select("page_id", "reset_at", "saves", "latest.*")
    )


def stream_sandbox_resets(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    sandbox: str = SANDBOX,
    baseline: str = SANDBOX_BASELINE,
    every: str | None = None,
) -> DataFrame:
    """Plan hourly sandbox resets, skipping hours with no saves.

    Appends each save once to ``saves``, without its text, and upserts the plan into ``resets``.
    Returns ``page_id``, ``reset_at``, ``saves`` (the hourly count), ``base_rev_id`` (the hour's
    latest revision) and ``needs_reset`` (whether that revision differs from `baseline`).
    """
    feed = open_snapshot(spark, source).stream("recentchanges", every)
    stream = filter_project_saves(feed, sandbox).select(
        *EVENT_ORDER,
        col("rc_cur_id").alias("page_id"),
        add_duration(
            period_start("rc_timestamp", RESET_INTERVAL), RESET_INTERVAL
        ).alias("reset_at"),
        col("rc_this_oldid").alias("base_rev_id"),
        (~col("rc_text").eqNullSafe(baseline)).alias("needs_reset"),
    )
    job_output = Output(spark, output)
    saves = job_output.table("saves", stream.schema)
    resets = job_output.keyed_table(
        "resets", ["page_id", "reset_at"], _plan_resets(stream).schema
    )

    def merge_batch(batch: DataFrame) -> None:
        saves.append_events(batch)
        saves_in_range = within_range(
            saves.read(), "reset_at", batch.select("reset_at")
        )
        resets.upsert(
            _plan_resets(
                bloom_filter(saves_in_range, "page_id", batch.select("page_id"))
            )
        )

    run_micro_batches(stream, merge_batch, job_output, every)
    return resets.read()
