"""Streaming jobs that consume polls of the pending-changes queue."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, isnull, lag, lit, when

from wikiops.functions.times import period_start, add_duration
from wikiops.operators.actions import ACCEPT
from wikiops.operators.pending import (
    CHANGE_KEY,
    find_noop_changes,
    filter_by_size_change,
)
from wikiops.operators.pruning import within_range
from wikiops.operators.tuning import prepare_for_skew_join
from wikiops.plans.review.pending import ACCEPT_REASON
from wikiops.scratch import MaterializedTable
from wikiops.sinks.output import Destination, Output
from wikiops.sinks.tables import REMOVED
from wikiops.sources.snapshot import Source, open_snapshot
from wikiops.streaming.microbatches import run_micro_batches

# Maximum gap between a page's polls within one session. Long enough to tolerate one failed poll.
SESSION_GAP = timedelta(minutes=30)

SESSION_KEY = ["page_id", "first_polled"]
SESSION_SCHEMA = (
    "page_id bigint, first_polled timestamp_ltz, last_polled timestamp_ltz, polls bigint, "
    f"revisions bigint, zero_size_polls bigint, {REMOVED} boolean"
)


def stream_pending_accepts(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Accept pending changes that leave the text unchanged, deduplicating across polls.

    The revision table is reopened for each batch to pick up newly saved texts. Appends each
    decision once to the ``actions`` table. Returns ``page_id``, ``stable_revid`` and ``revid``.
    """
    snapshot = open_snapshot(spark, source)
    changes = filter_by_size_change(snapshot.stream("pending_changes", every)).select(
        *CHANGE_KEY
    )
    action_columns = {"action": lit(ACCEPT), "reason": lit(ACCEPT_REASON)}
    job_output = Output(spark, output)
    actions = job_output.table("actions", changes.withColumns(action_columns).schema)

    def merge_batch(batch: DataFrame) -> None:
        accepted = find_noop_changes(batch, snapshot.reopened().digests).withColumns(
            action_columns
        )
        actions.append_new(
            accepted, ["revid", "stable_revid", "page_id"], batch.select("revid")
        )

    run_micro_batches(changes, merge_batch, job_output, every)
    return actions.read().select(*CHANGE_KEY)


def stream_pending_spells(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Track each continuous period a page spends in the pending queue as a session.

    Appends each poll once to ``polls`` and upserts sessions into ``spells``. A late poll can merge
    two sessions. Returns ``page_id``, ``first_polled``, ``last_polled`` and the counts ``polls``,
    ``revisions`` and ``zero_size_polls``.
    """
    stream = (
        open_snapshot(spark, source)
        .stream("pending_changes", every)
        .drop("stable_revid")
    )
    job_output = Output(spark, output)
    polls = job_output.table("polls", stream.schema)
    sessions = job_output.keyed_table("spells", SESSION_KEY, SESSION_SCHEMA)

    def merge_batch(batch: DataFrame) -> None:
        polls.append_events(batch, ["polled_at", "page_id"])
        affected_sessions = MaterializedTable(
            _find_affected_sessions(batch, sessions.read(batch.select("page_id")))
        )
        sessions.upsert(
            _recompute_sessions(batch, polls.read(), affected_sessions.rows)
        )
        affected_sessions.discard()

    run_micro_batches(stream, merge_batch, job_output, every)
    return sessions.read()


def sessionize_polls(polls: DataFrame) -> DataFrame:
    """Group deduplicated polls into sessions.

    A page's polls in the same `SESSION_GAP`-sized time bucket always share a session, so they are
    pre-aggregated. This limits the window to 48 rows per page per day, regardless of poll frequency.
    """
    bucketed_polls = polls.withColumn("period", period_start("polled_at", SESSION_GAP))
    page_window = Window.partitionBy("page_id").orderBy("period")
    is_same_session = col("earliest") <= add_duration(
        lag("latest").over(page_window), SESSION_GAP
    )
    session_by_period = (
        bucketed_polls.groupBy("page_id", "period")
        .agg(F.min("polled_at").alias("earliest"), F.max("polled_at").alias("latest"))
        .withColumn("opening", when(is_same_session, None).otherwise(col("earliest")))
        .select(
            "page_id",
            "period",
            F.max("opening").over(page_window).alias("first_polled"),
        )
    )
    return (
        bucketed_polls.join(session_by_period, ["page_id", "period"])
        .groupBy(*SESSION_KEY)
        .agg(
            expr("max(polled_at) AS last_polled"),
            expr("count(*) AS polls"),
            expr("count(DISTINCT revid) AS revisions"),
            expr("count_if(diff_size = 0) AS zero_size_polls"),
        )
    )


def _find_affected_sessions(batch: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the existing sessions within `SESSION_GAP` of each page's poll time range in `batch`."""
    time_bounds = batch.groupBy("page_id").agg(
        add_duration(F.min("polled_at"), -SESSION_GAP).alias("since"),
        add_duration(F.max("polled_at"), SESSION_GAP).alias("until"),
    )
    return (
        sessions.join(prepare_for_skew_join(time_bounds), "page_id")
        .filter("last_polled >= since AND first_polled <= until")
        .select(*SESSION_KEY, "last_polled")
    )


def _recompute_sessions(
    batch: DataFrame, polls: DataFrame, affected_sessions: DataFrame
) -> DataFrame:
    """Recompute each page's sessions over the time range spanning `batch` and `affected_sessions`.

    Sessions that were merged into another are returned as tombstones.
    """
    time_bounds = (
        affected_sessions.union(batch.select("page_id", "polled_at", "polled_at"))
        .groupBy("page_id")
        .agg(F.min("first_polled").alias("since"), F.max("last_polled").alias("until"))
    )
    recomputed = sessionize_polls(
        within_range(
            polls, "polled_at", time_bounds.select(explode(array("since", "until")))
        )
        .join(prepare_for_skew_join(time_bounds), "page_id")
        .filter("polled_at BETWEEN since AND until")
    )
    return (
        affected_sessions.select(*SESSION_KEY)
        .join(recomputed, SESSION_KEY, "full")
        .withColumn(REMOVED, isnull("polls"))
    )
