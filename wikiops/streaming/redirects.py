"""Streaming jobs that patrol redirects as they are saved."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from wikiops.conventions import MAIN
from wikiops.functions.times import period_start
from wikiops.functions.titles import to_display_title
from wikiops.operators.actions import PATROL
from wikiops.operators.feed import saves
from wikiops.operators.pruning import within_range
from wikiops.operators.redirects import (
    TRUSTED_REASON,
    clean_targets,
    with_patrol_reason,
)
from wikiops.plans.redirects.triage import get_trusted_editors
from wikiops.scratch import materialize
from wikiops.sinks.output import Destination, Output
from wikiops.sources.snapshot import Snapshot, Source, open_snapshot
from wikiops.streaming.microbatches import run_micro_batches

LOAD_WINDOW = timedelta(minutes=15)


def _stream_redirect_verdicts(snapshot: Snapshot, every: str | None) -> DataFrame:
    """Return a stream of saved redirects with their patrol ``reason``, or null if none applies."""
    redirects = (
        saves(snapshot.stream("recentchanges", every))
        .filter(f"rc_namespace = {MAIN} AND rc_snippet IS NOT NULL")
        .select(
            "rc_id",
            "rc_timestamp",
            col("rc_cur_id").alias("page_id"),
            col("rc_this_oldid").alias("rev_id"),
            to_display_title("rc_title").alias("title"),
            col("rc_user_text").alias("user_name"),
            "rc_snippet",
        )
    )
    trusted_editors = materialize(get_trusted_editors(snapshot))
    return with_patrol_reason(clean_targets(redirects, "rc_snippet"), trusted_editors)


def stream_redirect_triage(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Patrol each saved redirect whose editor is trusted or whose title is a trivial variant.

    Appends each decision once to the ``actions`` table. Returns ``rc_id``, ``page_id``, ``rev_id``,
    ``title``, ``target``, ``user_name`` and ``reason``.
    """
    patrols = (
        _stream_redirect_verdicts(open_snapshot(spark, source), every)
        .filter("reason IS NOT NULL")
        .select("rc_id", "page_id", "rev_id", "title", "target", "user_name", "reason")
        .withColumn("action", lit(PATROL))
    )
    job_output = Output(spark, output)
    actions = job_output.table("actions", patrols.schema)
    run_micro_batches(patrols, actions.append_events, job_output, every)
    return actions.read().drop("action")


def _count_by_window(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("window_start").agg(
        count("*").alias("arrived"),
        count_if(col("reason") == TRUSTED_REASON).alias("by_trust"),
        count_if(col("reason") != TRUSTED_REASON).alias("by_rule"),
        count_if(isnull("reason")).alias("left_over"),
    )


def stream_redirect_load(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Count incoming redirects by patrol outcome in 15-minute tumbling windows.

    Appends each save once to ``arrivals``, recomputes the windows affected by each batch and
    upserts them into ``load``. Returns ``window_start``, ``arrived``, ``by_trust``, ``by_rule``
    and ``left_over``.
    """
    window_start = period_start("rc_timestamp", LOAD_WINDOW).alias("window_start")
    classified_redirects = _stream_redirect_verdicts(
        open_snapshot(spark, source), every
    )
    stream = classified_redirects.select("rc_id", window_start, "reason")
    job_output = Output(spark, output)
    arrivals = job_output.table("arrivals", stream.schema)
    window_counts = job_output.keyed_table(
        "load", ["window_start"], _count_by_window(stream).schema
    )

    def merge_batch(batch: DataFrame) -> None:
        arrivals.append_events(batch)
        arrivals_in_range = within_range(
            arrivals.read(), "window_start", batch.select("window_start")
        )
        window_counts.upsert(_count_by_window(arrivals_in_range))

    run_micro_batches(stream, merge_batch, job_output, every)
    return window_counts.read()
