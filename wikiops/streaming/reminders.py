"""Streaming job that keeps reminders in sync with schedule changes."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, when

from wikiops.conventions import DEFAULT_RUN_DATE, SCHEDULE_SUBPAGE, USER
from wikiops.functions.schedules import (
    first_run_date,
    filter_issued_entries,
    schedule_entries,
    schedule_owner,
)
from wikiops.operators.feed import EVENT_ORDER, saves_and_deletions
from wikiops.operators.reminders import (
    effective_schedules,
    template_users,
    user_schedules,
    with_schedule_entries,
)
from wikiops.scratch import materialize
from wikiops.sinks.output import Destination, Output
from wikiops.sources.snapshot import Snapshot, Source, open_snapshot
from wikiops.streaming.microbatches import run_micro_batches


def stream_daily_reminders(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    first_run: date = DEFAULT_RUN_DATE,
    last_run: date = DEFAULT_RUN_DATE + timedelta(days=2),
    every: str | None = None,
) -> DataFrame:
    """Maintain the reminders for each daily noon run from the schedule in effect at that time.

    The ``reminders`` table stores each version of a subscriber's schedule that is effective for at
    least one run, with the reminders ``issued`` from it. It is initialized from the snapshot and
    can be queried for any date. Returns ``user_name``, ``run_date``, ``pos`` and ``reminder`` from
    `first_run` through `last_run`.
    """
    snapshot = open_snapshot(spark, source)
    subscribers = materialize(template_users(snapshot.templatelinks, snapshot.page))
    versions = _get_feed_versions(snapshot.stream("recentchanges", every))
    initial_versions = _with_issued(_get_snapshot_versions(snapshot, subscribers))
    job_output = Output(spark, output)
    reminders = job_output.keyed_table(
        "reminders", ["user_name", "in_force_from"], initial_versions.schema
    )
    if not reminders.exists():
        reminders.replace(initial_versions)

    def merge_batch(batch: DataFrame) -> None:
        new_versions = batch.join(subscribers, "user_name", "left_semi")
        existing_versions = reminders.read(batch.select("user_name"))
        reminders.upsert(
            _with_issued(
                new_versions.unionByName(existing_versions.select(*batch.columns))
            )
        )

    run_micro_batches(versions, merge_batch, job_output, every)
    return (
        reminders.read()
        .select("user_name", inline("issued"))
        .filter(col("due_date").between(first_run, last_run))
        .selectExpr("user_name", "due_date AS run_date", "pos", "reminder")
    )


def _get_feed_versions(events: DataFrame) -> DataFrame:
    is_schedule = (col("rc_namespace") == USER) & col("rc_title").endswith(
        SCHEDULE_SUBPAGE
    )
    return saves_and_deletions(events.filter(is_schedule)).select(
        schedule_owner("rc_title").alias("user_name"),
        first_run_date("rc_timestamp").alias("in_force_from"),
        *EVENT_ORDER,
        when(~col("deleted"), schedule_entries(col("rc_text"))).alias("entries"),
    )


def _get_snapshot_versions(snapshot: Snapshot, subscribers: DataFrame) -> DataFrame:
    """Return the snapshot's schedules as initial versions that sort before all events."""
    schedules = user_schedules(snapshot.page, subscribers)
    return with_schedule_entries(
        schedules, snapshot.current_revisions(USER)
    ).selectExpr(
        "user_name",
        "DATE '0001-01-01' AS in_force_from",
        "CAST(NULL AS timestamp_ltz) AS rc_timestamp",
        "CAST(NULL AS bigint) AS rc_id",
        "entries",
    )


def _with_issued(versions: DataFrame) -> DataFrame:
    issued_entries = filter_issued_entries(
        "entries", col("in_force_from"), col("superseded_on")
    )
    return effective_schedules(versions, EVENT_ORDER).withColumn(
        "issued", issued_entries
    )
