"""Run rewrites and reminders over consecutive days, each run building on the previous one.

Each run plans all its edits first and then commits them atomically with a completion marker.
Rerunning a job therefore skips completed runs. Downstream jobs can read the edited wiki by listing
`output` first in their `source`.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from wikiops.conventions import DEFAULT_RUN_DATE, daily_run_time
from wikiops.functions.times import in_utc, instant
from wikiops.operators.edits import APPLIED
from wikiops.plans.reminders.delivery import (
    find_subscriptions,
    get_sent_marker,
    build_talk_page_edits,
)
from wikiops.plans.rewrites.tasks import (
    plan_task_edits,
    build_scheduled_tasks,
    get_task_revision_ids,
    materialize_task_pages,
)
from wikiops.scratch import materialize
from wikiops.session import run_concurrently
from wikiops.sinks.commits import repeated_if_overtaken
from wikiops.sinks.output import Destination, Output
from wikiops.sinks.revisions import ID_COLUMNS, RevisionLog
from wikiops.sources.snapshot import Snapshot, Source, open_snapshot

DEFAULT_RUN_TIMES = tuple(
    daily_run_time(DEFAULT_RUN_DATE + timedelta(days=n)) for n in range(3)
)


@repeated_if_overtaken
def carry_edits_between_runs(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    first_run: date = DEFAULT_RUN_DATE,
    last_run: date = DEFAULT_RUN_DATE + timedelta(days=2),
    actor_id: int | None = None,
) -> DataFrame:
    """Run the rewrites and reminders day by day, saving their edits as revisions for the next day.

    Pages that the change feed shows as edited or deleted since the snapshot aren't rewritten.
    Edits are attributed to `actor_id`.

    Returns ``run_date``, ``title``, ``page_id`` (null for a page that a run created), ``job``,
    ``old_text`` and ``new_text`` for each saved edit.
    """
    run_dates = (
        first_run + timedelta(days=n) for n in range((last_run - first_run).days + 1)
    )
    log = RevisionLog(open_snapshot(spark, source), Output(spark, output), ID_COLUMNS)
    run_times = list(map(daily_run_time, run_dates))
    saved_edits = _run(
        log, "carry_edits_between_runs", run_times, actor_id, merge_feed=False
    )
    return saved_edits.drop("base_origin")


@repeated_if_overtaken
def run_jobs_on_changing_wiki(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
    actor_id: int | None = None,
) -> DataFrame:
    """Run the rewrites and reminders at each of `run_times`, merging in other users' edits.

    Each run merges the change feed up to its run time, then processes the updated pages. Other
    users may overwrite or delete a run's edits, but those edits remain in the history alongside
    their revisions. Edits are attributed to `actor_id`.

    Returns ``run_date``, ``title``, ``page_id`` (null for a page that a run created), ``job``,
    ``base_origin``, ``old_text`` and ``new_text`` for each saved edit. ``base_origin`` is the
    source of the replaced text: 'snapshot', 'feed' or 'bot'.
    """
    log = RevisionLog(open_snapshot(spark, source), Output(spark, output), ID_COLUMNS)
    utc_run_times = sorted(map(in_utc, run_times))
    return _run(
        log, "run_jobs_on_changing_wiki", utc_run_times, actor_id, merge_feed=True
    )


def _run(
    log: RevisionLog,
    run_name: str,
    run_times: list[datetime],
    actor_id: int | None,
    merge_feed: bool,
) -> DataFrame:
    """Execute pending runs in `run_times` and return the edits of both new and completed runs."""
    wiki = None
    for run_time in run_times:
        completion_marker = f"{run_name} {run_time.isoformat()}"
        sent_marker = get_sent_marker(run_time.date())
        if log.has(completion_marker):
            continue
        if merge_feed:
            log.merge(log.snapshot().recentchanges, run_name, run_time)
        wiki, edits = _plan_daily_edits(
            log.snapshot(),
            wiki,
            run_time.date(),
            not merge_feed,
            not log.has(sent_marker),
        )
        log.save(edits, run_name, run_time, [completion_marker, sent_marker], actor_id)

    run_filter = (col("run") == run_name) & col("rev_timestamp").isin(
        *map(instant, run_times)
    )
    text_cols = "old_text", "rev_text AS new_text"
    saved_edits = log.saves().filter(run_filter)
    return saved_edits.selectExpr(
        "run_date", "title", "page_id", "job", "base_origin", *text_cols
    )


def _plan_daily_edits(
    wiki: Snapshot,
    previous_view: Snapshot | None,
    run_date: date,
    check_feed: bool,
    send_reminders: bool,
) -> tuple[Snapshot, DataFrame]:
    """Return a snapshot with text prefetched for this and previous runs, and the planned edits."""
    tasks, subscriptions = run_concurrently(
        wiki.spark,
        lambda: materialize_task_pages(build_scheduled_tasks(wiki)),
        lambda: find_subscriptions(wiki),
    )
    rev_ids = subscriptions.select(explode(array("schedule", "page_latest")))
    view = wiki.with_texts_fetched(
        get_task_revision_ids(*tasks), rev_ids, earlier=previous_view
    )

    def plan_rewrites() -> DataFrame:
        planned_edits = plan_task_edits(view, *tasks, check_feed=check_feed)
        return materialize(planned_edits.filter(col("status") == APPLIED))

    recipients = subscriptions.filter(lit(send_reminders))
    rewrites, reminder_edits = run_concurrently(
        wiki.spark,
        plan_rewrites,
        lambda: build_talk_page_edits(view, recipients, run_date),
    )
    return view, rewrites.unionByName(reminder_edits, allowMissingColumns=True)
