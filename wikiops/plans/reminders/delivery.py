"""Jobs that deliver due reminders and backfill missed reminders after an outage."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, inline, isnull, lit, when

from wikiops.conventions import DEFAULT_RUN_DATE, USER, USER_TALK, daily_run_time
from wikiops.functions.schedules import first_run_date, filter_issued_entries
from wikiops.functions.titles import qualified_title
from wikiops.operators.pages import page_name_lookup, filter_pages
from wikiops.operators.pruning import bloom_filter
from wikiops.operators.reminders import (
    append_messages,
    compose_messages,
    filter_due_entries,
    explode_schedule,
    effective_schedules,
    template_users,
    user_schedules,
    with_schedule_entries,
)
from wikiops.operators.texts import with_text
from wikiops.scratch import materialize
from wikiops.sinks.commits import repeated_if_overtaken
from wikiops.sinks.output import Destination, Output
from wikiops.sinks.page_texts import refresh_texts
from wikiops.sinks.revisions import RevisionLog
from wikiops.sources.snapshot import Snapshot, Source, open_snapshot

# Edit summary used when posting a reminder.
POST_SUMMARY = "Task 68: Post scheduled reminder"
POST_JOB = "send_due_reminders"


def reminder_revisions(wiki: Snapshot) -> DataFrame:
    """Return the current revision IDs of the subscribers' schedule pages."""
    optins = template_users(wiki.templatelinks, wiki.page)
    return user_schedules(wiki.page, optins).select("page_latest")


def _get_talk_pages(wiki: Snapshot) -> DataFrame:
    return page_name_lookup(filter_pages(wiki.page, [USER_TALK]))


def find_subscriptions(wiki: Snapshot, once_per_user: bool = False) -> DataFrame:
    """Return opt-ins that have a ``schedule``, with the ID and ``page_latest`` of any talk page."""
    optins = materialize(
        template_users(wiki.templatelinks, wiki.page, distinct=once_per_user)
    )
    schedules = user_schedules(wiki.page, optins).selectExpr(
        "user_name", "page_latest AS schedule"
    )
    talk_pages = _get_talk_pages(wiki).selectExpr(
        "page_title AS user_name", "page_id", "page_latest"
    )
    subscriber_pages = talk_pages.join(optins, "user_name", "left_semi")
    return materialize(
        optins.join(schedules, "user_name").join(subscriber_pages, "user_name", "left")
    )


def _build_due_messages(
    wiki: Snapshot, run_date: date, once_per_user: bool
) -> DataFrame:
    optins = template_users(wiki.templatelinks, wiki.page, distinct=once_per_user)
    entries = explode_schedule(
        user_schedules(wiki.page, optins), wiki.current_revisions(USER)
    )
    due = filter_due_entries(entries, run_date).join(optins, "user_name")
    return compose_messages(
        due.select("optin_page_id", "pos", "user_name", "reminder"), run_date
    )


def send_due_reminders(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    once_per_user: bool = False,
    dry_run: bool = False,
) -> DataFrame:
    """Post the reminders scheduled for `run_date` (UTC) to subscribers' talk pages.

    Users who opted in on both their user page and talk page receive each reminder twice, unless
    `once_per_user` is set. Each message is appended idempotently to the ``messages`` table as an
    edit that adds a new section. Returns ``optin_page_id``, ``pos``, ``user_name``, ``reminder``,
    ``talk_page``, ``heading`` and ``body``.
    """
    messages = _build_due_messages(
        open_snapshot(spark, source), run_date, once_per_user
    )
    if dry_run:
        return messages
    messages = materialize(messages)
    metadata = {
        "run_date": run_date,
        "section": "new",
        "summary": POST_SUMMARY,
        "minor": False,
    }
    posts = messages.withColumns({name: lit(value) for name, value in metadata.items()})
    Output(spark, output).table("messages").append_new(
        posts, ["run_date", "optin_page_id", "pos"]
    )
    return messages


@repeated_if_overtaken
def append_talk_messages(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    once_per_user: bool = False,
    dry_run: bool = False,
) -> DataFrame:
    """Append the reminders due on `run_date` to user talk pages, creating any missing pages.

    Pages are saved as revisions on top of those from earlier runs in `output`, so sections from
    other dates are preserved and reruns for the same date are idempotent. The ``talk_pages`` table
    holds all user talk pages and is updated incrementally by later runs. Returns ``talk_page``,
    ``page_id``, ``created``, ``sections`` and ``new_text`` for the pages that received a message.
    """
    wiki = open_snapshot(spark, source)
    columns = ["talk_page", "page_id", "created", "sections", "new_text"]
    if dry_run:
        subscriptions = find_subscriptions(wiki, once_per_user)
        return _append_due_reminders(wiki, subscriptions, run_date).select(columns)
    out = Output(spark, output)
    log = RevisionLog(wiki, out)
    marker = get_sent_marker(run_date)
    if not log.has(marker):
        snapshot = log.snapshot()
        edits = build_talk_page_edits(
            snapshot, find_subscriptions(snapshot, once_per_user), run_date
        )
        log.save(edits, "append_talk_messages", daily_run_time(run_date), [marker])
    posts = log.saves().filter(col("job") == POST_JOB)
    posts = posts.withColumn("created", isnull("rev_parent_id"))
    _refresh_talk_pages(out, log.snapshot(), posts)
    run_posts = posts.filter(col("run_date") == run_date)
    existing_id = when(~col("created"), col("rev_page"))
    return run_posts.select(
        "title", existing_id, "created", "sections", "rev_text"
    ).toDF(*columns)


def _refresh_talk_pages(out: Output, wiki: Snapshot, posts: DataFrame) -> None:
    """Refresh ``talk_pages``, adding post metadata where the current revision is in `posts`."""
    post_metadata = posts.selectExpr("rev_id AS page_latest", "created", "sections")
    pages = _get_talk_pages(wiki).join(post_metadata, "page_latest", "left")
    page_metadata = pages.select(
        qualified_title("page_namespace", "page_title").alias("talk_page"),
        expr("if(created, NULL, page_id) AS page_id"),
        expr("created IS TRUE AS created"),
        expr("coalesce(sections, 0) AS sections"),
        "page_latest",
    )
    table = out.keyed_table("talk_pages", ["talk_page"])
    refresh_texts(table, materialize(page_metadata), wiki.current_revisions(USER_TALK))


def get_sent_marker(run_date: date) -> str:
    """Return the `RevisionLog` idempotency marker for the reminders posted for `run_date`."""
    return f"{POST_JOB} {run_date}"


def build_talk_page_edits(
    wiki: Snapshot, subscriptions: DataFrame, run_date: date
) -> DataFrame:
    """Build the reminder edits for `run_date` in the schema that `RevisionLog.save` expects."""
    metadata = {
        "page_namespace": USER_TALK,
        "job": POST_JOB,
        "summary": POST_SUMMARY,
        "minor": False,
    }
    renames = {
        "talk_page": "title",
        "page_latest": "base_rev_id",
        "page_text": "old_text",
    }
    edits = _append_due_reminders(wiki, subscriptions, run_date).withColumnsRenamed(
        renames
    )
    return materialize(
        edits.withColumns({name: lit(value) for name, value in metadata.items()})
    )


def _append_due_reminders(
    wiki: Snapshot, subscriptions: DataFrame, run_date: date
) -> DataFrame:
    schedules = subscriptions.selectExpr(
        "user_name", "schedule AS page_latest"
    ).distinct()
    due = filter_due_entries(
        explode_schedule(schedules, wiki.current_revisions(USER)), run_date
    )
    reminders = due.select("user_name", "pos", "reminder").join(
        subscriptions, "user_name"
    )
    messages = materialize(compose_messages(reminders, run_date))
    targets = messages.selectExpr(
        "user_name AS page_title", "page_id", "page_latest"
    ).dropna()
    page_texts = with_text(
        targets.distinct(), wiki.current_revisions(USER_TALK), wanted=targets
    )
    return append_messages(page_texts, messages)


def backfill_missed_reminders(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    first_run: date = DEFAULT_RUN_DATE - timedelta(days=7),
    last_run: date = DEFAULT_RUN_DATE - timedelta(days=1),
    dry_run: bool = False,
) -> DataFrame:
    """Find the reminders that missed daily runs would have sent, using point-in-time schedules.

    Writes one ``reminders/<date>`` table per run, so each date can be reprocessed independently.
    Returns ``user_name``, ``run_date``, ``pos``, the schedule's ``rev_id`` and ``reminder``.
    """
    wiki = open_snapshot(spark, source)
    versions = materialize(_get_schedule_versions(wiki, first_run, last_run))
    issued = filter_issued_entries(
        "entries", col("in_force_from"), col("superseded_on")
    )
    reminders = (
        with_schedule_entries(versions, wiki.revision, "rev_id")
        .select("user_name", "rev_id", inline(issued))
        .filter(col("due_date") <= last_run)
        .selectExpr("user_name", "due_date AS run_date", "pos", "rev_id", "reminder")
    )
    if dry_run:
        return reminders
    reminders = materialize(reminders)
    days = [
        first_run + timedelta(days=n) for n in range((last_run - first_run).days + 1)
    ]
    daily_tables = {
        f"reminders/{day}": reminders.filter(col("run_date") == day) for day in days
    }
    Output(spark, output).replace_tables(daily_tables)
    return reminders


def _get_schedule_versions(
    wiki: Snapshot, first_run: date, last_run: date
) -> DataFrame:
    """Return the subscribers' schedule revisions in effect for the given runs, without text."""
    schedules = user_schedules(wiki.page, template_users(wiki.templatelinks, wiki.page))
    effective_from = greatest(first_run_date("rev_timestamp"), lit(first_run))
    versions = (
        bloom_filter(wiki.revision, "rev_page", schedules.select("page_id"))
        .join(schedules, expr("rev_page = page_id"))
        .select(
            "user_name",
            effective_from.alias("in_force_from"),
            "rev_timestamp",
            "rev_id",
        )
        .filter(col("in_force_from") <= last_run)
    )
    return effective_schedules(versions, ["rev_timestamp", "rev_id"])
