"""Build talk page reminder messages from user subscriptions and schedules."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    nullif,
    nvl2,
    sort_array,
    struct,
)

from wikiops.conventions import (
    NAMESPACE_PREFIXES,
    REMINDER_TEMPLATE,
    SCHEDULE_SUBPAGE,
    TEMPLATE,
    USER,
    USER_TALK,
)
from wikiops.functions.schedules import (
    may_be_schedule,
    schedule_entries,
    schedule_owner,
)
from wikiops.operators.ordering import latest_per_key
from wikiops.operators.pages import page_name_lookup, filter_pages
from wikiops.operators.texts import with_text
from wikiops.operators.tuning import with_column_computed_once

# Reminder message parts: the heading prefix (followed by the date), the greeting and the closing.
HEADING = "Automatic reminder: "
GREETING = (
    "Hello {{subst:BASEPAGENAME}}.\n\n"
    "You have scheduled a reminder for yourself for today, shown below:\n----\n"
)
CLOSING = (
    "\n----\nYou can now remove the reminder from your schedule at the /RemindMe.json subpage "
    "of your userpage.\n\nThanks, --~~~~"
)


def template_users(
    templatelinks: DataFrame,
    page: DataFrame,
    template: str = REMINDER_TEMPLATE,
    distinct: bool = False,
) -> DataFrame:
    """Return (``optin_page_id``, ``user_name``) for each user or talk page that uses `template`.

    ``user_name`` is the page's stored title. A user with the template on both pages appears twice
    unless `distinct` is set.
    """
    transclusions = templatelinks.filter(
        (col("tl_namespace") == TEMPLATE)
        & (col("tl_title") == template)
        & col("tl_from_namespace").isin(USER, USER_TALK)
    )
    optins = page.join(
        transclusions, expr("page_id = tl_from"), "left_semi"
    ).selectExpr("page_id AS optin_page_id", "page_title AS user_name")
    if distinct:
        min_page_id = F.min("optin_page_id").alias("optin_page_id")
        return optins.groupBy("user_name").agg(min_page_id).select(*optins.columns)
    return optins


def schedule_pages(page: DataFrame) -> DataFrame:
    """Filter to reminder schedule pages and add the owner's ``user_name``."""
    schedules = filter_pages(page, [USER]).filter(
        col("page_title").endswith(SCHEDULE_SUBPAGE)
    )
    return schedules.withColumn("user_name", schedule_owner("page_title"))


def user_schedules(page: DataFrame, users: DataFrame) -> DataFrame:
    """Return (``user_name``, ``page_id``, ``page_latest``) once per user who has a schedule."""
    schedules = schedule_pages(page_name_lookup(page)).join(
        users, "user_name", "left_semi"
    )
    return schedules.select("user_name", "page_id", "page_latest")


def with_schedule_entries(
    schedules: DataFrame, revision: DataFrame, rev_id_col: str = "page_latest"
) -> DataFrame:
    """Add ``entries`` parsed from the revision in `rev_id_col`; null if missing or malformed."""
    texts = with_text(
        schedules, revision.filter(may_be_schedule(col("rev_text"))), rev_id_col
    )
    return with_column_computed_once(
        texts, "entries", schedule_entries(col("page_text"))
    ).drop("page_text")


def explode_schedule(schedules: DataFrame, revision: DataFrame) -> DataFrame:
    """Explode schedules into one row per entry, with ``pos``, ``due_date`` and ``reminder``."""
    return (
        with_schedule_entries(schedules, revision)
        .select("*", inline("entries"))
        .drop("entries")
    )


def filter_due_entries(entries: DataFrame, run_date: date) -> DataFrame:
    """Filter to entries with a reminder due on `run_date`. Overdue entries are excluded."""
    return entries.filter((col("due_date") == run_date) & isnotnull("reminder"))


def effective_schedules(versions: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the versions of each user's schedule that are in effect for at least one daily run.

    `versions` is deduplicated on ``user_name`` and ``in_force_from`` (the next run date), keeping
    the last row by `order_by`. This limits each window partition to one row per day, however often
    a schedule is saved. Adds ``superseded_on``, the date of the first run to use a later version.
    """
    daily_versions = latest_per_key(versions, ["user_name", "in_force_from"], order_by)
    user_window = Window.partitionBy("user_name").orderBy("in_force_from")
    return daily_versions.withColumn(
        "superseded_on", lead("in_force_from").over(user_window)
    )


def compose_messages(
    reminders: DataFrame,
    run_date: date,
    greeting: str = GREETING,
    closing: str = CLOSING,
) -> DataFrame:
    """Add the ``talk_page``, ``heading`` and ``body`` used to post each ``reminder``."""
    return reminders.withColumns(
        {
            "talk_page": concat(lit(NAMESPACE_PREFIXES[USER_TALK]), "user_name"),
            "heading": lit(HEADING + run_date.isoformat()),
            "body": concat(lit(greeting), "reminder", lit(closing)),
        }
    )


def append_messages(talk_pages: DataFrame, messages: DataFrame) -> DataFrame:
    """Append `messages` as new sections to the ``page_text`` of user talk pages.

    Returns all talk pages, including new ones, with ``talk_page``, ``created``, the number of
    ``sections`` added and the ``new_text``. Each user's sections are collected into a single
    value, whose size is bounded by the length of that user's schedule.
    """
    section = concat(lit("== "), "heading", lit(" ==\n\n"), "body").alias("section")
    sorted_sections = sort_array(collect_list(struct("optin_page_id", "pos", section)))
    additions = messages.groupBy(col("user_name").alias("page_title")).agg(
        count("*").cast("int").alias("sections"),
        array_join(sorted_sections["section"], "\n\n").alias("added"),
    )
    updated_text = concat_ws("\n\n", nullif("page_text", lit("")), "added")
    return talk_pages.join(additions, "page_title", "full").select(
        *talk_pages.columns,
        concat(lit(NAMESPACE_PREFIXES[USER_TALK]), "page_title").alias("talk_page"),
        isnull("page_id").alias("created"),
        coalesce("sections", lit(0)).alias("sections"),
        nvl2("added", updated_text, "page_text").alias("new_text"),
    )
