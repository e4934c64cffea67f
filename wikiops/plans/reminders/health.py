"""Health checks for invalid subscriptions and schedule entries that prevent reminder delivery."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull, when

from wikiops.conventions import DEFAULT_RUN_DATE, USER
from wikiops.functions.schedules import schedule_length
from wikiops.functions.titles import to_display_title
from wikiops.operators.lookups import flag_listed
from wikiops.operators.reminders import (
    explode_schedule,
    schedule_pages,
    template_users,
    user_schedules,
)
from wikiops.operators.texts import with_text
from wikiops.sources.snapshot import Source, open_snapshot


def explode_reminder_schedules(
    spark: SparkSession, source: Source, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return one row per reminder schedule entry, whether or not its owner has opted in.

    Returns ``page_id``, ``pos``, ``user_name``, ``due_date``, ``reminder`` and the ``state`` as of
    `run_date`: 'past', 'due', 'future', or 'malformed' for an entry that can never be delivered.
    """
    wiki = open_snapshot(spark, source)
    entries = explode_schedule(schedule_pages(wiki.page), wiki.current_revisions(USER))
    state = (
        when(expr("due_date IS NULL OR reminder IS NULL"), "malformed")
        .when(col("due_date") < run_date, "past")
        .when(col("due_date") == run_date, "due")
        .otherwise("future")
    )
    reminders = entries.select("page_id", "pos", "user_name", "due_date", "reminder")
    return reminders.withColumn("state", state)


def reminder_subscribers(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per reminder subscriber with the subscription's validation results.

    Returns ``user_name``, the number of ``optins``, the ``has_account`` flag, the state of
    the ``schedule`` ('missing', 'unreadable', 'invalid' or 'ok') and its number of ``entries``.
    """
    wiki = open_snapshot(spark, source)
    optins = template_users(wiki.templatelinks, wiki.page)
    state = when(isnull("page_text"), "unreadable").when(isnull("entries"), "invalid")
    schedules = (
        with_text(user_schedules(wiki.page, optins), wiki.current_revisions(USER))
        .withColumn("entries", schedule_length(col("page_text")))
        .select("user_name", state.otherwise("ok").alias("schedule"), "entries")
    )
    subscribers = (
        optins.groupBy("user_name")
        .agg(count("*").alias("optins"))
        .join(schedules, "user_name", "left")
        .fillna({"schedule": "missing"})
        .withColumn("account", to_display_title("user_name"))
    )
    accounts = wiki.actor.filter("actor_user IS NOT NULL").select("actor_name")
    flagged_subscribers = flag_listed(subscribers, "account", accounts, "has_account")
    return flagged_subscribers.select(
        "user_name", "optins", "has_account", "schedule", "entries"
    )
