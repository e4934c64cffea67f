import json
from datetime import date

from tests.results import rows, read_output, values
from tests.wiki_builder import at
from wikiops.conventions import REMINDER_TEMPLATE, USER_TALK
from wikiops.operators.reminders import CLOSING, GREETING
from wikiops.plans.reminders.delivery import (
    POST_SUMMARY,
    append_talk_messages,
    backfill_missed_reminders,
    send_due_reminders,
)


def schedule(*entries):
    """Build a JSON test schedule from (day of January 2024, text) pairs."""
    return json.dumps([[f"2024-01-{day:02}", text] for day, text in entries])


def test_each_date_is_posted_once_despite_malformed_schedule(spark, wiki, output):
    wiki.subscribe("Ada_L", schedule((14, "past"), (15, "today"), (16, "tomorrow")))
    wiki.subscribe("Bo", "{bad")

    for day in (15, 16, 15):
        send_due_reminders(spark, wiki.write(), output, run_date=date(2024, 1, day))

    messages_df = read_output(spark, output, "messages")
    assert rows(messages_df, "heading", "reminder") == [
        ("Automatic reminder: 2024-01-15", "today"),
        ("Automatic reminder: 2024-01-16", "tomorrow"),
    ]
    edit_metadata = set(rows(messages_df, "talk_page", "section", "summary", "minor"))
    assert edit_metadata == {("User talk:Ada_L", "new", POST_SUMMARY, False)}


def test_duplicate_opt_in_sends_twice_unless_once_per_user(spark, wiki):
    wiki.subscribe("Ada", schedule((15, "hi")))
    wiki.use_template(wiki.page("Ada", namespace=USER_TALK), REMINDER_TEMPLATE)

    assert send_due_reminders(spark, wiki.write(), dry_run=True).count() == 2
    assert (
        send_due_reminders(
            spark, wiki.write(), once_per_user=True, dry_run=True
        ).count()
        == 1
    )


def test_talk_pages_are_updated_created_or_left_unchanged(spark, wiki, output):
    wiki.subscribe("Ada", schedule((15, "z"), (15, "a")))
    wiki.subscribe("Bo", schedule((15, "b")))
    ada = wiki.page("Ada", "Hello\n", USER_TALK)
    cy = wiki.page("Cy", None, USER_TALK)

    for _ in range(2):
        append_talk_messages(spark, wiki.write(), output)

    def format_section(text):
        return f"== Automatic reminder: 2024-01-15 ==\n\n{GREETING}{text}{CLOSING}"

    assert rows(read_output(spark, output, "talk_pages").drop("page_latest")) == [
        (
            "User talk:Ada",
            ada,
            False,
            2,
            f"Hello\n\n\n{format_section('z')}\n\n{format_section('a')}",
        ),
        ("User talk:Bo", None, True, 1, format_section("b")),
        ("User talk:Cy", cy, False, 0, None),
    ]


def test_backfill_uses_schedule_as_of_noon_and_overwrites_per_date(
    spark, wiki, empty, output
):
    page = wiki.subscribe("Ada", schedule((12, "old"), (13, "old"), (14, "old")))
    wiki.revision(
        page, schedule((12, "new"), (13, "new"), (14, "new")), at(days=-2, hours=12)
    )
    wiki.revision(page, None, at(days=-2, hours=12, microseconds=1))
    days = [date(2024, 1, day) for day in (12, 13, 14)]

    def read_reminders():
        return [
            values(read_output(spark, output, f"reminders/{day}"), "reminder")
            for day in days
        ]

    backfill_missed_reminders(
        spark, wiki.write(), output, first_run=days[0], last_run=days[2]
    )
    assert read_reminders() == [["old"], ["new"], []]
    backfill_missed_reminders(spark, empty, output, first_run=days[0], last_run=days[0])
    assert read_reminders() == [[], ["new"], []]
