"""Parse reminder schedules: hand-written JSON arrays of ``["YYYY-MM-DD", text]`` pairs."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    get,
    left,
    length,
    struct,
    transform,
    when,
)

from wikiops.conventions import REMINDER_HOUR_UTC, SCHEDULE_SUBPAGE
from wikiops.functions.expressions import ColumnOrName, let
from wikiops.functions.json_arrays import parse_nested_arrays, parse_json_string
from wikiops.functions.times import DAY, add_duration, utc_date

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_FALSY_JSON_SCALAR = r'\A(?:null|false|""|-?0(?:\.0++)?(?:[eE].*)?)\z'


def _parse_entry(items: Column, pos: Column) -> Column:
    def parse_date(date_str: Column) -> Column:
        return when(date_str.rlike(_ISO_DATE), date_str.try_cast("date"))

    reminder = get(items, 1)
    return struct(
        pos.alias("pos"),
        let(parse_json_string(get(items, 0)), parse_date).alias("due_date"),
        when(
            ~reminder.rlike(_FALSY_JSON_SCALAR),
            coalesce(parse_json_string(reminder), reminder),
        ).alias("reminder"),
    )


def may_be_schedule(text: Column) -> Column:
    """Check whether the first character of `text` could start a JSON array (a cheap prefilter)."""
    return reduce(or_, (text.startswith(char) for char in "[ \t\r\n"))


def schedule_length(text: Column) -> Column:
    """Count a schedule's entries, or return null if it is not a strictly valid JSON array."""
    return array_size(parse_nested_arrays(text))


def schedule_entries(text: Column) -> Column:
    """Parse a schedule into an array of (pos, due_date, reminder); null if not a valid JSON array.

    ``due_date`` is null unless the entry starts with a valid date. ``reminder`` is null if the
    entry's second item is missing, null, empty, zero or false; other non-strings are kept as JSON.
    Entries are parsed independently, regardless of their length or nesting depth.
    """
    return transform(parse_nested_arrays(text), _parse_entry)


def filter_issued_entries(entries: ColumnOrName, start: Column, end: Column) -> Column:
    """Keep entries with a reminder due in [`start`, `end`). A null `end` means no upper bound."""

    def is_issued(entry: Column) -> Column:
        in_period = (entry["due_date"] >= start) & (
            end.isNull() | (entry["due_date"] < end)
        )
        return in_period & entry["reminder"].isNotNull()

    return F.filter(entries, is_issued)


def schedule_owner(title: ColumnOrName) -> Column:
    """Extract the owner's username, in stored form, from a schedule's stored title."""
    return left(title, length(title) - len(SCHEDULE_SUBPAGE))


def first_run_date(saved_at: ColumnOrName) -> Column:
    """Return the date of the first daily run that picks up a schedule saved at `saved_at`."""
    cutoff_offset = DAY - timedelta(hours=REMINDER_HOUR_UTC, microseconds=1)
    return utc_date(add_duration(saved_at, cutoff_offset))
