"""Column expressions for dispute noticeboard cases.

Each case has a heading, a status and, while open, a do-not-archive marker (a hold).
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
)

from wikiops.functions.expressions import (
    LINE_ENDS,
    ColumnOrName,
    let,
    regex_alternation,
)

# Closed case statuses, and patterns for the status template and the do-not-archive marker.
CLOSED_STATUSES = ("reject", "resolve", "resolved", "fail", "failed", "close", "closed")
STATUS_START = r"\{\{DR case status\|"
DO_NOT_ARCHIVE_START = r"<!-- \[\[User:DoNotArchiveUntil"
DO_NOT_ARCHIVE_TEMPLATE = r"\{\{User:ClueBot III/DoNotArchiveUntil\|[0-9]++\}\}"

_COMMENT_END = f"[^{LINE_ENDS}]*?-->"
_DO_NOT_ARCHIVE_PATTERN = (
    f"{DO_NOT_ARCHIVE_START}{_COMMENT_END}{DO_NOT_ARCHIVE_TEMPLATE}<!--{_COMMENT_END}"
)
_CASE_PATTERN = (
    rf"(?dim)^== (.*) ==\n{STATUS_START}([^}}\n]*+)\}}\}}.*+(\n{DO_NOT_ARCHIVE_START})?"
)


def _closed_case_marker_pattern(statuses: Sequence[str]) -> str:
    return rf"(?i)({STATUS_START}{regex_alternation(statuses)}\}}\}})\n{_DO_NOT_ARCHIVE_PATTERN}"


def release_holds(
    text: ColumnOrName, statuses: Sequence[str] = CLOSED_STATUSES
) -> Column:
    """Remove do-not-archive markers on the line immediately after a closed status."""
    return regexp_replace(text, _closed_case_marker_pattern(statuses), "$1")


def releasable_holds(
    text: ColumnOrName, statuses: Sequence[str] = CLOSED_STATUSES
) -> Column:
    """Count the do-not-archive markers that `release_holds` would remove."""
    return regexp_count(text, lit(_closed_case_marker_pattern(statuses)))


def is_closed(status: Column) -> Column:
    """Return whether `status` is a closed status (case-insensitive)."""
    return status.rlike(rf"(?i)\A{regex_alternation(CLOSED_STATUSES)}\z")


def board_cases(text: ColumnOrName) -> Column:
    """Parse noticeboard cases into an array of (heading, place, status, held) structs.

    Cases are deduplicated by heading, keeping the first occurrence.
    """

    def parse_case(case: Column, position: Column) -> Column:
        return struct(
            regexp_extract(case, _CASE_PATTERN, 1).alias("heading"),
            position.alias("place"),
            regexp_extract(case, _CASE_PATTERN, 2).alias("status"),
            (regexp_extract(case, _CASE_PATTERN, 3) != "").alias("held"),
        )

    def deduplicate_by_heading(sorted_cases: Column) -> Column:
        return F.filter(
            sorted_cases,
            lambda case, i: ~case["heading"].eqNullSafe(
                get(sorted_cases, i - 1)["heading"]
            ),
        )

    cases = transform(regexp_extract_all(text, lit(_CASE_PATTERN), 0), parse_case)
    return let(sort_array(cases), deduplicate_by_heading)
