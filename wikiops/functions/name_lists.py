"""Parse lists of usernames delimited by comment markers in page text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import instr, regexp_replace, split, substring, when

from wikiops.functions.expressions import case_when

Markers = Sequence[tuple[str, str]]

# Start and end markers of the trusted list: the current pair, then the legacy pair.
TRUSTED_LIST_MARKERS = (
    ("<!-- autopatrol list start -->", "<!-- autopatrol list end -->"),
    ("<!-- whitelist start -->", "<!-- whitelist end -->"),
)
USER_BULLET = r"(?dm)^\* \{\{user2\|(.*?)\}\}"


def _extract_between(text: Column, start_marker: str, end_marker: str) -> Column:
    """Extract the text between two markers, excluding the line break next to each marker."""
    start_pos = instr(text, start_marker) + (len(start_marker) + 1)
    length = instr(text, end_marker) - 1 - start_pos
    return when(length >= 0, substring(text, start_pos, length))


def listed_names(text: Column, markers: Markers = TRUSTED_LIST_MARKERS) -> Column:
    """Return the list's lines with user bullet markup stripped, or null if there is no list.

    Uses the first pair of `markers` whose start marker is present; its end marker is required.
    Text after a bullet stays in the entry, so an annotated entry matches no username.
    """
    body = case_when(
        (text.contains(start), _extract_between(text, start, end))
        for start, end in markers
    )
    return split(regexp_replace(body, USER_BULLET, "$1"), "\n")
