"""Extract and disable active category links in page text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from wikiops.functions.expressions import LINE_ENDS, regex_alternation
from wikiops.functions.spans import MARK, rewrite_outside
from wikiops.functions.templates import remove_template_calls
from wikiops.functions.titles import linked_title

# The template that disables the category links it wraps, and its aliases.
DISABLING_TEMPLATES = ("Draft categories", "Draft cats", "Draftcat")
DISABLED_SPAN = r"(?i)\{\{" + regex_alternation(DISABLING_TEMPLATES) + r"\|[^{}]++\}\}"
WRAPPER_START = "{{Draft categories|\n"
WRAPPER_END = "}}\n"

LINK_START = r"\[\[Category:"

# Draft categories stay active. They are identified by name prefix or link suffix.
DRAFT_NAME_START = "draft"
DRAFT_LINK_END = r"drafts\]\]"

_ACTIVE_LINK_START = rf"{LINK_START}(?!{DRAFT_NAME_START}|{MARK})"
_ACTIVE_LINK = rf"{_ACTIVE_LINK_START}[^\]]++\]\]"
_UNCLOSED_LINK = rf"{_ACTIVE_LINK_START}[^\]]*+(?!\]\])"
# Each match consumes all text since the previous match, so an unclosed link is scanned only once.
_UP_TO_RUN = rf"(?:[^\[]++|{_UNCLOSED_LINK}|(?!{_ACTIVE_LINK})\[)*+"
_NEXT_RUN = rf"(?i)\G({_UP_TO_RUN})((?:{_ACTIVE_LINK}\n?+)++)"

_UNRENDERED = r"(?is)<!--.*?(?:-->|\z)|<nowiki>.*?(?:</nowiki>|\z)"
_NAMED_LINK = rf"(?i){LINK_START}([^\[\]{{}}|\n]++)(?:\|[^\[\]]*+)?\]\]"


def _mark_exempt_links(text: Column) -> Column:
    """Insert MARK into each link that has DRAFT_LINK_END later on the same line.

    Splitting the text into segments does this in one pass. A lookahead from every link would take
    quadratic time on a line with thousands of links.
    """

    def mark_segment(segment: Column) -> Column:
        marked = regexp_replace(segment, f"(?i){LINK_START}", f"$0{MARK}")
        return when(segment.rlike(rf"(?i){DRAFT_LINK_END}\z"), marked).otherwise(
            segment
        )

    segments = split(text, f"(?i)(?<=[{LINE_ENDS}]|{DRAFT_LINK_END})")
    marked_text = array_join(transform(segments, mark_segment), "")
    return when(text.rlike(f"(?i){DRAFT_LINK_END}"), marked_text).otherwise(text)


def _wrap_runs(masked: Column) -> Column:
    replacement = f"$1{WRAPPER_START}$2{WRAPPER_END}"
    wrapped = regexp_replace(_mark_exempt_links(masked), _NEXT_RUN, replacement)
    return replace(wrapped, lit(MARK))


def disable_categories(text: Column) -> Column:
    """Wrap each run of adjacent active category links in the disabling template.

    Already wrapped links and links to draft categories are left unchanged.
    """
    return rewrite_outside(text, DISABLED_SPAN, _wrap_runs)


def count_wrapped_runs(old_text: Column, new_text: Column) -> Column:
    """Count the runs that `disable_categories` wrapped to turn `old_text` into `new_text`."""
    added_bytes = octet_length(new_text) - octet_length(old_text)
    return (added_bytes / len(WRAPPER_START + WRAPPER_END)).cast("int")


def linked_categories(text: Column) -> Column:
    """Return the distinct stored titles of the categories that `text` assigns its page to.

    Links inside comments, ``nowiki`` tags and the disabling template are ignored.
    """
    rendered = remove_template_calls(
        regexp_replace(text, _UNRENDERED, ""), DISABLING_TEMPLATES
    )
    titles = transform(regexp_extract_all(rendered, lit(_NAMED_LINK), 1), linked_title)
    return array_remove(array_distinct(titles), "")
