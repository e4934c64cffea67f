"""Parse and edit template calls in page text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_prepend,
    concat,
    get,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from wikiops.functions.expressions import (
    WHITE_SPACE,
    ColumnOrName,
    let,
    escape_replacement,
    regex_alternation,
)
from wikiops.functions.titles import linked_title


def set_template_parameter(text: ColumnOrName, parameter: str, value: str) -> Column:
    """Set the first ``|parameter=`` in `text` to `value`, matching the name case-insensitively.

    The old value ends at the next whitespace or closing brace. The text is unchanged if `value`
    already follows the equals sign, so the operation is idempotent.
    """
    whitespace = f"[{WHITE_SPACE}]*+"
    prefix = (
        rf"(?>.*?\|{whitespace}(?i:{re.escape(parameter)}){whitespace}={whitespace})"
    )
    pattern = rf"(?s)\A(?<kept>{prefix})(?!{re.escape(value)})[^{WHITE_SPACE}}}]*+"
    return regexp_replace(text, pattern, "${kept}" + escape_replacement(value))


def transcluded_text(template_text: ColumnOrName) -> Column:
    """Return the transcluded part of a template by stripping its ``noinclude`` sections."""
    return regexp_replace(template_text, r"(?is)<noinclude>.*?(?:</noinclude>|\z)", "")


def called_templates(text: Column) -> Column:
    """Return the stored titles of the templates called in `text`."""
    call_pattern = lit(r"\{\{\s*+(?i:Template:)?+([^{}|]++)(?=\||\}\})")
    return transform(regexp_extract_all(text, call_pattern, 1), linked_title)


def remove_template_calls(text: Column, names: Sequence[str]) -> Column:
    """Remove calls to the templates in `names`, including any nested content.

    Unclosed calls are treated as plain text. Calls without nested braces are removed by regex;
    brace matching runs only if other calls remain.
    """
    start_pattern = rf"(?i)\{{\{{{regex_alternation(names)}\|"

    def remove_nested_calls(remaining: Column) -> Column:
        tokens = regexp_extract_all(remaining, lit(r"\}\}|\{\{[^{}]*+|[^{}]++|[{}]"), 0)
        stripped = let(
            tokens,
            lambda toks: _concat_outside_calls(
                toks, _find_closed_calls(toks, start_pattern)
            ),
        )
        return when(remaining.rlike(start_pattern), stripped).otherwise(remaining)

    return let(
        regexp_replace(text, rf"{start_pattern}[^{{}}]*+\}}\}}", ""),
        remove_nested_calls,
    )


def _find_closed_calls(tokens: Column, start_pattern: str) -> Column:
    """Return the ``first`` and ``last`` token index of each closed call matching `start_pattern`.

    A brace's depth is derived from its rank among all braces and among braces of the same type.
    When sorted by depth and position, a call's opening brace directly precedes its closing brace.
    """

    def build_brace(pos: Column, rank: Column) -> Column:
        is_opening = tokens[pos] != "}}"
        return struct(pos.alias("at"), rank.alias("rank"), is_opening.alias("opens"))

    def with_depth(brace: Column, rank_in_type: Column) -> Column:
        balance = 2 * rank_in_type - brace.rank
        depth = when(brace.opens, balance).otherwise(-balance - 1)
        return struct(
            depth.alias("depth"), brace.at.alias("at"), brace.opens.alias("opens")
        )

    def sort_by_depth(braces: Column) -> Column:
        by_type = F.filter(braces, lambda b: b.opens), F.filter(
            braces, lambda b: ~b.opens
        )
        return sort_array(concat(*(transform(group, with_depth) for group in by_type)))

    def match_braces(sorted_braces: Column) -> Column:
        def to_call_range(brace: Column, index: Column) -> Column:
            next_brace = get(sorted_braces, index + 1)
            is_match = (
                brace.opens
                & (next_brace.depth == brace.depth)
                & tokens[brace.at].rlike(start_pattern)
            )
            return when(
                is_match, struct(brace.at.alias("first"), next_brace.at.alias("last"))
            )

        return array_compact(transform(sorted_braces, to_call_range))

    def get_brace_position(token: Column, pos: Column) -> Column:
        return when(token.startswith("{{") | (token == "}}"), pos)

    braces = transform(
        array_compact(transform(tokens, get_brace_position)), build_brace
    )
    return let(let(braces, sort_by_depth), match_braces)


def _concat_outside_calls(tokens: Column, calls: Column) -> Column:
    """Concatenate the `tokens` outside all `calls`, i.e. where every opened call has closed."""

    def concat_gap(end: Column, start: Column) -> Column:
        return array_join(
            F.slice(tokens, end + 2, greatest(start - end - 1, lit(0))), ""
        )

    def concat_all_gaps(call_ranges: Column) -> Column:
        ends = array_prepend(sort_array(call_ranges["last"]), -1)
        starts = array_append(sort_array(call_ranges["first"]), size(tokens))
        return array_join(zip_with(ends, starts, concat_gap), "")

    return let(calls, concat_all_gaps)
