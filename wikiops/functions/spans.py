"""Rewrite text while preserving protected spans."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    when,
    zip_with,
)

from wikiops.functions.expressions import Rewrite, let

# PLACEHOLDER replaces each span in masked text. MARK never occurs in masked text, so a rewrite can
# use it as a sentinel. If the input already contains either character, it is masked like a span.
PLACEHOLDER = "\x01"
MARK = "\x02"


def _mask_pattern(protected_pattern: str) -> str:
    return f"(?:{protected_pattern})|[{PLACEHOLDER}{MARK}]"


def mask_spans(text: Column, protected_pattern: str) -> Column:
    """Replace each match of `protected_pattern` with a single placeholder character."""
    return regexp_replace(text, _mask_pattern(protected_pattern), PLACEHOLDER)


def _restore_spans(masked: Column, spans: Column) -> Column:
    def interleave(segments: Column) -> Column:
        pairs = zip_with(
            segments, spans, lambda segment, span: concat_ws("", segment, span)
        )
        return when(size(segments) == size(spans) + 1, array_join(pairs, ""))

    return let(split(masked, PLACEHOLDER), interleave)


def rewrite_outside(text: Column, protected_pattern: str, rewrite: Rewrite) -> Column:
    """Apply `rewrite` to `text`, keeping matches of `protected_pattern` verbatim and in place.

    Each span is masked with one placeholder character, so the rewrite's patterns can match across
    it. The text is unchanged if spans are nested, or if the rewrite would drop or duplicate one.
    """

    def rewrite_and_restore(spans: Column) -> Column:
        no_spans = size(spans) == 0
        rewritten = let(
            when(no_spans, text).otherwise(mask_spans(text, protected_pattern)),
            lambda masked: when(
                no_spans | ~masked.rlike(protected_pattern), rewrite(masked)
            ),
        )
        return _restore_spans(rewritten, spans)

    matches = regexp_extract_all(text, lit(_mask_pattern(protected_pattern)), 0)
    return coalesce(let(matches, rewrite_and_restore), text)
