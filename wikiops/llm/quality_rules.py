"""Rule-based quality filtering: line-level cleaning followed by document-level checks.

Menus and footers are stripped from otherwise useful pages, while pages that are mostly navigation
are rejected. Each row is evaluated independently, so the plan is a scan with no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wikiops.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
    segment_sums,
    to_numpy,
)
from wikiops.llm.tables import (
    temp_column_name,
    sanitized_text,
    replace_text,
    with_computed_columns,
)
from wikiops.llm.text import (
    Parts,
    count_characters,
    count_repeated_lines,
    in_repeated_windows,
    split_lines,
    split_words,
)
from wikiops.llm.workers import apply_to_column
from wikiops.operators.tuning import with_column_computed_once

SYMBOLS = "#*$%&|<>"
# Symbols that are rare in prose, and separators used between menu entries.
LOUD_MARKS = "!?#*$%&<>=~^_{}[]@+\\"
MENU_SEPARATORS = ("|", ">", ">>", "»", "›", "·", "•", "→", "::")

SENTENCE_END = r"""[.!?…।؟]["'”’»)\]]*(\s|$)|[。！？]"""
NAVIGATION_PHRASES = (
    r"^\W*(skip to (main )?content|back to top|(read|show|load) more|click here"
    r"|(next|previous) (page|post|article)|(sign|log) (in|out|up))\W*$"
)
BOILERPLATE_PHRASES = (
    r"all rights reserved|©|copyright (\(c\) )?\d{4}|licensed under|released under .*licen[cs]e"
    r"|(privacy|cookie) policy|terms of (use|service)|(site uses|we use) cookies"
    r"|enable javascript|subscribe to our newsletter|lorem ipsum"
)

_QUALITY_RESULT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, n_punctuation_lines bigint, "
    "n_navigation_lines bigint, n_boilerplate_lines bigint, lost_chars bigint, clean_text string"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line and document filters. Phrases are case-insensitive RE2 patterns.

    A line fails the *navigation* rule if it is a menu whose entries average at most
    `menu_entry_words` words, or if it matches a navigation phrase. Otherwise, it fails the
    *boilerplate* rule if it has at most `notice_words` words and contains a boilerplate phrase.
    Otherwise, it fails the *punctuation* rule if it has no sentence terminator or its
    symbol-to-word ratio exceeds `loud_marks_per_word`. Blank lines never fail.

    A document fails the base checks if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of its words are in repeated n-grams of length `repeat_window`. It is also
    rejected if its failed lines contain more than `max_loss_percent` of its word characters.
    """

    menu_entry_words: int = 4
    navigation_phrases: str = NAVIGATION_PHRASES
    notice_words: int = 20
    boilerplate_phrases: str = BOILERPLATE_PHRASES
    loud_marks_per_word: float = 1.0
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_loss_percent: int = 30


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the ``kept`` flag, ``clean_text`` with failed lines removed, and quality metrics.

    Metrics on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` and ``base_failed`` (too short or too repetitive). Cleaning metrics:
    ``n_punctuation_lines``, ``n_navigation_lines``, ``n_boilerplate_lines`` and ``lost_chars``.

    Null or empty text gets zero counts and is rejected. Each row is evaluated independently on its
    full text, so duplicate rows get the same result. Existing columns with these names are replaced.
    """
    return with_computed_columns(
        docs, partial(_evaluate_rules, rules=rules), _QUALITY_RESULT_SCHEMA
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that pass `judge_quality`, with their failed lines removed."""
    temp_column = temp_column_name()
    evaluate = partial(_evaluate_rules, rules=rules)
    result = apply_to_column(
        docs.sparkSession,
        evaluate,
        sanitized_text(),
        f"struct<{_QUALITY_RESULT_SCHEMA}>",
    )
    passing_docs = with_column_computed_once(docs, temp_column, result).filter(
        col(temp_column).kept
    )
    return replace_text(passing_docs, col(temp_column).clean_text).drop(temp_column)


def _evaluate_rules(texts: pa.Array, rules: QualityRules) -> pa.Array:
    lines = split_lines(texts)
    line_words = split_words(lines.strings)
    words = Parts(line_words.strings, line_words.offsets[lines.offsets])
    line_chars = segment_sums(
        to_numpy(pc.utf8_length(words.strings)), line_words.offsets
    )

    fails_punctuation, is_navigation, is_boilerplate = _flag_failed_lines(
        lines.strings, line_words, rules
    )
    passed = ~(fails_punctuation | is_navigation | is_boilerplate)
    clean_lines = to_list_array(
        lines.strings.filter(passed), lengths_to_offsets(passed)[lines.offsets]
    )

    word_chars = segment_sums(line_chars, lines.offsets)
    lost_chars = segment_sums(line_chars * ~passed, lines.offsets)
    n_repeat_words = segment_sums(
        in_repeated_windows(words, rules.repeat_window), words.offsets
    )
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * words.counts
    base_failed = (words.counts < rules.min_words) | is_repetitive
    return to_struct_array(
        n_words=words.counts,
        word_chars=word_chars,
        n_symbols=count_characters(texts, SYMBOLS),
        n_dup_lines=count_repeated_lines(lines, line_words.counts > 0),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed & (100 * lost_chars <= rules.max_loss_percent * word_chars),
        n_punctuation_lines=segment_sums(fails_punctuation, lines.offsets),
        n_navigation_lines=segment_sums(is_navigation, lines.offsets),
        n_boilerplate_lines=segment_sums(is_boilerplate, lines.offsets),
        lost_chars=lost_chars,
        clean_text=pc.binary_join(clean_lines, pa.scalar("\n", lines.strings.type)),
    )


def _flag_failed_lines(
    lines: pa.Array, words: Parts, rules: QualityRules
) -> tuple[np.ndarray, ...]:
    """Return mutually exclusive line masks for punctuation, navigation and boilerplate failures."""
    n_words = words.counts
    is_short = n_words <= rules.notice_words
    short_lines = lines.filter(is_short)

    def has_phrase(pattern: str) -> np.ndarray:
        matches = np.zeros(len(lines), bool)
        matches[is_short] = to_numpy(
            pc.match_substring_regex(short_lines, pattern, ignore_case=True)
        )
        return matches

    n_separators = segment_sums(
        to_numpy(pc.is_in(words.strings, pa.array(MENU_SEPARATORS))), words.offsets
    )
    has_short_entries = n_words - n_separators <= rules.menu_entry_words * (
        n_separators + 1
    )
    is_navigation = (n_separators >= 2) & has_short_entries | has_phrase(
        rules.navigation_phrases
    )
    is_boilerplate = ~is_navigation & has_phrase(rules.boilerplate_phrases)
    lacks_sentence_end = (n_words > 0) & ~to_numpy(
        pc.match_substring_regex(lines, SENTENCE_END)
    )
    is_symbol_heavy = (
        count_characters(lines, LOUD_MARKS) > rules.loud_marks_per_word * n_words
    )
    return (
        (lacks_sentence_end | is_symbol_heavy) & ~is_navigation & ~is_boilerplate,
        is_navigation,
        is_boilerplate,
    )
