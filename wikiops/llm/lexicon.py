"""Detect abusive terms, including misspelled and obfuscated forms, and score them in context.

Words are lowercased, and leetspeak and homoglyphs are mapped to the letters they resemble.
Invisible characters are removed and spelled-out words are joined before lookup in a `FuzzyTrie`.
The context window around a hit indicates whether the term is directed at someone or is only quoted
or mentioned.

Terms may contain several words. In scripts written without spaces, each letter is treated as a
word, so their terms are also matched as phrases and can be found in the middle of a clause.
"""

import unicodedata
from collections.abc import Sequence
from functools import cache, cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wikiops.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
    run_boundaries,
    extract_substrings,
    segment_sums,
)
from wikiops.llm.fuzzy_trie import FuzzyTrie
from wikiops.llm.phrases import PhraseTrie
from wikiops.llm.text import LETTER, NUMBER, Parts, character_classes, split_characters

# Common English insults, and harmless words that would otherwise fuzzy-match them.
INSULTS = """
    asshole bastard bitch clown cretin disgusting dumbass fuck fucker fucking idiot idiotic imbecile
    jerk loser moron pathetic scum scumbag stupid trash vermin worthless
""".split()
FUZZY_MATCH_EXCLUSIONS = """
    batch birch blown boron botch bucking butch bustard closer crash crown discussing ditch ducking
    flown hitch idiom itch laser loner looser lose loses lover lower maroon mormon mucking pitch
    poser pucker rash sucking thrash tucker tucking witch wordless
""".split()

# Common abusive English phrases made up of individually harmless words.
ABUSIVE_PHRASES = [
    "drop dead",
    "go to hell",
    "kill yourself",
    "screw you",
    "waste of oxygen",
]
TERMS = [*INSULTS, *ABUSIVE_PHRASES]

# Cue words indicating that a term is mentioned or negated, and cue words that address a person.
MENTION_CUES = """
    word words term terms slur insult phrase means called calling said says wrote quote quoted
    not never wort sagte nannte mot dit palabra dijo
""".split()
SECOND_PERSON_CUES = (
    "you your yourself u ur du dich dein tu toi vous tú eres usted".split()
)

# Leetspeak substitutions, the character used to mask a letter, and quotation marks.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
MASK_CHAR = "*"
QUOTES = "\"'`«»‘’‚“”„‹›「」『』"

# Code point ranges of scripts without spaces: Thai and Lao, Burmese, Khmer, kana and ideographs. In
# these scripts, only the quote character itself shows whether it opens or closes a quotation.
UNSPACED_SCRIPT_RANGES = [
    range(0xE00, 0xF00),
    range(0x1000, 0x10A0),
    range(0x1780, 0x1800),
    range(0x3040, 0x3100),
    range(0x3400, 0xA000),
    range(0x20000, 0x40000),
]
OPENING_QUOTES = "‘“「『"
CLOSING_QUOTES = "’”」』"

# Punctuation that a phrase match cannot span.
CLAUSE_TERMINATORS = ".!?;:。！？；："

# Cyrillic and Greek letters mapped to their Latin lookalikes, and characters treated as invisible:
# the soft hyphen, zero-width characters and combining accents.
HOMOGLYPHS = dict(zip("асԁеіјкморѕтхуαικνορυ", "acdeijkmopstxyaikvopu", strict=True))
INVISIBLE_CODE_POINTS = [
    0xAD,
    0x200B,
    0x200C,
    0x200D,
    0x2060,
    0xFEFF,
    *range(0x300, 0x370),
]

# Minimum run of single letters, each separated by one character, that is joined into a word.
MIN_SPELLED_OUT_LETTERS = 4

# Minimum word lengths at which one and two edits are allowed, respectively. A phrase allows two
# edits in total.
EDIT_LENGTH_THRESHOLDS = (5, 9)

# Number of words on each side of a hit to search for cue words and for quotation marks.
CUE_WINDOW, QUOTE_WINDOW = 4, 30

# Log odds that a hit is abusive: the baseline, then the adjustment for each context feature.
_PLAIN = 2.0
_QUOTED = -3.5
_MENTIONED = -2.5
_ADDRESSED = 1.5

HITS_SCHEMA = (
    "array<struct<term int, edits int, start bigint, end bigint, abuse float>>"
)


class Lexicon:
    """Matches `terms`, as returned by `normalize_terms`. Cues and exclusions can't be terms."""

    def __init__(self, terms: Sequence[str]):
        reserved = {*FUZZY_MATCH_EXCLUSIONS, *MENTION_CUES, *SECOND_PERSON_CUES}
        self.terms = [term for term in dict.fromkeys(terms) if term not in reserved]

    def __reduce__(self):
        return Lexicon, (self.terms,)

    def find(self, texts: pa.Array) -> pa.StructArray:
        """Return ``n_words`` and ``hits`` (see `HITS_SCHEMA`) for each text.

        Each hit holds the ``term`` index, the edit distance (``edits``), its byte range in the
        text, and the probability of ``abuse``. Plain numbers never match.
        """
        words = _tokenize(texts)
        entries, edits = self._trie.search(words.folded, words.starts, words.ends)
        matched = np.flatnonzero((entries >= 0) & (entries < len(self._singles)))
        matched = matched[_have_letters(words, matched)]
        word_matches = np.array(
            [matched, matched, self._singles[entries[matched]], edits[matched]]
        )
        can_extend = partial(_same_clause_as_next, words)
        phrase_matches = self._phrases.search(
            words.folded, words.starts, words.ends, can_extend
        )
        matches = np.hstack([word_matches, phrase_matches])
        first_words, last_words, terms, edits = matches[
            :, np.argsort(matches[0], kind="stable")
        ]
        base_offsets = words.first_bytes[_text_indices(words, first_words)]
        hits = to_struct_array(
            term=terms.astype(np.int32),
            edits=edits.astype(np.int32),
            start=words.byte_offsets[words.starts[first_words]] - base_offsets,
            end=words.byte_offsets[words.ends[last_words]] - base_offsets,
            abuse=self._abuse(words, entries, first_words, last_words).astype(
                np.float32
            ),
        )
        hit_offsets = np.searchsorted(first_words, words.offsets)
        return to_struct_array(
            n_words=np.diff(words.offsets), hits=to_list_array(hits, hit_offsets)
        )

    @cached_property
    def _singles(self) -> np.ndarray:
        """Indices of the single-word terms, which are the first entries in the trie."""
        return np.flatnonzero([" " not in term for term in self.terms])

    @cached_property
    def _trie(self) -> FuzzyTrie:
        fuzzy_terms = {
            term: _allowed_edits(term) for term in self.terms if " " not in term
        }
        exact_terms = dict.fromkeys(
            [*MENTION_CUES, *SECOND_PERSON_CUES, *FUZZY_MATCH_EXCLUSIONS], 0
        )
        return FuzzyTrie(fuzzy_terms | exact_terms, swaps=True)

    @cached_property
    def _phrases(self) -> PhraseTrie:
        phrases = {
            term_id: term.split()
            for term_id, term in enumerate(self.terms)
            if " " in term
        }
        return PhraseTrie(phrases, _allowed_edits, len(EDIT_LENGTH_THRESHOLDS))

    def _abuse(
        self,
        words: "_Words",
        entries: np.ndarray,
        first_words: np.ndarray,
        last_words: np.ndarray,
    ) -> np.ndarray:
        text_indices = _text_indices(words, first_words)

        def get_window(radius: int) -> tuple[np.ndarray, np.ndarray]:
            start = np.maximum(first_words - radius, words.offsets[text_indices])
            return start, np.minimum(
                last_words + radius + 1, words.offsets[text_indices + 1]
            )

        def has_cue(first_entry: int, count: int) -> np.ndarray:
            cues = np.flatnonzero(
                (entries >= first_entry) & (entries < first_entry + count)
            )
            window_bounds, hit_bounds = (
                np.searchsorted(cues, get_window(radius)) for radius in (CUE_WINDOW, 0)
            )
            return (window_bounds != hit_bounds).any(axis=0)

        mentioned = has_cue(len(self._singles), len(MENTION_CUES))
        addressed = has_cue(
            len(self._singles) + len(MENTION_CUES), len(SECOND_PERSON_CUES)
        )
        quoted = _in_quotes(words, first_words, *get_window(QUOTE_WINDOW))
        logits = (
            _PLAIN
            + _MENTIONED * mentioned
            + np.where(quoted, _QUOTED, _ADDRESSED * addressed)
        )
        return 1 / (1 + np.exp(-logits))


def _allowed_edits(word: str) -> int:
    return sum(len(word) >= length for length in EDIT_LENGTH_THRESHOLDS)


def normalize_terms(terms: Sequence[str]) -> list[str]:
    """Return each term as space-separated normalized words, dropping terms with no words."""
    words = split_normalized_words(pa.array(terms, pa.string()))
    return list(filter(None, pc.binary_join(to_list_array(*words), " ").to_pylist()))


def split_normalized_words(texts: pa.Array) -> Parts:
    """Split `texts` into words, normalized for lookup."""
    words = _tokenize(texts)
    data = np.frombuffer(str(words.folded, "utf-32-le").encode(), np.uint8)
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    return Parts(
        extract_substrings(data, byte_offsets[words.starts], byte_offsets[words.ends]),
        words.offsets,
    )


class _Words(NamedTuple):
    """A tokenized batch of texts: characters, word boundaries and each text's first word index."""

    points: np.ndarray
    folded: np.ndarray
    byte_offsets: np.ndarray
    text_offsets: np.ndarray
    first_bytes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


# Sentinel values for non-word characters. Word characters all normalize to larger values.
_SKIPPED, _GAP, _QUOTE, _MASK = range(4)


@cache
def _normalization_table() -> np.ndarray:
    code_points = np.flatnonzero(np.isin(character_classes(), [LETTER, NUMBER]))
    lowercased = pc.utf8_lower("".join(map(chr, code_points.tolist()))).as_py()
    table = np.full(0x110000, _GAP, "<u4")
    normalized = "".join(map(_normalize_letter, lowercased)).translate(
        str.maketrans(HOMOGLYPHS)
    )
    table[code_points] = np.frombuffer(normalized.encode("utf-32-le"), "<u4")
    table[list(map(ord, LEETSPEAK_MAP))] = list(map(ord, LEETSPEAK_MAP.values()))
    (
        table[list(map(ord, QUOTES))],
        table[ord(MASK_CHAR)],
        table[INVISIBLE_CODE_POINTS],
    ) = (_QUOTE, _MASK, _SKIPPED)
    return table


def _normalize_letter(letter: str) -> str:
    """Map fullwidth or styled letters to ASCII. Accents distinguish words, so they cost an edit."""
    base = unicodedata.normalize("NFKC", letter)
    return (
        base.lower() if len(base) == 1 and base.isascii() and base.isalpha() else letter
    )


def _tokenize(texts: pa.Array) -> _Words:
    # Append a space to each text to separate its words and punctuation from the next text.
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    _, code_points, byte_offsets, text_offsets = split_characters(padded)
    normalized = _normalization_table().take(code_points)
    masks = np.flatnonzero(normalized == _MASK)
    normalized[
        masks[(normalized[masks - 1] > _MASK) & (normalized[masks + 1] > _MASK)]
    ] = ord(MASK_CHAR)
    first_bytes = byte_offsets[text_offsets[:-1]]
    bounds = _word_bounds(normalized, text_offsets)
    words = _Words(
        code_points, normalized, byte_offsets, text_offsets, first_bytes, *bounds
    )
    visible = _remove_characters(words, np.flatnonzero(normalized == _SKIPPED))
    return _remove_characters(visible, _find_spelled_out_separators(visible))


def _word_bounds(
    normalized: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    bounds = np.flatnonzero(np.diff(normalized > _MASK, prepend=False))
    letters = np.flatnonzero(normalized >= UNSPACED_SCRIPT_RANGES[0].start)
    if len(letters := letters[_is_unspaced(normalized[letters])]):
        splits = np.setdiff1d(np.append(letters, letters + 1), bounds)
        bounds = np.sort(np.concatenate([bounds, splits, splits]))
    starts, ends = bounds[::2], bounds[1::2]
    return starts, ends, np.searchsorted(starts, text_offsets)


def _is_unspaced(code_points: np.ndarray) -> np.ndarray:
    bounds = [
        bound
        for script in UNSPACED_SCRIPT_RANGES
        for bound in (script.start, script.stop)
    ]
    return np.searchsorted(bounds, code_points, side="right") % 2 == 1


def _remove_characters(words: _Words, positions: np.ndarray) -> _Words:
    """Remove the characters at `positions` and recompute the word boundaries."""
    if not len(positions):
        return words
    code_points, normalized, byte_offsets = (
        np.delete(array, positions) for array in words[:3]
    )
    text_offsets = words.text_offsets - np.searchsorted(positions, words.text_offsets)
    bounds = _word_bounds(normalized, text_offsets)
    return _Words(
        code_points, normalized, byte_offsets, text_offsets, words.first_bytes, *bounds
    )


def _find_spelled_out_separators(words: _Words) -> np.ndarray:
    """Return the positions of the separators in spelled-out words such as "s.c.u.m"."""
    is_text_start = np.zeros(len(words.starts) + 1, bool)
    is_text_start[words.offsets] = True
    has_gap = words.starts[1:] > words.ends[:-1]
    joinable = (
        (words.ends[1:] - words.starts[:-1] == 3) & has_gap & ~is_text_start[1:-1]
    )
    runs = np.diff(run_boundaries(joinable))
    return words.ends[:-1][
        joinable & np.repeat(runs >= MIN_SPELLED_OUT_LETTERS - 1, runs)
    ]


def _text_indices(words: _Words, found: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.offsets, found, side="right") - 1


def _same_clause_as_next(words: _Words, found: np.ndarray) -> np.ndarray:
    has_next = found + 1 < words.offsets[_text_indices(words, found) + 1]
    gaps = np.where(has_next, words.starts[found + has_next] - words.ends[found], 0)
    separators = words.points[concat_ranges(words.ends[found], gaps)]
    return has_next & (
        segment_sums(
            _is_in_charset(separators, CLAUSE_TERMINATORS), lengths_to_offsets(gaps)
        )
        == 0
    )


def _is_in_charset(code_points: np.ndarray, charset: str) -> np.ndarray:
    return np.isin(code_points, list(map(ord, charset)))


def _have_letters(words: _Words, found: np.ndarray) -> np.ndarray:
    lengths = words.ends[found] - words.starts[found]
    classes = character_classes()[
        words.points[concat_ranges(words.starts[found], lengths)]
    ]
    return segment_sums(classes == LETTER, lengths_to_offsets(lengths)) > 0


def _in_quotes(
    words: _Words, found: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Return whether the nearest quotes before and after each word open and close a quotation."""
    quotes = np.flatnonzero(words.folded == _QUOTE)
    after_word = words.folded[quotes - 1] > _MASK
    before_word = words.folded[quotes + 1] > _MASK
    unspaced = _is_unspaced(words.folded[quotes - 1]) | _is_unspaced(
        words.folded[quotes + 1]
    )
    use_quote_type = unspaced & _is_in_charset(
        words.points[quotes], OPENING_QUOTES + CLOSING_QUOTES
    )
    is_opening = np.where(
        use_quote_type,
        _is_in_charset(words.points[quotes], OPENING_QUOTES),
        before_word,
    )
    # Any other quote character inside a word is an apostrophe.
    is_quote = use_quote_type | ~(after_word & before_word)
    quotes = quotes[is_quote]
    is_opening = is_opening[is_quote]
    if not len(quotes):
        return np.zeros(len(found), bool)
    # Attach opening quotes to the next word and closing quotes to the previous word.
    attached_words = np.searchsorted(words.starts, quotes) - ~is_opening
    next_quote = np.searchsorted(quotes, words.starts[found])
    before = np.maximum(next_quote - 1, 0)
    after = np.minimum(next_quote, len(quotes) - 1)
    same_text = np.equal(
        *np.searchsorted(words.text_offsets, quotes[[before, after]], "right")
    )
    in_window = (attached_words[before] >= start) & (attached_words[after] < stop)
    return is_opening[before] & ~is_opening[after] & in_window & same_text
