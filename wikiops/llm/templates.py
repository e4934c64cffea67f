"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wikiops.llm.arrays import (
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    extract_substrings,
    to_numpy,
)
from wikiops.llm.text import LETTER, NUMBER, character_classes, split_characters

# Token kinds, and the prefixes that identify the kind of a serialized slot value.
LITERAL, NUMBER_SLOT, NAME_SLOT, UNIT_SLOT = range(4)
NUMBER_MARK, NAME_MARK, UNIT_MARK = "#@~"
PART_SEPARATOR = "|"

# English number words, measurement and currency units, and common sentence-initial words that are
# capitalized but are not names.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
UNIT_SIGNS = "$€£¥%°"
UNIT_NOUNS = """
    second minute hour day week month year millimeter centimeter meter kilometer millimetre
    centimetre metre kilometre yard mile gram kilogram ton tonne ounce pound liter litre gallon
    dollar cent euro rupee degree
""".split()
OTHER_UNITS = (
    "inch inches foot feet yen percent mm cm m km mph mg g kg lb lbs oz ml l".split()
)
SENTENCE_OPENERS = """
    the an this that these those each every all some there it he she we they you his her their its
    our your my how what which who when where why if then so and but or because after before in on
    at by for from of to with as is are was were do does did can will find calculate compute solve
    determine let given suppose
""".split()

# Ideographs and kana are written without spaces, so each character is a separate token.
_UNSPACED_SCRIPTS = ((0x3040, 0x3100), (0x3400, 0xA000), (0x20000, 0x32400))
_SEPARATOR, _IN_WORD, _IN_NUMBER, _SINGLE = range(4)

# Separators allowed between tokens of the same slot, before a word and before digits respectively.
_WORD_JOINERS, _DIGIT_JOINERS = " \xa0-'’", "/:"


class TokenizedTexts(NamedTuple):
    """A batch of texts as flat arrays of *parts*. In a template, a slot's tokens form one part.

    Each part has a hash and a kind. `tokens` holds the index of its first token in `words`, the
    lowercased token strings. `offsets` holds the index of each text's first part.
    """

    is_template: bool
    hashes: np.ndarray
    kinds: np.ndarray
    tokens: np.ndarray
    words: pa.Array
    offsets: np.ndarray

    @property
    def is_slot(self) -> np.ndarray:
        return self.kinds != LITERAL

    def fillings(self, starts: np.ndarray, width: int) -> pa.Array:
        """Serialize slot values per window, e.g. ``@mary ann||#5|~kg`` for "Mary Ann buys 5 kg"."""
        parts = concat_ranges(starts, np.full(len(starts), width))
        kinds = self.kinds[parts]
        sizes = np.where(
            kinds == LITERAL, 0, self.tokens[parts + 1] - self.tokens[parts]
        )
        words = to_list_array(
            self.words.take(concat_ranges(self.tokens[parts], sizes)),
            lengths_to_offsets(sizes),
        )
        prefixes = pa.array(["", NUMBER_MARK, NAME_MARK, UNIT_MARK]).take(kinds)
        slot_values = pc.binary_join_element_wise(
            prefixes, pc.binary_join(words, " "), ""
        )
        return pc.binary_join(
            to_list_array(slot_values, width * np.arange(len(starts) + 1)),
            PART_SEPARATOR,
        )


def tokenize_plain_and_template(
    texts: pa.Array,
) -> tuple[TokenizedTexts, TokenizedTexts]:
    """Tokenize `texts` into words, numbers and unit symbols, dropping punctuation and whitespace.

    A capitalized word is treated as a name unless it is a common sentence opener.
    Consecutive names merge into one slot, as do "twenty-five", "3 million" and "1/2".
    """
    data, code_points, byte_offsets, text_offsets = split_characters(texts)
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[text_offsets] = True
    roles = _character_role_table().take(code_points)
    between_digits = (
        np.flatnonzero((roles[:-2] == _IN_NUMBER) & (roles[2:] == _IN_NUMBER)) + 1
    )
    inside_text = ~is_boundary[between_digits] & ~is_boundary[between_digits + 1]
    is_digit_separator = np.isin(code_points[between_digits], [ord("."), ord(",")])
    roles[between_digits[inside_text & is_digit_separator]] = _IN_NUMBER

    is_boundary[1:-1] |= (roles[1:] != roles[:-1]) | (roles[1:] == _SINGLE)
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(roles[boundaries[:-1]] != _SEPARATOR)
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]
    words = pc.utf8_lower(
        extract_substrings(data, byte_offsets[starts], byte_offsets[ends])
    )
    plain_hashes = hash_strings(words)
    offsets = np.searchsorted(starts, text_offsets)

    lookup_hashes, lookup_kinds = _word_kind_lookup()
    kinds = lookup_kinds[
        to_numpy(pc.index_in(plain_hashes, lookup_hashes).fill_null(-1))
    ]
    is_capitalized = _uppercase_table().take(code_points[starts])
    has_digits = roles[starts] == _IN_NUMBER
    kinds = np.where(kinds < 0, np.int8(NAME_SLOT) * is_capitalized, kinds)
    kinds[has_digits] = NUMBER_SLOT
    prev_kinds = np.append(np.int8(LITERAL), kinds)
    prev_kinds[offsets] = LITERAL
    kinds[is_capitalized & (ends - starts == 1) & (prev_kinds[:-1] != NUMBER_SLOT)] = (
        NAME_SLOT
    )

    is_part_start = np.ones(len(starts) + 1, bool)
    same_kind = np.flatnonzero((kinds[1:] == kinds[:-1]) & (kinds[1:] != LITERAL)) + 1
    merge_candidates = same_kind[
        (starts[same_kind] - ends[same_kind - 1] == 1) & (kinds[same_kind] != UNIT_SLOT)
    ]
    separators = code_points[ends[merge_candidates - 1]]
    joiner_masks = (
        np.isin(separators, [*map(ord, joiners)])
        for joiners in (_DIGIT_JOINERS, _WORD_JOINERS)
    )
    is_part_start[merge_candidates] = ~np.where(
        has_digits[merge_candidates], *joiner_masks
    )
    is_part_start[offsets] = True
    part_starts = np.flatnonzero(is_part_start)

    # Invert the literal hashes so that template windows never match plain windows.
    placeholders = mix64(np.arange(UNIT_SLOT + 1, dtype=np.uint64))
    template_hashes = np.where(kinds == LITERAL, ~plain_hashes, placeholders[kinds])[
        part_starts[:-1]
    ]
    return (
        TokenizedTexts(
            False,
            plain_hashes,
            np.zeros_like(kinds),
            np.arange(len(starts) + 1),
            words,
            offsets,
        ),
        TokenizedTexts(
            True,
            template_hashes,
            kinds[part_starts[:-1]],
            part_starts,
            words,
            np.searchsorted(part_starts, offsets),
        ),
    )


@cache
def _uppercase_table() -> np.ndarray:
    is_upper = character_classes() == LETTER
    letters = np.flatnonzero(is_upper)
    is_upper[letters] = to_numpy(pc.utf8_is_upper(pa.array(map(chr, letters.tolist()))))
    return is_upper


@cache
def _character_role_table() -> np.ndarray:
    classes = character_classes()
    roles = np.full(len(classes), _SEPARATOR, np.uint8)
    roles[classes == LETTER] = _IN_WORD
    roles[classes == NUMBER] = _IN_NUMBER
    for start, stop in _UNSPACED_SCRIPTS:
        roles[start:stop][classes[start:stop] == LETTER] = _SINGLE
    roles[list(map(ord, UNIT_SIGNS))] = _SINGLE
    return roles


@cache
def _word_kind_lookup() -> tuple[pa.Array, np.ndarray]:
    """Return the hashes of known words and their kinds, with a trailing -1 for unknown words."""
    units = [
        *UNIT_SIGNS,
        *UNIT_NOUNS,
        *(f"{noun}s" for noun in UNIT_NOUNS),
        *OTHER_UNITS,
    ]
    kinds = (
        dict.fromkeys(SENTENCE_OPENERS, LITERAL)
        | dict.fromkeys(NUMBER_WORDS, NUMBER_SLOT)
        | dict.fromkeys(units, UNIT_SLOT)
    )
    return pa.array(hash_strings(pa.array(kinds.keys()))), np.array(
        [*kinds.values(), -1], np.int8
    )
