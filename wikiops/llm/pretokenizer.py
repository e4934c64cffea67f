r"""Regex-free pre-tokenization for byte pair encoding (BPE).

Texts are split into pre-tokens ("pieces") that match the standard byte-level BPE pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

The lookahead is encoded in the character classes, so a small finite automaton can detect piece
boundaries. Each character defines a state transition function. Function composition is associative,
so the states at all positions can be computed with a single vectorized prefix scan.
"""

from functools import cache

import numpy as np
import pyarrow as pa

from wikiops.llm.arrays import to_binary_array
from wikiops.llm.text import (
    LETTER,
    NUMBER,
    OTHER,
    WHITE,
    character_classes,
    split_characters,
)

# Additional character classes. The last whitespace before a non-whitespace character is attached to
# it if it is a space, and is a separate piece otherwise. An apostrophe may start a one- or
# two-letter contraction.
LEADING_SPACE, LAST_WHITE, SHORT_CONTRACTION, LONG_CONTRACTION = range(4, 8)
NUM_CLASSES = 8

# States OTHER, LETTER, NUMBER and WHITE mean "inside a run of that class". Additional states:
BETWEEN_PIECES, AFTER_SPACE, ONE_LETTER_LEFT, TWO_LETTERS_LEFT = range(4, 8)
NUM_STATES = 8

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the pieces of `texts` as byte slices, and the index of each text's first piece."""
    data, code_points, byte_offsets, text_offsets = split_characters(texts)
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[text_offsets] = True
    is_boundary[:-1] |= _piece_starts(
        _classify_code_points(code_points, is_last=is_boundary[1:]),
        is_first=is_boundary[:-1],
    )
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, byte_offsets[boundaries]), np.searchsorted(
        boundaries, text_offsets
    )


def _classify_code_points(code_points: np.ndarray, is_last: np.ndarray) -> np.ndarray:
    classes = character_classes().take(code_points)
    is_whitespace = classes == WHITE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_last[:-1]
    )
    is_space = code_points[last_whitespace] == ord(" ")
    classes[last_whitespace] = np.where(is_space, LEADING_SPACE, LAST_WHITE)
    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix):
            matches = matches[~is_last[matches + offset]]
            matches = matches[code_points[matches + offset + 1] == ord(letter)]
        classes[matches] = SHORT_CONTRACTION if len(suffix) == 1 else LONG_CONTRACTION
    return classes


def _step(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a character of `char_class`, and whether it starts a new piece."""
    if (state, char_class) == (TWO_LETTERS_LEFT, LETTER):
        return ONE_LETTER_LEFT, False
    if (state, char_class) == (ONE_LETTER_LEFT, LETTER):
        return BETWEEN_PIECES, False
    if char_class in (SHORT_CONTRACTION, LONG_CONTRACTION):
        if state in (OTHER, AFTER_SPACE):
            return OTHER, False
        return (
            ONE_LETTER_LEFT if char_class == SHORT_CONTRACTION else TWO_LETTERS_LEFT
        ), True
    if char_class in (OTHER, LETTER, NUMBER, WHITE):
        return char_class, state not in (char_class, AFTER_SPACE)
    return AFTER_SPACE if char_class == LEADING_SPACE else BETWEEN_PIECES, True


@cache
def _build_automaton() -> tuple[np.ndarray, np.ndarray]:
    """Enumerate the transition functions of all possible substrings and build their lookup tables.

    Function ``k`` is the transition for class ``k``, and ``NUM_CLASSES + k`` is the transition for
    that class at the start of a text. The first table holds the composition of two functions (row
    first, then column). The second holds whether a character starts a piece after a substring that
    includes the start of a text. Both are read with `_look_up`.
    """
    states = range(NUM_STATES)
    classes = range(NUM_CLASSES)
    transitions = [
        tuple(_step(state, char_class)[0] for state in states) for char_class in classes
    ]
    transitions += [
        (_step(BETWEEN_PIECES, char_class)[0],) * NUM_STATES for char_class in classes
    ]

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    for transition in transitions:
        extended = {compose(transition, base) for base in transitions[:NUM_CLASSES]}
        transitions += sorted(extended - set(transitions))

    composition_table = np.zeros((256, 256), np.uint16)
    start_table = np.zeros((256, 256), bool)
    for row, transition in enumerate(transitions):
        composition_table[row, : len(transitions)] = [
            transitions.index(compose(transition, f)) for f in transitions
        ]
        start_table[row, :NUM_CLASSES] = [
            _step(transition[BETWEEN_PIECES], char_class)[1] for char_class in classes
        ]
    return composition_table, start_table


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows << 8 | columns)


def _scan(transitions: np.ndarray, composition_table: np.ndarray) -> np.ndarray:
    """Prefix-scan `transitions`: recurse on composed pairs, then fill in the even positions."""
    prefixes = transitions.copy()
    if len(transitions) > 1:
        prefixes[1::2] = _scan(
            _look_up(composition_table, transitions[:-1:2], transitions[1::2]),
            composition_table,
        )
        prefixes[2::2] = _look_up(
            composition_table, prefixes[1:-1:2], transitions[2::2]
        )
    return prefixes


def _piece_starts(classes: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    composition_table, start_table = _build_automaton()
    prefixes = _scan(classes + np.uint16(NUM_CLASSES) * is_first, composition_table)
    return _look_up(start_table, np.roll(prefixes, 1), classes) | is_first
