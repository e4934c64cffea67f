"""Split a text column into flat arrays of characters, words and lines."""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wikiops.llm.arrays import (
    interval_mask,
    to_byte_buffer,
    hash_strings,
    lengths_to_offsets,
    parent_indices,
    mix64,
    segment_sums,
    to_numpy,
    window_hashes,
)

OTHER, LETTER, NUMBER, WHITE = range(4)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to `LETTER`, `NUMBER`, `WHITE` or `OTHER`."""
    classes = np.full(0x110000, OTHER, np.uint8)
    # Letters and numbers are assigned only in the first four planes, and never to surrogates.
    code_points = np.r_[:0xD800, 0xE000:0x40000]
    characters = pa.array(map(chr, code_points.tolist()), pa.string())
    classes[code_points[to_numpy(pc.utf8_is_alpha(characters))]] = LETTER
    classes[code_points[to_numpy(pc.utf8_is_numeric(characters))]] = NUMBER
    classes[list(map(ord, WHITE_SPACE))] = WHITE
    return classes


class Characters(NamedTuple):
    """The characters of a batch of texts, stored as flat arrays."""

    data: np.ndarray
    points: np.ndarray
    byte_offsets: np.ndarray
    text_offsets: np.ndarray


def split_characters(texts: pa.Array) -> Characters:
    """Return the bytes, code points, byte offset per character and character offset per text."""
    data, offsets = to_byte_buffer(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    return Characters(
        data, code_points, byte_offsets, np.searchsorted(byte_offsets, offsets)
    )


class Parts(NamedTuple):
    """The flattened words or lines of a batch of texts, with each text's start offset."""

    strings: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_lines(texts: pa.Array) -> Parts:
    """Split on line feeds; an empty text yields one empty line."""
    lines = pc.split_pattern(texts, "\n")
    return Parts(
        lines.flatten(), lengths_to_offsets(to_numpy(pc.list_value_length(lines)))
    )


def split_words(texts: pa.Array) -> Parts:
    """Split on ASCII whitespace, dropping empty strings."""
    words = pc.ascii_split_whitespace(texts)
    strings = words.flatten()
    offsets = lengths_to_offsets(to_numpy(pc.list_value_length(words)))
    is_nonempty = to_numpy(pc.binary_length(strings)) > 0
    return Parts(strings.filter(is_nonempty), lengths_to_offsets(is_nonempty)[offsets])


def count_characters(texts: pa.Array, chars: str) -> np.ndarray:
    """Count the characters in each text that are in `chars`, which must be ASCII."""
    data, offsets = to_byte_buffer(texts)
    table = bytes(chr(byte) in chars for byte in range(256))
    match_positions = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(table), bool)
    )
    return np.diff(np.searchsorted(match_positions, offsets))


def count_repeated_lines(lines: Parts, mask: np.ndarray) -> np.ndarray:
    """Count, per text, the lines selected by `mask` that duplicate an earlier line."""
    codes = to_numpy(lines.strings.dictionary_encode().indices)
    _, first_indices = np.unique(
        parent_indices(lines.counts) * len(codes) + codes, return_index=True
    )
    is_duplicate = mask.copy()
    is_duplicate[first_indices] = False
    return segment_sums(is_duplicate, lines.offsets)


def in_repeated_windows(words: Parts, width: int) -> np.ndarray:
    """Return a mask of the words covered by a `width`-word n-gram that repeats within its text."""
    text_indices = parent_indices(words.counts)
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + width <= words.offsets[1:][text_indices]
    )
    salts = mix64(np.arange(len(words.offsets), dtype=np.uint64))
    hashes = (window_hashes(hash_strings(words.strings), width) ^ salts[text_indices])[
        starts
    ]
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    duplicate_starts = starts[to_numpy(pc.is_in(pa.array(hashes), duplicate_hashes))]
    return interval_mask(duplicate_starts, duplicate_starts + width, len(text_indices))
