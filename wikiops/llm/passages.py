"""Split text into hashed lines, sliding word windows and segments for deduplication.

A *window* is the shortest run of normalized words, starting or ending at a given word, that reaches
a byte threshold or `PASSAGE_WORDS` words. Its *anchor* is a minimizer: the smallest hash among the
runs of a third of that size inside it, so identical windows have the same anchor in any context.
Adjacent windows usually share an anchor, and those that do form a *segment* (or "stretch").
"""

import re
import string
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from wikiops.llm.arrays import (
    to_byte_buffer,
    to_binary_array,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_struct_array,
    run_boundaries,
    mix64,
    segment_sums,
    to_numpy,
)

# A run of this many words counts as a passage regardless of its byte length.
PASSAGE_WORDS = 50

# Punctuation stripped from the start and end of a word, respectively.
OPENING_MARKS = "\"'«‘“„¿¡"
CLOSING_MARKS = "\"'»’”.,;:!?。、"

_IS_SPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
# Characters that NFKC normalizes to a space.
_WIDE_SPACE = re.compile(rb"\xc2\xa0|\xe2\x80[\x80-\x8a\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
# The first code point after the Latin, Greek and Cyrillic alphabets.
_ALPHABETS_END = 0x530
_INDEX_MASK = np.uint64(2**32 - 1)


def normalize(word: bytes) -> bytes:
    """Normalize a word for comparison.

    Signs, operators and brackets are preserved, as is word-internal or standalone punctuation.
    """
    folded = unicodedata.normalize(
        "NFKC", word.strip().decode(errors="replace")
    ).casefold()
    return (folded.lstrip(OPENING_MARKS).rstrip(CLOSING_MARKS) or folded).encode()


def normalize_all(words: pa.Array) -> pa.Array:
    """Apply `normalize` to binary `words`, vectorizing the common case where lowercase suffices."""
    is_simple = to_numpy(
        pc.match_substring_regex(words.view(pa.string()), _simple_word_pattern())
    )
    folded = pc.utf8_lower(
        pc.ascii_trim_whitespace(words.filter(is_simple).view(pa.string()))
    )
    stripped = pc.utf8_rtrim(pc.utf8_ltrim(folded, OPENING_MARKS), CLOSING_MARKS)
    simple = pc.if_else(pc.equal(stripped, ""), folded, stripped).view(pa.binary())
    fallback = pa.array(map(normalize, to_numpy(words.filter(~is_simple))), pa.binary())
    indices = (
        np.where(is_simple, np.cumsum(is_simple), len(simple) + np.cumsum(~is_simple))
        - 1
    )
    return pa.concat_arrays([simple, fallback]).take(indices)


@cache
def _simple_word_pattern() -> str:
    """Return a regex for words of non-combining characters that normalize to their lowercase."""
    characters = list(map(chr, range(_ALPHABETS_END)))
    simple_chars = (
        rf"\x{{{ord(character):x}}}"
        for character, lower in zip(characters, pc.utf8_lower(characters).to_pylist())
        if unicodedata.normalize("NFKC", character).casefold() == lower
        and not unicodedata.combining(character)
    )
    return rf"\A[{''.join(simple_chars)}]*\z"


def units_and_stretches(texts: pa.Array, line_feeds: int, size: int | None) -> pa.Array:
    """Return each text's units (``level`` 0) and segments of `size`-byte windows (``level`` 1).

    Units are delimited by `line_feeds` consecutive line feeds. Each entry has an ``anchor``, a
    ``digest`` that distinguishes entries with the same anchor, and ``start`` and ``end`` offsets.
    """
    words = _tokenize(texts)
    levels = [_hash_units(texts, words, line_feeds)]
    if size is not None:
        levels.append(_hash_segments(words, size))
    text_ids, anchor, digest, start, end = table = np.hstack(levels)
    level = (np.arange(table.shape[1]) >= levels[0].shape[1]).astype(np.int8)
    order = np.argsort(text_ids, kind="stable")
    entries = to_struct_array(
        anchor=anchor, digest=digest, start=start, end=end, level=level
    ).take(order)
    return to_list_array(
        entries, np.searchsorted(text_ids[order], np.arange(len(texts) + 1))
    )


def _hash_units(texts: pa.Array, words: "_Words", line_feeds: int) -> np.ndarray:
    """Hash each unit that contains a letter or digit. Its span includes trailing blank lines."""
    data, offsets = to_byte_buffer(texts)
    line_starts = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    bases = offsets[words.owners]
    line_first_words = np.searchsorted(bases + words.starts, line_starts)
    line_ids = parent_indices(np.diff(line_first_words, append=len(bases)))
    bounds = run_boundaries(
        words.owners, np.cumsum(np.diff(line_ids, prepend=0) >= line_feeds)
    )
    first_words = bounds[:-1]
    starts = np.maximum(line_starts[line_ids[first_words]], bases[first_words])
    ends = np.minimum(
        np.append(starts, len(data))[1:], offsets[words.owners[first_words] + 1]
    )
    digest_halves = words.digests(first_words, bounds[1:]).T
    table = np.array(
        [
            words.owners[first_words],
            *digest_halves,
            starts - bases[first_words],
            ends - bases[first_words],
        ]
    )
    return table[:, segment_sums(words.is_worded, bounds) > 0]


def _hash_segments(words: "_Words", size: int) -> np.ndarray:
    starts, stops = words.windows(size)
    inner_starts, inner_stops = words.runs(size // 3, PASSAGE_WORDS // 3)
    prefix_sums = np.append(np.uint64(0), np.cumsum(words.hashes))
    hashes = mix64(prefix_sums[inner_stops] - prefix_sums[inner_starts])
    num_started = lengths_to_offsets(
        np.bincount(inner_starts, minlength=len(prefix_sums))
    )
    num_ended = np.cumsum(np.bincount(inner_stops, minlength=len(prefix_sums)))
    minimizers = _range_argmin(hashes, num_started[starts], num_ended[stops])
    bounds = run_boundaries(minimizers)
    starts = starts[bounds[:-1]]
    stops = stops[bounds[1:] - 1]
    anchors = hashes[minimizers[bounds[:-1]]].view(np.int64)
    digests = words.digests(starts, stops)[:, 0]
    byte_spans = words.starts[starts], words.ends[stops - 1]
    return np.array([words.owners[starts], anchors, digests, *byte_spans])


def windows(marked: pa.StructArray, size: int) -> pa.Array:
    """Hash every window in the ``stretches`` of each ``text``, using half the hash as anchor."""
    texts = marked.field("text").to_pylist()
    segments = marked.field("stretches")
    counts = to_numpy(pc.list_value_length(segments))
    starts, ends = map(to_numpy, segments.flatten().flatten())
    spans = zip(parent_indices(counts).tolist(), starts.tolist(), ends.tolist())
    words = _tokenize(
        pa.array(
            [texts[text_id][start:end] for text_id, start, end in spans], pa.binary()
        )
    )
    word_starts, word_stops = words.windows(size)
    segment_ids, (anchor, digest) = (
        words.owners[word_starts],
        words.digests(word_starts, word_stops).T,
    )
    entries = to_struct_array(
        anchor=anchor,
        digest=digest,
        start=starts[segment_ids] + words.starts[word_starts],
        end=starts[segment_ids] + words.ends[word_stops - 1],
    )
    return to_list_array(
        entries, np.searchsorted(segment_ids, lengths_to_offsets(counts))
    )


class _Words(NamedTuple):
    """Tokenized texts, with each word's text index and byte span (extending to the next word).

    `normal` holds the normalized words, each followed by a space, and is indexed by `offsets`.
    """

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    is_worded: np.ndarray
    normal: bytes
    offsets: np.ndarray

    def runs(self, size: int, max_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return bounds of the shortest runs in one text that reach `size` bytes or `max_words`."""
        starts = np.arange(len(self.owners))
        stops_by_size = np.searchsorted(self.offsets, self.offsets[:-1] + max(size, 1))
        stops = np.minimum(stops_by_size, starts + max_words)
        in_same_text = np.append(self.owners, -1)[stops - 1] == self.owners
        return starts[in_same_text], stops[in_same_text]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of the shortest passages that start or end at each word, in order."""
        starts, stops = self.runs(size, PASSAGE_WORDS)
        text_stops = np.cumsum(np.bincount(self.owners))[self.owners[starts]]
        # Also extend each run one word at a time, stopping just before the end of the next run.
        limits = np.minimum(np.append(stops, len(self.offsets))[1:], text_stops + 1)
        counts = np.maximum(limits - stops, 1)
        return np.repeat(starts, counts), concat_ranges(stops, counts)

    def digests(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the 128-bit digest of each run as two int64 values."""
        normalized = self.normal
        bounds = zip(self.offsets[starts].tolist(), self.offsets[stops].tolist())
        packed = b"".join(
            [xxh3_128_digest(normalized[start:end]) for start, end in bounds]
        )
        return np.frombuffer(packed, np.int64).reshape(-1, 2)


def _tokenize(texts: pa.Array) -> _Words:
    data, offsets = to_byte_buffer(texts)
    cleaned = _WIDE_SPACE.sub(lambda match: b" " * len(match[0]), data.tobytes())
    data = np.frombuffer(cleaned, np.uint8)
    is_space = _IS_SPACE.take(data)
    is_boundary = np.append(True, is_space)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~is_space)

    encoded = to_binary_array(data, np.append(starts, len(data))).dictionary_encode()
    vocab = pc.binary_join_element_wise(normalize_all(encoded.dictionary), b"", b" ")
    indices = to_numpy(encoded.indices)
    has_alnum = to_numpy(
        pc.match_substring_regex(vocab.view(pa.string()), r"[\pL\pN]")
    )[indices]

    text_ids = parent_indices(np.diff(np.searchsorted(starts, offsets)))
    ends = np.minimum(np.append(starts, len(data))[1:], offsets[text_ids + 1])
    normalized, word_offsets = to_byte_buffer(vocab.take(indices))
    base = offsets[text_ids]
    hashes = hash_strings(vocab)[indices]
    return _Words(
        text_ids,
        starts - base,
        ends - base,
        hashes,
        has_alnum,
        normalized.tobytes(),
        word_offsets,
    )


def _range_argmin(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the first argmin of the hashes' upper 32 bits in each half-open range."""
    keys = hashes & ~_INDEX_MASK | np.arange(len(hashes), dtype=np.uint64)
    min_keys = np.zeros(len(starts), np.uint64)
    lengths = stops - starts
    width = 1
    while width <= lengths.max(initial=0):
        # Each key is the minimum of `width` consecutive keys, so two cover a range under 2 * width.
        range_ids = np.flatnonzero((lengths >= width) & (lengths < 2 * width))
        min_keys[range_ids] = np.minimum(
            keys[starts[range_ids]], keys[stops[range_ids] - width]
        )
        keys = np.minimum(keys[:-width], keys[width:])
        width = 2 * width
    return (min_keys & _INDEX_MASK).view(np.int64)
