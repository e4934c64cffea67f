"""NumPy and Arrow helpers for executor-side batch processing."""

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# An odd 64-bit multiplier with good bit mixing: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_STRING_BYTES = 32


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment `lengths` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flattened array, given segment `lengths`."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows equal in all `columns`, then the end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer `values` between each pair of consecutive `offsets`."""
    return np.diff(lengths_to_offsets(values)[offsets])


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield slices whose total size is at most `budget`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        budget_stop = (
            int(np.searchsorted(offsets, offsets[start] + budget, side="right")) - 1
        )
        stop = max(start + 1, budget_stop)
        yield slice(start, stop)
        start = stop


def to_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column that has no nulls to a NumPy array."""
    return values.to_numpy(zero_copy_only=False)


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of `strings`, and their offsets."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    large_binary = strings.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `data` between consecutive `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract sorted, non-overlapping byte ranges of UTF-8 `data` as strings."""
    with_gaps = to_binary_array(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    return with_gaps.take(np.arange(0, len(with_gaps), 2)).view(pa.string())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from the slices of `values` between consecutive `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def eight_byte_grams(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset in `data` as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which each output bit depends on every input bit."""
    for _ in range(2):
        values = values * HASH_MULTIPLIER
        values ^= values >> np.uint64(32)
    return values


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string. Vectorized for short strings, such as words."""
    data, offsets = to_byte_buffer(strings)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    grams = eight_byte_grams(data)
    first_bytes = grams[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_bytes ^ (lengths.astype(np.uint64) * HASH_MULTIPLIER))
    for pos in range(8, _SHORT_STRING_BYTES, 8):
        long_indices = np.flatnonzero(lengths > pos)
        mask = _LOW_BYTE_MASKS[np.minimum(lengths[long_indices] - pos, 8)]
        hashes[long_indices] = mix64(
            hashes[long_indices] ^ (grams[starts[long_indices] + pos] & mask)
        )
    long_indices = np.flatnonzero(lengths > _SHORT_STRING_BYTES)
    hashes[long_indices] = hash_byte_ranges(
        data, starts[long_indices], offsets[long_indices + 1]
    )
    return hashes


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte range of `data`. Ranges may overlap."""
    raw = data.tobytes()
    ranges = zip(starts.tolist(), ends.tolist())
    return np.array(
        [xxh3_64_intdigest(raw[start:end]) for start, end in ranges], np.uint64
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each hash with the next ``width - 1`` hashes, zero-padded past the end."""
    combined = hashes.copy()
    for step in range(1, width):
        combined *= HASH_MULTIPLIER
        combined[:-step] += hashes[step:]
    return combined


def interval_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size `length` marking positions inside any half-open interval."""
    deltas = np.zeros(length + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.subtract.at(deltas, ends, np.int32(1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


class BatchMemoizer:
    """Memoizes an expensive function over a string column, computing each uncached key once.

    `compute` maps a list of keys to a list of values of the Arrow type `kind`. Memory is bounded:
    only short keys are cached, and the newest entries are evicted once `capacity` is exceeded,
    since frequent keys tend to appear early.
    """

    LONGEST_REMEMBERED = 48

    def __init__(
        self,
        compute: Callable[[list], list],
        kind: pa.DataType,
        capacity: int = 400_000,
    ):
        self._compute = compute
        self._kind = kind
        self._capacity = capacity
        self._known = {}

    def __call__(self, keys: pa.Array) -> pa.Array:
        encoded = keys.dictionary_encode()
        unique_keys = to_numpy(encoded.dictionary).tolist()
        values = list(map(self._known.get, unique_keys))
        miss_indices = [index for index, value in enumerate(values) if value is None]
        new_keys = [unique_keys[index] for index in miss_indices]
        new_values = self._compute(new_keys)
        for index, value in zip(miss_indices, new_values):
            values[index] = value
        is_cacheable = [len(key) <= self.LONGEST_REMEMBERED for key in new_keys]
        self._known.update(compress(zip(new_keys, new_values), is_cacheable))
        if len(self._known) > self._capacity:
            for _ in range(len(self._known) - self._capacity * 3 // 4):
                self._known.popitem()
        return pa.array(values, self._kind).take(encoded.indices)
