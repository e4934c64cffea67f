"""Byte-level BPE encoding and decoding, using a ranks file in tiktoken's format.

Both operations are scans with no shuffle. The vocabulary, whose size is independent of the corpus,
is broadcast, and each worker keeps a bounded cache of the pieces it has already merged.
"""

import heapq
from base64 import b64decode
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from wikiops.llm.arrays import (
    BatchMemoizer,
    to_byte_buffer,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
    to_numpy,
)
from wikiops.llm.pretokenizer import split_pieces
from wikiops.llm.tables import with_computed_columns
from wikiops.llm.workers import PORTION_BYTES, apply_to_column

OUTPUT_TYPES = {
    "token_ids": "array<int>",
    "token_offsets": "array<int>",
    "packed_ids": "binary",
    "decoded": "binary",
}

# Pieces of up to this many bytes are merged with vectorized matrix operations; longer ones use a heap.
MATRIX_WIDTH = 48

_TOKEN_ID_DTYPE = np.dtype("<i4")
_NO_MERGE = np.iinfo(_TOKEN_ID_DTYPE).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ranks file. Each line holds a Base64 token and its rank, which is also its id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {b64decode(token): int(rank) for token, rank in lines}


class BytePairTokenizer:
    """Encodes and decodes columns using the ranks file at `path`, without special tokens.

    The file is read on the machine that submits the job and must contain all 256 single-byte tokens.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(read_ranks(path)))

    def encode(
        self,
        docs: DataFrame,
        output_cols: Sequence[str] = ("token_ids", "token_offsets"),
    ) -> DataFrame:
        """Add `output_cols`, chosen from `OUTPUT_TYPES`, in a single pass over the texts.

        ``token_offsets`` holds the starting byte offset of each of the ``token_ids``, so any range
        of ids decodes to a known slice of the text. ``packed_ids`` holds the ids as little-endian
        32-bit integers, the layout of most token files. ``decoded`` is the result of `decode` on
        the ids, for round-trip validation of a corpus before training.

        Null and empty texts have no tokens, and texts are never truncated. Rows are encoded
        independently, so duplicates get the same ids. Existing output columns are overwritten.
        """
        vocabulary = self._vocabulary
        schema = ", ".join(f"{c} {OUTPUT_TYPES[c]}" for c in output_cols)
        return with_computed_columns(
            docs,
            lambda texts: vocabulary.value.outputs(texts, output_cols),
            schema,
            2 * PORTION_BYTES,
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of `ids` to bytes, or to null if it is null or contains an unknown id."""
        vocabulary = self._vocabulary
        return apply_to_column(
            self._spark, lambda batch: vocabulary.value.decode(batch), ids, "binary"
        )


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    return to_binary_array(
        to_numpy(ids.values).view(np.uint8),
        _TOKEN_ID_DTYPE.itemsize * to_numpy(ids.offsets),
    )


class Vocabulary:
    """BPE tokens and their ranks. Lookup tables and the merge cache are built lazily."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], _TOKEN_ID_DTYPE
        )

    def outputs(self, texts: pa.Array, output_cols: Sequence[str]) -> pa.Array:
        """Return one struct per text with the fields `output_cols`, chosen from `OUTPUT_TYPES`."""
        ids = self.encode(texts)
        converters = {
            "token_ids": lambda ids: ids,
            "token_offsets": self._offsets,
            "packed_ids": _pack_ids,
            "decoded": self.decode,
        }
        return to_struct_array(**{name: converters[name](ids) for name in output_cols})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pieces, text_offsets = split_pieces(texts)
        packed, piece_offsets = to_byte_buffer(self._cache(pieces))
        return to_list_array(
            packed.view(_TOKEN_ID_DTYPE),
            piece_offsets[text_offsets] // _TOKEN_ID_DTYPE.itemsize,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of `ids` to bytes."""
        flat_ids = to_numpy(ids.flatten().fill_null(-1))
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = lengths_to_offsets(to_numpy(pc.list_value_length(ids).fill_null(0)))
        return pc.if_else(
            ids.is_valid(), pc.binary_join(to_list_array(tokens, offsets), b""), None
        )

    def _offsets(self, ids: pa.ListArray) -> pa.ListArray:
        list_offsets = to_numpy(ids.offsets)
        starts = lengths_to_offsets(self._token_lengths.take(to_numpy(ids.values)))
        relative_starts = starts[:-1] - np.repeat(
            starts[list_offsets[:-1]], np.diff(list_offsets)
        )
        return to_list_array(relative_starts.astype(np.int32), list_offsets)

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing null for unknown ids."""
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.binary()
        )

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        return to_numpy(pc.binary_length(self._tokens).fill_null(0))

    @cached_property
    def _cache(self) -> BatchMemoizer:
        return BatchMemoizer(self._merge, pa.binary())

    @cached_property
    def _merges(self) -> tuple[pd.Index, np.ndarray]:
        """An index of all mergeable id pairs, and their merged ids followed by `_NO_MERGE`."""
        ranks = self._ranks
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return pd.Index(list(merges), np.int64), np.array(
            [*merges.values(), _NO_MERGE], _TOKEN_ID_DTYPE
        )

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Return the packed ids of each piece, merging the leftmost lowest-rank pair first."""
        packed = self._merge_side_by_side(pa.array(pieces, pa.binary()))
        for index, piece in enumerate(pieces):
            if piece in self._ranks:
                packed[index] = self._ranks[piece].to_bytes(
                    _TOKEN_ID_DTYPE.itemsize, "little"
                )
            elif len(piece) > MATRIX_WIDTH:
                packed[index] = np.array(
                    self._merge_long(piece), _TOKEN_ID_DTYPE
                ).tobytes()
        return packed

    def _merge_side_by_side(self, pieces: pa.Array) -> list[bytes | None]:
        """Apply vectorized BPE merges to short pieces, with one piece per matrix row.

        Each iteration appends the pieces of the current width, then merges one pair in every row.
        """
        data, offsets = to_byte_buffer(pieces)
        lengths, (pair_index, merged_ids) = np.diff(offsets), self._merges
        packed = np.full(len(pieces), None)
        rows = np.zeros(0, np.int64)
        ids = np.zeros((0, MATRIX_WIDTH), _TOKEN_ID_DTYPE)
        for width in range(MATRIX_WIDTH, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            rows = np.append(rows, new_rows)
            ids = np.vstack(
                [ids, self._byte_ids[data[offsets[new_rows, None] + np.arange(width)]]]
            )
            pair_keys = ids[:, :-1].astype(np.int64) << 32 | ids[:, 1:]
            ranks = merged_ids[pair_index.get_indexer(pair_keys.ravel())].reshape(
                pair_keys.shape
            )
            min_ranks = ranks.min(axis=1, initial=_NO_MERGE)
            done = min_ranks == _NO_MERGE
            packed[rows[done]] = (
                ids[done]
                .view(f"V{_TOKEN_ID_DTYPE.itemsize * width}")
                .ravel()
                .astype(object)
            )
            if width > 1:
                rows = rows[~done]
                ids = ids[~done]
                merge_pos = ranks[~done].argmin(axis=1)
                ids = np.where(
                    np.arange(width - 1) < merge_pos[:, None], ids[:, :-1], ids[:, 1:]
                )
                ids[np.arange(len(merge_pos)), merge_pos] = min_ranks[~done]
        return packed.tolist()

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge a long piece in O(n log n) with a heap of pairs, indexing parts by start offset."""
        length, heap = len(piece), []
        ends = list(range(1, length + 1))
        previous = list(range(-1, length))

        def push_pair(left: int) -> None:
            if left >= 0 and (right := ends[left]) < length:
                if (rank := self._ranks.get(piece[left : ends[right]])) is not None:
                    heapq.heappush(heap, (rank, left, right, ends[right]))

        for start in range(length):
            push_pair(start)
        while heap:
            _, left, right, end = heapq.heappop(heap)
            if ends[left] == right and ends[right] == end:
                ends[left], ends[right], previous[end] = end, 0, left
                push_pair(previous[left])
                push_pair(left)
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]
