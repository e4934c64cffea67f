"""Count tokens with the tokenizer's native library, keeping token ids on the worker.

Long texts are split at boundaries that no token can cross, and the segment counts are summed. This
keeps the library's memory use low, and since segments recur, most counts come from the cache. Cache
misses are encoded in batches of roughly equal byte size. The query plan is a scan with no shuffle.
"""

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wikiops.llm.arrays import (
    BatchMemoizer,
    slice_by_budget,
    extract_substrings,
    segment_sums,
    to_numpy,
)
from wikiops.llm.tables import text_bytes, sanitized_text
from wikiops.llm.text import LETTER, NUMBER, character_classes, split_characters
from wikiops.llm.workers import PORTION_BYTES, apply_to_column

LONG_TEXT_BYTES = 256
LIBRARY_BATCH_BYTES = 2**15

# Delimiters that end an alphanumeric run, including in scripts written without spaces.
CLOSING_MARKS = "\n,;、。，"

# Splitting is enabled only if it leaves the token count of this text unchanged.
PROBE_TEXT = (
    "It's one of the 12 345 towns in New York, and so on;  they're (all) new.\nEin Haus\n\n"
    " für dich, 1,5 km. 東京は、大きい。你好，世界\nx = [a,b];\ty <s> z <|endoftext|> end "
) * 4


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, counting tokens with the tokenizer file at `path`.

    The file is read on the driver; ``.json`` files use ``tokenizers`` and ``.model`` files use
    ``sentencepiece``. No special tokens are added, and nothing is truncated or padded.
    Both counts are 0 for null or empty texts. Rows are counted independently, so duplicate rows
    get the same counts. Existing output columns are overwritten.
    """
    spark = docs.sparkSession
    counter = spark.sparkContext.broadcast(load_counter(path))
    token_count = apply_to_column(
        spark,
        lambda texts: counter.value.count(texts),
        sanitized_text(),
        "bigint",
        2 * PORTION_BYTES,
    )
    return docs.withColumns(
        {"n_bytes": F.length(text_bytes()).cast("bigint"), "n_tokens": token_count}
    )


class TokenCounter:
    """Base class for token counters. `model` holds the contents of the tokenizer file."""

    # Whether the tokenizer prepends a space to its input. If so, texts can only be split at spaces.
    ADDS_SPACE = False

    def __init__(self, model: bytes):
        self._model = model

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        return self._count_in_pieces(texts) if self.splits else self._cache(texts)

    @cached_property
    def splits(self) -> bool:
        """Whether long texts are split; false if tokens can cross the split points."""
        return self._count_in_pieces(
            pa.array([PROBE_TEXT])
        ).to_pylist() == self._lengths([PROBE_TEXT])

    def _count_in_pieces(self, texts: pa.Array) -> pa.Array:
        data, code_points, byte_offsets, text_offsets = split_characters(texts)
        is_long = np.diff(byte_offsets[text_offsets]) > LONG_TEXT_BYTES
        is_split = np.zeros(len(code_points) + 1, bool)
        is_split[:-1] = self._safe_cuts(code_points) & np.repeat(
            is_long, np.diff(text_offsets)
        )
        is_split[text_offsets] = is_split[text_offsets - 1] = False
        is_boundary = is_split.copy()
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1] + (is_split[boundaries[:-1]] & self.ADDS_SPACE)
        token_counts = self._cache(
            extract_substrings(data, byte_offsets[starts], byte_offsets[boundaries[1:]])
        )
        return pa.array(
            segment_sums(
                to_numpy(token_counts), np.searchsorted(boundaries, text_offsets)
            )
        )

    def _safe_cuts(self, code_points: np.ndarray) -> np.ndarray:
        """Flag split points: single spaces between visible characters and delimiters after words."""
        classes = character_classes().take(code_points)
        is_alnum = (classes == LETTER) | (classes == NUMBER)
        is_visible = is_alnum | (code_points >= ord("!")) & (code_points <= ord("~"))
        is_split = (
            (code_points == ord(" ")) & np.roll(is_visible, 1) & np.roll(is_visible, -1)
        )
        if not self.ADDS_SPACE:
            is_delimiter = np.logical_or.reduce(
                [code_points == ord(char) for char in CLOSING_MARKS]
            )
            is_split |= is_delimiter & np.roll(is_alnum, 1)
        return is_split

    @cached_property
    def _cache(self) -> BatchMemoizer:
        return BatchMemoizer(self._lengths_in_batches, pa.int64())

    def _lengths_in_batches(self, segments: list[str]) -> list[int]:
        sizes = np.array([len(segment.encode()) + 1 for segment in segments], np.int64)
        batches = slice_by_budget(sizes, LIBRARY_BATCH_BYTES)
        return [
            length for batch in batches for length in self._lengths(segments[batch])
        ]

    def _lengths(self, segments: list[str]) -> list[int]:
        raise NotImplementedError


class _JsonCounter(TokenCounter):
    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _lengths(self, segments: list[str]) -> list[int]:
        return list(
            map(
                len,
                self._tokenizer.encode_batch_fast(segments, add_special_tokens=False),
            )
        )


class _SentencePieceCounter(TokenCounter):
    ADDS_SPACE = True

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def _lengths(self, segments: list[str]) -> list[int]:
        return list(map(len, self._processor.encode(segments, num_threads=1)))


def load_counter(path: str) -> TokenCounter:
    """Return the counter for the tokenizer file at `path`, selected by file extension."""
    counter_classes = {".json": _JsonCounter, ".model": _SentencePieceCounter}
    file = Path(path)
    if file.suffix not in counter_classes:
        raise ValueError(
            f"Expected a tokenizer file that ends in {' or '.join(counter_classes)}: {path}"
        )
    return counter_classes[file.suffix](file.read_bytes())
