"""Align the tokens that two tokenizers, A and B, produce for the same texts.

Token end offsets shared by both tokenizers split a text into *groups*. The last A and B tokens of a
group end at the same byte and form a *link*. Groups transfer labels or probabilities between the
tokenizations, and link counts identify the best A token to substitute for each B token.

Texts are aligned during the scan and never shuffled. Linked tokens end with the same bytes, so one
is a suffix of the other. There are therefore fewer distinct links than bytes in the two
vocabularies, regardless of corpus size, so the link counts can be broadcast.
"""

from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wikiops.llm.arrays import (
    BatchMemoizer,
    slice_by_budget,
    to_byte_buffer,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
    extract_substrings,
    segment_sums,
    to_numpy,
)
from wikiops.llm.diagonals import find_shared_ends
from wikiops.llm.tables import with_computed_columns
from wikiops.llm.text import LETTER, NUMBER, character_classes, split_characters
from wikiops.llm.vocabularies import Vocabulary, load_vocabulary
from wikiops.llm.workers import prepare_workers

# Columns that `TokenAligner.align` can add, with their Spark SQL types.
OUTPUT_FIELDS = {
    "n_a": "bigint",
    "n_b": "bigint",
    "n_groups": "bigint",
    "groups": "array<struct<a: array<int>, b: array<int>, end: bigint>>",
    "notation": "string",
    "packed_links": "binary",
}

_TOKENIZER_BATCH_BYTES = 2**15
_WORD_CACHE_SIZE = 600_000


class TokenAligner:
    """Aligns tokens using the tokenizer files at `a_path` and `b_path`, read on the driver."""

    def __init__(self, spark: SparkSession, a_path: str, b_path: str):
        a = load_vocabulary(a_path)
        b = load_vocabulary(b_path)
        self._b_size = len(b.token_bytes)
        self._link_type = _link_type(a, b)
        self._pair = spark.sparkContext.broadcast(_BatchAligner(a, b))

    def align(
        self, docs_df: DataFrame, fields: Sequence[str] = ("groups",)
    ) -> DataFrame:
        """Tokenize the full ``text`` with a leading space and add the requested `OUTPUT_FIELDS`.

        Each entry in ``groups`` has the A and B token IDs and its ``end`` byte offset in the text.
        ``notation`` formats the groups as ``a1,a2|b1;a3|b2,b3``. ``n_a`` and ``n_b`` are token
        counts. ``packed_links`` is required by `link_counts` and `with_link_statistics`.

        A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip its
        bytes. Rows are aligned independently, so duplicate rows get the same result. Existing
        columns with the same names are overwritten.
        """
        aligner_bc = self._pair
        schema = ", ".join(f"{name} {OUTPUT_FIELDS[name]}" for name in fields)
        return with_computed_columns(
            docs_df, lambda texts: aligner_bc.value.align(texts, fields), schema
        )

    def link_counts(self, aligned_df: DataFrame) -> DataFrame:
        """Return the link ``count`` per (``a_id``, ``b_id``) over all rows, duplicates included."""
        link_dtype = self._link_type

        def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                links = to_byte_buffer(batch["packed_links"])[0].view(link_dtype)
                unique_links, counts = np.unique(links, return_counts=True)
                yield pa.record_batch(
                    {"link": unique_links.astype(np.int64), "count": counts}
                )

        prepare_workers(aligned_df.sparkSession)
        partial_df = aligned_df.select("packed_links").mapInArrow(
            count_links, "link bigint, count bigint"
        )
        id_exprs = (
            f"int(link DIV {self._b_size}) AS a_id",
            f"int(link % {self._b_size}) AS b_id",
        )
        return (
            partial_df.groupBy("link")
            .agg(F.sum("count").alias("count"))
            .selectExpr(*id_exprs, "count")
        )

    def with_link_statistics(
        self, aligned_df: DataFrame, counts_df: DataFrame
    ) -> DataFrame:
        """Add ``n_links``, ``count_sum`` (the links' total count in `counts_df`) and ``n_best``.

        ``n_best`` is the number of links with the highest count for their B ID, including ties.
        The counts may come from another corpus; a missing link counts as 0 and is never best.
        """
        a_ids, b_ids, totals = map(
            to_numpy, counts_df.select("a_id", "b_id", "count").toArrow()
        )
        max_counts = np.zeros(self._b_size, np.int64)
        np.maximum.at(max_counts, b_ids, totals)
        link_keys = (a_ids.astype(np.int64) * self._b_size + b_ids).astype(
            self._link_type
        )
        lookup = (
            link_keys,
            np.append(totals, 0),
            np.append(totals == max_counts[b_ids], False),
        )
        lookup_bc = aligned_df.sparkSession.sparkContext.broadcast(lookup)

        def compute_stats(packed_links: pa.Array) -> pa.Array:
            keys, link_counts, is_best = lookup_bc.value
            data, offsets = to_byte_buffer(packed_links)
            indices = to_numpy(
                pc.index_in(data.view(keys.dtype), pa.array(keys)).fill_null(-1)
            )
            link_offsets = offsets // keys.itemsize
            return to_struct_array(
                n_links=np.diff(link_offsets),
                n_best=segment_sums(is_best[indices], link_offsets),
                count_sum=segment_sums(link_counts[indices], link_offsets),
            )

        schema = "n_links bigint, n_best bigint, count_sum bigint"
        return with_computed_columns(
            aligned_df, compute_stats, schema, 2**22, col("packed_links")
        )


def _link_type(a: Vocabulary, b: Vocabulary) -> np.dtype:
    return np.dtype(
        "<u4" if len(a.token_bytes) * len(b.token_bytes) <= 2**32 else "<u8"
    )


class _TokenizedBatch(NamedTuple):
    """One tokenizer's token IDs for a batch of texts, with the offsets of each text and group."""

    ids: np.ndarray
    texts: np.ndarray
    groups: np.ndarray


class _BatchAligner:
    """Executor-side aligner. Encodings are cached per word, which avoids most tokenizer calls."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self._both = a, b

    def align(self, texts: pa.Array, fields: Sequence[str]) -> pa.Array:
        tokens = self._faithful_tokens(texts.cast(pa.string()))
        ends = [
            np.cumsum(sizes.take(ids))
            for sizes, (ids, _) in zip(self._token_sizes, tokens)
        ]
        last_indices = find_shared_ends(*ends)
        a, b = (
            _TokenizedBatch(*side, np.append(0, last + 1))
            for side, last in zip(tokens, last_indices)
        )
        group_offsets = np.searchsorted(a.groups, a.texts)
        field_builders = {
            "n_a": lambda: np.diff(a.texts),
            "n_b": lambda: np.diff(b.texts),
            "n_groups": lambda: np.diff(group_offsets),
            "groups": lambda: _build_groups(a, b, group_offsets, ends[0]),
            "notation": lambda: self._notation(a, b),
            "packed_links": lambda: self._packed_links(a, b, group_offsets),
        }
        return to_struct_array(**{name: field_builders[name]() for name in fields})

    def _faithful_tokens(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each tokenizer's IDs and offsets for the texts that round-trip through both."""
        words, word_offsets = self._words(texts)
        data, offsets = to_byte_buffer(self._cache(words))
        values = data.view(np.int32)
        starts = offsets[:-1] // 4 + 1
        a_counts = values[starts - 1]
        b_counts = offsets[1:] // 4 - starts - a_counts
        encodings = [
            (
                values.take(concat_ranges(id_starts, counts)),
                segment_sums(counts, word_offsets),
            )
            for id_starts, counts in ((starts, a_counts), (starts + a_counts, b_counts))
        ]
        expected = pc.binary_replace_slice(texts.view(pa.binary()), 0, 0, " ")
        is_lossless = np.ones(len(texts), bool)
        for vocabulary, (ids, counts) in zip(self._both, encodings):
            token_bytes, byte_offsets = to_byte_buffer(vocabulary.token_bytes.take(ids))
            decoded = to_binary_array(
                token_bytes, byte_offsets[lengths_to_offsets(counts)]
            )
            is_lossless &= to_numpy(pc.equal(decoded, expected))
        return [
            (ids[np.repeat(is_lossless, n)], lengths_to_offsets(n * is_lossless))
            for ids, n in encodings
        ]

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at each space that follows a visible character and doesn't end the text."""
        data, code_points, byte_offsets, text_offsets = split_characters(texts)
        is_split = np.zeros(len(code_points) + 1, bool)
        if all(vocabulary.keeps_words_apart for vocabulary in self._both):
            spaces = np.flatnonzero(code_points == ord(" "))
            prev_chars = code_points[spaces - 1]
            is_alnum = np.isin(character_classes().take(prev_chars), [LETTER, NUMBER])
            is_split[spaces] = is_alnum | (prev_chars >= ord("!")) & (
                prev_chars <= ord("~")
            )
            is_split[text_offsets] = is_split[text_offsets - 1] = False
        is_boundary = is_split.copy()
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        starts = byte_offsets[bounds[:-1] + is_split[bounds[:-1]]]
        ends = byte_offsets[bounds[1:]]
        return extract_substrings(data, starts, ends), np.searchsorted(
            bounds, text_offsets
        )

    @cached_property
    def _cache(self) -> BatchMemoizer:
        return BatchMemoizer(self._encoded, pa.binary(), _WORD_CACHE_SIZE)

    def _encoded(self, words: list[str]) -> list[bytes]:
        """Encode each word and pack its A token count, A token IDs and B token IDs into bytes."""
        packed = []
        sizes = np.fromiter(map(len, words), np.int64)
        for batch in slice_by_budget(sizes, _TOKENIZER_BATCH_BYTES):
            encodings = (vocabulary.encode(words[batch]) for vocabulary in self._both)
            packed += (
                array("i", [len(a), *a, *b]).tobytes() for a, b in zip(*encodings)
            )
        return packed

    @cached_property
    def _token_sizes(self) -> list[np.ndarray]:
        return [
            to_numpy(pc.binary_length(vocabulary.token_bytes))
            for vocabulary in self._both
        ]

    @cached_property
    def _numerals(self) -> pa.Array:
        """Lookup table of each decimal token ID followed by each of the four possible suffixes."""
        ids = range(max(map(len, self._token_sizes)))
        return pa.array(
            f"{token_id}{suffix}" for token_id in ids for suffix in (",", "|", ";", "")
        )

    def _notation(self, a: _TokenizedBatch, b: _TokenizedBatch) -> pa.Array:
        sizes = np.column_stack([np.diff(a.groups), np.diff(b.groups)]).ravel()
        is_b = np.repeat(np.arange(len(sizes)) & 1 == 1, sizes)
        lookup_indices = np.empty(len(is_b), np.int32)
        lookup_indices[~is_b], lookup_indices[is_b] = 4 * a.ids, 4 * b.ids
        lookup_indices[a.groups[1:] + b.groups[:-1] - 1] += 1
        lookup_indices[a.groups[1:] + b.groups[1:] - 1] += 2
        text_offsets = a.texts + b.texts
        lookup_indices[np.unique(text_offsets)[1:] - 1] += 1
        data, offsets = to_byte_buffer(self._numerals.take(lookup_indices))
        return to_binary_array(data, offsets[text_offsets]).view(pa.string())

    def _packed_links(
        self, a: _TokenizedBatch, b: _TokenizedBatch, group_offsets: np.ndarray
    ) -> pa.Array:
        dtype = _link_type(*self._both)
        a_ids, b_ids = (side.ids[side.groups[1:] - 1].astype(dtype) for side in (a, b))
        links = a_ids * len(self._token_sizes[1]) + b_ids
        return to_binary_array(links.view(np.uint8), group_offsets * dtype.itemsize)


def _build_groups(
    a: _TokenizedBatch,
    b: _TokenizedBatch,
    group_offsets: np.ndarray,
    a_ends: np.ndarray,
) -> pa.Array:
    offsets = np.append(0, a_ends)
    # Exclude the prepended space, which comes before byte 0 of each text.
    ends = offsets[a.groups[1:]] - np.repeat(
        offsets[a.texts[:-1]] + 1, np.diff(group_offsets)
    )
    return to_list_array(
        to_struct_array(
            a=to_list_array(a.ids, a.groups), b=to_list_array(b.ids, b.groups), end=ends
        ),
        group_offsets,
    )
