"""Text spans: half-open UTF-8 byte ranges, stored as structs of ``start`` and ``end``."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_set,
    get,
    lit,
    size,
    sort_array,
    struct,
    zip_with,
)

from wikiops.functions.expressions import let
from wikiops.llm.arrays import (
    interval_mask,
    to_byte_buffer,
    to_binary_array,
    parent_indices,
    to_numpy,
)
from wikiops.llm.tables import text_bytes
from wikiops.llm.workers import apply_to_column


def merge_spans(spans: DataFrame, *key_columns: str) -> DataFrame:
    """Aggregate (``start``, ``end``) rows into a sorted ``removed_spans`` array per key.

    Adjacent or overlapping spans are merged. `key_columns` must identify the document, so that
    group size is bounded by document length.
    """

    def merge_intervals(bounds: Column) -> Column:
        # There is a gap wherever as many spans have ended as have started.
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda pos, i: (i == 0) | (pos > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: (i == size(ends) - 1) | (pos < get(starts, i + 1))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    bounds = struct(
        *(sort_array(f"own.{field}").alias(f"{field}s") for field in ("start", "end"))
    )
    grouped = spans.groupBy(*key_columns).agg(
        collect_set(struct("start", "end")).alias("own")
    )
    return grouped.select(
        *key_columns, let(bounds, merge_intervals).alias("removed_spans")
    )


def total_length(spans: Column) -> Column:
    """Return the total length of `spans` in bytes. The spans must not overlap."""
    return aggregate(
        spans, lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )


def bytes_without_spans(spark: SparkSession, spans: Column) -> Column:
    """Return the bytes of ``text`` with all `spans` removed."""
    return _without_spans(spark, spans, whole_characters=False)


def text_without_spans(spark: SparkSession, spans: Column) -> Column:
    """Return ``text`` without the characters that overlap any of the `spans`."""
    return _without_spans(spark, spans, whole_characters=True).cast("string")


def _without_spans(
    spark: SparkSession, spans: Column, whole_characters: bool
) -> Column:
    marked = struct(text_bytes().alias("text"), spans.alias("spans"))
    remove_spans = partial(_remove_spans_batch, whole_characters=whole_characters)
    return apply_to_column(spark, remove_spans, marked, "binary")


def _remove_spans_batch(marked: pa.StructArray, whole_characters: bool) -> pa.Array:
    data, offsets = to_byte_buffer(marked.field("text"))
    spans = marked.field("spans")
    text_indices = parent_indices(to_numpy(pc.list_value_length(spans).fill_null(0)))
    text_starts = offsets[text_indices]
    text_ends = offsets[text_indices + 1]
    starts, ends = (
        text_starts + to_numpy(bound) for bound in spans.flatten().flatten()
    )
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        # A UTF-8 character has at most three continuation bytes.
        for _ in range(3):
            starts -= is_continuation[starts] & (starts > text_starts)
            ends += is_continuation[ends] & (ends < text_ends)
    is_removed = interval_mask(starts, ends, len(data))
    return to_binary_array(
        data[~is_removed],
        offsets - np.searchsorted(np.flatnonzero(is_removed), offsets),
    )
