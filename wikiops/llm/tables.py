"""Helpers for document tables: build row keys and add results while preserving other columns."""

from collections.abc import Callable
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from wikiops.llm.workers import PORTION_BYTES, apply_to_column
from wikiops.operators.pruning import split_by_bloom_filter
from wikiops.operators.tuning import with_column_computed_once
from wikiops.scratch import MaterializedTable

KEY_TYPE = "struct<id: bigint, mark: bigint>"
NULL_ID_SENTINEL = 2**63 - 1

# Above this many keys, the Bloom filter prunes too few rows to justify a second scan.
MAX_SIEVED_NOTES = 50_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` in `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_key() -> Column:
    """Return a key that sorts by ``doc_id`` and distinguishes rows with null or duplicate ids.

    Rows share a key only if both id and text match. The key depends only on the row, so it is
    deterministic across scans and task retries.
    """
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL))
    # Match the exact type of keys read back from storage so joins avoid a cast and extra shuffle.
    return struct(doc_id, xxhash64("text")).cast(KEY_TYPE).alias("doc")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def temp_column_name() -> str:
    """Return a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_computed_columns(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    fields: str,
    batch_bytes: int = PORTION_BYTES,
    source: Column | None = None,
) -> DataFrame:
    """Apply `func` to `source` (default: the text) and add the result's `fields` as columns."""
    struct_col = temp_column_name()
    return_type = f"struct<{fields}>"
    values = sanitized_text() if source is None else source
    result = apply_to_column(docs.sparkSession, func, values, return_type, batch_bytes)
    return _flatten_struct(
        with_column_computed_once(docs, struct_col, result), struct_col
    )


def join_annotations(
    docs: DataFrame, annotations: DataFrame, key: Column | None = None
) -> DataFrame:
    """Left join `annotations`, matching its first column to `key` (default: `document_key`).

    Unmatched rows get nulls. A fixed-size Bloom filter identifies nearly all of them at scan time,
    so their texts aren't shuffled. `annotations` is read repeatedly and should be materialized.
    """
    key_col = temp_column_name()
    struct_col = temp_column_name()
    annotation_key, *value_cols = annotations.columns
    packed = annotations.select(
        col(annotation_key).alias(key_col), struct(*value_cols).alias(struct_col)
    )
    keyed = docs.withColumn(key_col, document_key() if key is None else key)
    if annotations.count() > MAX_SIEVED_NOTES:
        annotated = keyed.join(packed, key_col, "left")
    else:
        candidates, unmatched = split_by_bloom_filter(
            keyed, key_col, packed.select(key_col)
        )
        joined = candidates.join(packed, key_col, "left").drop(key_col)
        annotated = joined.union(
            unmatched.drop(key_col).withColumn(struct_col, lit(None))
        )
    return _flatten_struct(annotated.drop(key_col), struct_col)


def _flatten_struct(df: DataFrame, name: str) -> DataFrame:
    fields = df.schema[name].dataType.fieldNames()
    return df.withColumns({field: col(name)[field] for field in fields}).drop(name)


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` and recompute ``n_chars`` if that column exists."""
    updated = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated
    return updated.withColumn("n_chars", length("text").cast("bigint"))


def checkpoint_step(df: DataFrame, **measures: Column) -> MaterializedTable:
    """Materialize `df` in the shared directory and let Spark clean up its shuffle files.

    The files are never read again, but would otherwise stay on executors until garbage collection.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return MaterializedTable(df, **measures)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return MaterializedTable(df, **measures)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)
