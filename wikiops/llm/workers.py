"""Run Arrow functions on executors in chunks of bounded size."""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from wikiops import filesystem
from wikiops.llm.arrays import slice_by_budget, run_boundaries, segment_sums, to_numpy
from wikiops.scratch import new_scratch_path

# Bytes of text per function call. At this size, intermediate arrays take a few tens of MB.
PORTION_BYTES = 2**20

# Spark's default Arrow batch limit suits short rows. It is lowered unless the user has set it.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 12 * 2**20

_prepared_applications: set[str] = set()
_prepare_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on the executors, and limit their Arrow batch size."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    application_id = spark.sparkContext.applicationId
    with _prepare_lock:
        if application_id not in _prepared_applications:
            spark.sparkContext.addPyFile(_write_package(spark))
            _prepared_applications.add(application_id)


def _write_package(spark: SparkSession) -> str:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{new_scratch_path(spark, 'package')}.zip"
    filesystem.write_bytes(spark, path, buffer.getvalue())
    return filesystem.qualify_path(spark, path)


def apply_to_column(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    chunk_bytes: int = PORTION_BYTES,
) -> Column:
    """Apply `func` to `column` as an Arrow UDF that returns the SQL type `return_type`.

    Each call receives about `chunk_bytes` of data, or a single larger value. Values must be
    strings, binary, lists (counted as 4 bytes per item), or structs with such a first field.
    """
    prepare_workers(spark)

    @arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in slice_by_budget(_byte_sizes(values), chunk_bytes):
                yield func(values[chunk])

    return apply_in_chunks(column)


def _byte_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return _byte_sizes(values.field(0))
    if pa.types.is_list(values.type):
        return 4 * to_numpy(pc.list_value_length(values).fill_null(0)).astype(np.int64)
    # Add a fixed overhead, since even an empty text takes a few array elements.
    return to_numpy(pc.binary_length(values).fill_null(0)) + 16


def apply_to_groups(
    df: DataFrame,
    key: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    sized_by: str,
    order: Sequence[str] = (),
    chunk_bytes: int = PORTION_BYTES,
) -> DataFrame:
    """Group rows by `key`, sort each group by `order`, and apply `func` to several groups per call.

    This avoids the per-group overhead of ``applyInArrow``, which matters as most groups are tiny.
    Each call receives about `chunk_bytes` of the column `sized_by`, or a single larger group, so
    the caller must choose a numeric `key` that bounds group size. Groups are range-partitioned,
    as hash partitioning would occasionally assign several of the largest to one task.
    """
    prepare_workers(df.sparkSession)

    def apply_in_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, key):
            offsets = group_boundaries(batch, key)
            group_sizes = segment_sums(_byte_sizes(batch[sized_by]), offsets)
            for chunk in slice_by_budget(group_sizes, chunk_bytes):
                yield func(batch[offsets[chunk.start] : offsets[chunk.stop]])

    partitioned = df.repartitionByRange(*key).sortWithinPartitions(*key, *order)
    return partitioned.mapInArrow(apply_in_chunks, schema)


def group_boundaries(batch: pa.RecordBatch, key: Sequence[str]) -> np.ndarray:
    """Return the start offset of each group in a sorted `batch`, plus the final end offset."""
    return run_boundaries(*(to_numpy(batch[name]) for name in key))


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = group_boundaries(combined, key)[-2]
        pending = [combined[last_group_start:]]
        yield combined[:last_group_start]
    yield from pending
