"""Order-dependent operations that avoid shuffling a whole table or key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    isnotnull,
    last,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from wikiops.functions.expressions import ColumnOrName
from wikiops.operators.pruning import bloom_filter
from wikiops.scratch import MaterializedTable

# Maximum rows of a single key per window partition in `with_preceding`.
BLOCK_ROWS = 20_000


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each `key`, according to `order_by`.

    Unlike a window, the aggregate reduces each key to one row per task before the shuffle.
    """
    payload = struct(*(column for column in rows.columns if column not in key))
    latest = rows.groupBy(*key).agg(max_by(payload, struct(*order_by)).alias("_latest"))
    return latest.select(*key, "_latest.*")


def number_rows(
    rows: DataFrame, order_by: Sequence[ColumnOrName], name: str = "pos"
) -> DataFrame:
    """Add the column `name` with a global 1-based row number, ordered by `order_by`.

    Rows are range-partitioned and numbered within each partition. Only per-partition statistics are
    collected, to compute the offsets. The sorted rows are materialized first, because a second sort
    could choose different partition boundaries.
    """
    id_cols = {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    ordered = MaterializedTable(
        rows.orderBy(*order_by).withColumns(id_cols), last_range=F.max("_range")
    )
    offset = _partition_offsets(ordered.rows) if ordered.measures["last_range"] else 1
    return ordered.rows.select((col("_serial") + offset).alias(name), *rows.columns)


def _partition_offsets(ordered: DataFrame) -> Column:
    partition_stats = (
        ordered.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = ["0L"] * (max(partition_stats)[0] + 1)
    next_row_number = 1
    for partition_id, first_serial, row_count in sorted(partition_stats):
        offsets[partition_id] = f"{next_row_number - first_serial}L"
        next_row_number += row_count
    return expr(f"array({', '.join(offsets)})[_range]")


def with_preceding(
    rows: DataFrame,
    key: Sequence[str],
    serial: Column,
    value: Column,
    name: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add the column `name` with the last non-null `value` in preceding rows of the same `key`.

    `serial` is an integer that orders the rows and must be unique per key; keys must be non-null.
    Each key is split into blocks of `block_rows` serial values, each its own window partition, and
    only the last non-null value of each block is carried forward to later blocks.
    """
    blocked = rows.withColumns(
        {"_serial": serial, "_value": value, "_block": floor(serial / block_rows)}
    )
    block_key = [*key, "_block"]

    def get_preceding_value(partition_by: Sequence[str], order_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return last("_value", ignorenulls=True).over(frame)

    carried_forward = (
        (_filter_cross_block_values(blocked, key[0]) if key else blocked)
        .groupBy(*block_key)
        .agg(
            max_by("_value", when(isnotnull("_value"), col("_serial"))).alias("_value")
        )
        .select(*block_key, get_preceding_value(key, "_block").alias("_handed_on"))
        .filter(isnotnull("_handed_on"))
    )
    return (
        blocked.withColumn("_nearby", get_preceding_value(block_key, "_serial"))
        .join(carried_forward, block_key, "left")
        .select(*rows.columns, coalesce("_nearby", "_handed_on").alias(name))
    )


def _filter_cross_block_values(blocked: DataFrame, column: str) -> DataFrame:
    """Drop most rows whose `column` value is in only one block, as they carry nothing forward."""
    spans = blocked.groupBy(column).agg(expr("min(_block) < max(_block) AS spanning"))
    return bloom_filter(blocked, column, spans.filter("spanning").select(column))
