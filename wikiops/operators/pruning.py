"""Scan-time prefilters that reduce the data shuffled by a subsequent join.

These filters have no false negatives but allow false positives, so follow them with an exact join.
"""

from heapq import nlargest
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import TimestampType

from wikiops.scratch import MaterializedTable, read_materialized_tables

# A Bloom filter has at most 2**19 rows of four 64-bit words, regardless of the key count. At 20
# keys per row (ten million in total), the false positive rate is about 1 in 200.
SIEVE_ADDRESS_BITS = 19
BLOOM_WORDS = 4
BLOOM_KEYS_PER_ROW = 20

# Ids are bucketed by their ID_BUCKET_BITS leading bits, then covered by at most MAX_ID_RANGES
# ranges. A gap narrower than a row group is not worth splitting a range for.
ID_BUCKET_BITS = 10
MAX_ID_RANGES = 64
MIN_ID_GAP = 10_000


def bloom_filter(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Keep the rows whose `key` may occur in the single column of `wanted`.

    Spark only detects that one side of a join is small after shuffling both, which for the revision
    table means shuffling all of the wiki's text. To avoid that, the keys are aggregated into a
    blocked Bloom filter of bounded size, which is broadcast to the scan. Each key hashes to one row
    of the filter and one bit in each of that row's words.
    """
    return rows.join(*_bloom_lookup(rows, key, wanted), "left_semi")


def split_by_bloom_filter(
    rows: DataFrame, key: str, wanted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that pass `bloom_filter` and those definitely not in `wanted`."""
    lookup = _bloom_lookup(rows, key, wanted)
    return rows.join(*lookup, "left_semi"), rows.join(*lookup, "left_anti")


def _bloom_lookup(
    rows: DataFrame, key: str, wanted: DataFrame
) -> tuple[DataFrame, Column]:
    key_hash = f"xxhash64(CAST(`{key}` AS {rows.schema[key].dataType.simpleString()}))"
    address = f"shiftrightunsigned({key_hash}, {64 - SIEVE_ADDRESS_BITS})"
    bits = [
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
        for n in range(BLOOM_WORDS)
    ]
    words = [expr(f"bit_or({bit}) AS _word{n}") for n, bit in enumerate(bits)]
    bloom = wanted.toDF(key).groupBy(expr(f"{address} AS _address")).agg(*words)
    predicates = [
        f"{address} = _address",
        *(f"_word{n} & {bit} != 0" for n, bit in enumerate(bits)),
    ]
    return broadcast(bloom), expr(" AND ".join(predicates))


def within_range(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Keep the rows whose `key` is between the minimum and maximum values in `wanted`.

    The bounds are pushed down to the Parquet reader, which skips row groups outside them. This
    works well for logs, where ids and timestamps increase and a micro-batch queries recent ones.
    """
    return rows.filter(in_range(key, wanted))


def in_range(key: str, wanted: DataFrame) -> Column:
    """Return the `within_range` predicate, for combining with other conditions."""
    values = wanted.toDF("value")
    # Collect timestamps as epoch microseconds, since Python would get them in ambiguous local time.
    is_timestamp = isinstance(values.schema[0].dataType, TimestampType)
    value = unix_micros("value") if is_timestamp else col("value")
    bounds = map(lit, values.select(F.min(value), F.max(value)).first())
    return col(key).between(
        *(map(timestamp_micros, bounds) if is_timestamp else bounds)
    )


def near_ids(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Filter like `within_range`, but exclude the widest gaps between the ids in `wanted`.

    A micro-batch of recent edits also references a few old revisions. Each of those then reads one
    row group, instead of forcing a scan of everything written since.
    """
    return rows.filter(_covering_ranges_sql(key, _collect_id_buckets(wanted)))


def prefilter_by_ids(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Apply `near_ids` and `bloom_filter`, maintaining selectivity for any number of `wanted` ids.

    If the ids exceed the capacity of one Bloom filter, the table is processed in id ranges, each
    with a pushed-down predicate and its own filter. Each result is materialized, so only one filter
    is in memory at a time. This suits tables roughly sorted by `key`, such as a revision history.
    """
    ids = wanted.toDF(key)
    buckets = _collect_id_buckets(ids)
    candidates = rows.filter(_covering_ranges_sql(key, buckets))
    num_passes = ceil(
        sum(bucket.ids for bucket in buckets)
        / (BLOOM_KEYS_PER_ROW << SIEVE_ADDRESS_BITS)
    )
    if num_passes <= 1:
        return bloom_filter(candidates, key, ids)
    partitioned_ids = MaterializedTable(ids.repartitionByRange(key))
    quantiles = [i / num_passes for i in range(1, num_passes)]
    [split_points] = partitioned_ids.rows.select(
        percentile_approx(key, quantiles, 100 * num_passes)
    ).first()
    bounds = sorted({buckets[0].low - 1, *split_points, buckets[-1].high})
    predicates = (
        (col(key) > low) & (col(key) <= high) for low, high in pairwise(bounds)
    )
    results = [
        MaterializedTable(
            bloom_filter(
                candidates.filter(predicate),
                key,
                partitioned_ids.rows.filter(predicate),
            )
        )
        for predicate in predicates
    ]
    partitioned_ids.discard()
    return read_materialized_tables(results)


def _collect_id_buckets(wanted: DataFrame) -> list[Row]:
    """Collect each bucket's bounds (``low``, ``high``) and count (``ids``); under 60,000 rows."""
    dropped_bits = f"greatest(length(bin(if(id < 0, ~id, id))) - {ID_BUCKET_BITS}, 0)"
    bucket = expr(f"shiftleft(shiftright(id, {dropped_bits}), {dropped_bits})")
    agg_exprs = [
        F.min("id").alias("low"),
        F.max("id").alias("high"),
        count("*").alias("ids"),
    ]
    buckets = wanted.toDF("id").dropna().groupBy(bucket).agg(*agg_exprs)
    return sorted(buckets.select("low", "high", "ids").collect())


def _covering_ranges_sql(key: str, cells: list[Row]) -> str:
    if not cells:
        return "false"
    gaps = [
        (prev.high, curr.low)
        for prev, curr in pairwise(cells)
        if curr.low - prev.high > MIN_ID_GAP
    ]
    widest_gaps = nlargest(MAX_ID_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    bounds = sorted(
        [cells[0].low, cells[-1].high, *(bound for gap in widest_gaps for bound in gap)]
    )
    predicates = (
        f"`{key}` >= {a} AND `{key}` <= {b}" for a, b in zip(bounds[::2], bounds[1::2])
    )
    return " OR ".join(predicates)
