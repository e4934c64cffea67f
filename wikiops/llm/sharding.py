"""Partition documents into size-balanced shards, clustered by metadata with a k-d tree.

The tree is built level by level. Each node is split along its widest dimension, at the weighted
median that gives each child a proportional share of the bytes. The exact median is found by
iterative histogram refinement, so building the tree shuffles only aggregates, never rows. Only a
few rows per node are collected or broadcast, and there are fewer nodes than `MAX_SHARDS`.

Rows that must be colocated are treated as a single point. Groups heavy enough to skew a median are
assigned to child nodes whole, and the splits of the remaining points are adjusted to compensate.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from heapq import heappop, heappush
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from wikiops.llm.hot_keys import look_up
from wikiops.llm.tables import checkpoint_step
from wikiops.operators.ordering import number_rows
from wikiops.scratch import MaterializedTable

TARGET_BYTES = 2**30
MAX_SHARDS = 1_000_000

# A group is heavy if it exceeds this fraction of the mean shard size, so there are at most 20 heavy
# groups per shard.
HEAVY_GROUP_FRACTION = 0.05

# Checkpoint interval in tree levels. Limits the number of splits that any pass has to recompute.
_LEVELS_PER_CHECKPOINT = 2

# A point's sort key packs a coordinate and a tiebreaker into one integer.
_COORDINATE_BITS, _TIE_BITS = 20, 42

# Total histogram buckets shared by the nodes of a level, and the minimum number per node.
_CELLS, _MIN_CELLS_PER_NODE = 2**15, 8


def assign_shards(
    df: DataFrame,
    size: Column,
    dimensions: Sequence[str],
    group_key: Column,
    shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """Add a zero-based ``shard`` ID and ``slot``, the row's index in its shard by ``doc_id``.

    The shard count is `shards`, or by default the total `size` divided by `target_bytes`, rounded
    up. A shard's size differs from the mean by at most roughly its largest row or unsplit group.
    Rows with the same `group_key`, such as identical texts, are colocated. Only groups larger than
    the mean shard are split, across adjacent shards.

    `dimensions` lists the metadata columns to cluster by. Numeric and temporal values keep their
    order; other values are hashed. `df` is written twice, so pass a manifest rather than full texts.

    Null coordinates are treated as the minimum and null sizes as 0. Ties and duplicate rows are
    split as needed for balance, and each row gets a unique slot. With fewer rows than shards, some
    shards stay empty. The result is independent of input partitioning. Existing ``shard`` and
    ``slot`` columns are replaced.
    """
    weight = greatest(size.cast("bigint"), lit(0))
    coordinates = array(
        [_dimension_value(df, name) for name in dimensions] or [lit(0.0)]
    )
    projected = df.select(
        struct("*").alias("row"),
        "doc_id",
        weight.alias("weight"),
        xxhash64(group_key).alias("group"),
        coordinates.alias("place"),
    )
    numbered = number_rows(projected, ["doc_id", "group", "place", "weight"], "serial")
    axes = range(len(dimensions) or 1)
    extents = _per_axis_array_sql("min(place[{}])", axes), _per_axis_array_sql(
        "max(place[{}])", axes
    )
    total_weight, lows, highs = numbered.selectExpr(
        "coalesce(sum(weight), 0)", *extents
    ).first()
    shards = max(1, ceil(total_weight / target_bytes)) if shards is None else shards
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"There must be 1 to {MAX_SHARDS} shards, not {shards}")

    scaled = numbered.withColumn("place", array(*map(_scale_axis, axes, lows, highs)))
    group_aggs = (
        count("*").alias("n"),
        F.sum("weight").alias("all"),
        F.min("place").alias("common"),
    )
    groups = checkpoint_step(scaled.groupBy("group").agg(*group_aggs).where("n > 1"))
    fits_in_shard = col("all") <= total_weight // shards
    is_heavy = fits_in_shard & (
        col("all") > HEAVY_GROUP_FRACTION * total_weight / shards
    )
    bins = _bin_pack_heavy_groups(groups.rows.where(is_heavy).collect(), shards)
    colocated = _colocate_groups(scaled, groups, fits_in_shard, is_heavy)
    checkpoints = [
        checkpoint_step(colocated.withColumns({"shard": lit(0), "leaves": lit(shards)}))
    ]
    points = checkpoints[0].rows.where("NOT is_heavy")
    for level in range((shards - 1).bit_length() if checkpoints[0].count else 0):
        if level and level % _LEVELS_PER_CHECKPOINT == 0:
            checkpoints.append(checkpoint_step(points))
            points = checkpoints[-1].rows
        points = _split_nodes(points, bins, axes)

    assigned = points.select("row", "serial", "shard")
    if bins:
        group_shards = [
            {"group": g, "shard": group_bin.shard}
            for group_bin in bins
            for g in group_bin.groups
        ]
        heavy_rows = (
            checkpoints[0].rows.where("is_heavy").select("group", "row", "serial")
        )
        heavy_assigned = heavy_rows.join(
            df.sparkSession.createDataFrame(pa.Table.from_pylist(group_shards)), "group"
        )
        assigned = assigned.union(
            heavy_assigned.selectExpr("row", "serial", "int(shard)")
        )
    ranked = number_rows(assigned, ["shard", "serial"], "rank")
    for checkpoint in (groups, *checkpoints):
        checkpoint.discard()
    shard_offsets = ranked.groupBy("shard").agg(F.min("rank").alias("start"))
    passthrough_columns = (
        name for name in df.columns if name.lower() not in ("shard", "slot")
    )
    return ranked.join(broadcast(shard_offsets), "shard").select(
        *(col("row")[name].alias(name) for name in passthrough_columns),
        "shard",
        expr("rank - start AS slot"),
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write one Parquet file per shard, sorted by ``slot``. `output_dir` must not exist yet."""
    sorted_df = sharded_df.repartitionByRange("shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _per_axis_array_sql(template: str, axes: range) -> str:
    return f"array({', '.join(map(template.format, axes))})"


def _dimension_value(df: DataFrame, name: str) -> Column:
    data_type = df.schema[name].dataType
    value = col(name)
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        value = value.cast("timestamp")
    elif not isinstance(data_type, NumericType):
        value = when(value.isNotNull(), xxhash64(value))
    numeric_value = value.cast("double")
    return when(F.abs(numeric_value) < float("inf"), numeric_value)


def _scale_axis(axis: int, low: float | None, high: float | None) -> Column:
    """Min-max scale a dimension to the full coordinate range, so that widths are comparable."""
    if low == high:
        return lit(0).cast("bigint")
    fraction = (coalesce(col("place")[axis], lit(low)) / 2 - low / 2) / (
        high / 2 - low / 2
    )
    return floor(fraction * (2**_COORDINATE_BITS - 1))


def _colocate_groups(
    df: DataFrame, groups: MaterializedTable, fits_in_shard: Column, is_heavy: Column
) -> DataFrame:
    """Give all rows in a group the same coordinates.

    Groups that fit in a shard also share the tiebreaker ``tie``, so no split can separate them.
    """
    tie_key = when(fits_in_shard, col("group")).otherwise(col("serial"))
    return look_up(
        df, groups.rows, groups.count, ["group"], col("serial"), "left"
    ).select(
        "row",
        "serial",
        "weight",
        "group",
        coalesce(is_heavy, lit(False)).alias("is_heavy"),
        coalesce("common", "place").alias("place"),
        shiftrightunsigned(xxhash64(tie_key), 64 - _TIE_BITS).alias("tie"),
    )


@dataclass(order=True)
class _HeavyGroupBin:
    """One shard's heavy groups, with the heaviest group's coordinates and the current tree node."""

    weight: int
    groups: list[int]
    place: list[int]
    shard: int
    leaves: int


def _bin_pack_heavy_groups(
    heavy_groups: list[Row], shards: int
) -> list[_HeavyGroupBin]:
    """Pack groups heaviest first, opening up to `shards` bins and then adding to the lightest."""
    bins = []
    for group in sorted(heavy_groups, key=lambda group: (-group.all, group.group)):
        at_bin_limit = len(bins) == shards
        group_bin = (
            heappop(bins)
            if at_bin_limit
            else _HeavyGroupBin(0, [], group.common, 0, shards)
        )
        group_bin.weight += group.all
        group_bin.groups.append(group.group)
        heappush(bins, group_bin)
    return bins


def _assign_bins_to_children(
    bins: list[_HeavyGroupBin], nodes: dict[int, dict]
) -> None:
    """Assign each bin to the child on its side of the node's ``centre``, up to one bin per leaf.

    Also update each node's split target, so that light points fill the rest of the left child.
    """
    bins_by_node = defaultdict(list)
    for group_bin in bins:
        if group_bin.leaves > 1:
            bins_by_node[group_bin.shard, group_bin.leaves].append(group_bin)
    for (shard, leaves), node_bins in bins_by_node.items():
        node, left_leaves = nodes.get(shard, defaultdict(int)), leaves // 2
        node_bins.sort(
            key=lambda group_bin: (group_bin.place[node["axis"]], group_bin.groups)
        )
        n_below_centre = sum(
            group_bin.place[node["axis"]] <= node["centre"] for group_bin in node_bins
        )
        n_left_bins = min(
            max(n_below_centre, len(node_bins) - (leaves - left_leaves)), left_leaves
        )
        for group_bin in node_bins[:n_left_bins]:
            group_bin.leaves = left_leaves
            node["below"] += group_bin.weight
        for group_bin in node_bins[n_left_bins:]:
            group_bin.shard, group_bin.leaves = (
                shard + left_leaves,
                leaves - left_leaves,
            )
        left_heavy_target = (
            sum(group_bin.weight for group_bin in node_bins) / leaves * left_leaves
        )
        node["wanted"] = min(
            node["wanted"] + left_heavy_target, float(node["below"] + node["inside"])
        )


_SPLIT_KEY = f"shiftleft(place[axis], {_TIE_BITS}) + tie"


def _split_nodes(
    points: DataFrame, bins: list[_HeavyGroupBin], axes: range
) -> DataFrame:
    """Split every node with multiple ``leaves``. A node is identified by its first ``shard``."""
    width_template = "(max(place[{0}]) - min(place[{0}]) AS width, {0} AS axis)"
    nodes = (
        points.where("leaves > 1")
        .groupBy("shard", "leaves")
        .agg(
            F.sum("weight").alias("weight"),
            expr(
                f"array_max({_per_axis_array_sql(width_template, axes)}).axis AS axis"
            ),
            expr(f"{_per_axis_array_sql('min(place[{}])', axes)} AS lows"),
            expr(f"{_per_axis_array_sql('max(place[{}])', axes)} AS highs"),
            expr(
                f"{_per_axis_array_sql('sum(double(weight) * place[{}])', axes)} AS moments"
            ),
        )
        .selectExpr(
            "shard",
            "axis",
            f"shiftleft(lows[axis], {_TIE_BITS}) AS low",
            f"shiftleft(highs[axis] + 1, {_TIE_BITS}) - 1 AS high",
            "weight / leaves * (leaves DIV 2) AS wanted",
            "0L AS below",
            "weight AS inside",
            "moments[axis] / greatest(weight, 1) AS centre",
        )
        .toArrow()
    )
    nodes_by_shard = {node["shard"]: node for node in nodes.to_pylist()}
    _assign_bins_to_children(bins, nodes_by_shard)
    nodes = pa.Table.from_pylist(list(nodes_by_shard.values()), nodes.schema)
    while pc.any(pc.less(nodes["low"], nodes["high"])).as_py():
        nodes = _narrow_median_ranges(points, nodes)

    # The median point goes left if at least half its weight fits, or the left child would be empty.
    median_goes_left = "below = 0 OR wanted - below >= inside / 2"
    splits = points.sparkSession.createDataFrame(nodes).selectExpr(
        "shard", "axis", f"if({median_goes_left}, low, low - 1) AS cut"
    )
    child_index = f"CASE WHEN {_SPLIT_KEY} > cut THEN 1 WHEN cut IS NOT NULL THEN 0 END"
    return points.join(broadcast(splits), "shard", "left").selectExpr(
        *points.columns[:-2],
        f"int(shard + coalesce({child_index}, 0) * (leaves DIV 2)) AS shard",
        f"int(coalesce((leaves + {child_index}) DIV 2, 1)) AS leaves",
    )


def _narrow_median_ranges(points: DataFrame, nodes: pa.Table) -> pa.Table:
    """Narrow each node's key range to the histogram bucket that contains its weighted median."""
    buckets_per_node = max(_CELLS // len(nodes), _MIN_CELLS_PER_NODE)
    histogram = (
        points.join(broadcast(points.sparkSession.createDataFrame(nodes)), "shard")
        .withColumn("key", expr(_SPLIT_KEY))
        .where("key BETWEEN low AND high")
        .withColumn(
            "cell", expr(f"(key - low) DIV ((high - low) DIV {buckets_per_node} + 1)")
        )
        .groupBy("shard", "axis", "wanted", "below", "cell")
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("weight").alias("inside"),
        )
    )
    buckets = histogram.drop("cell").toArrow().to_pandas().sort_values(["shard", "low"])
    buckets["below"] += buckets.groupby("shard")["inside"].cumsum() - buckets["inside"]
    medians = buckets.query("below + inside >= wanted").drop_duplicates("shard")
    return pa.Table.from_pandas(medians, preserve_index=False)
