"""Multi-source reachability in a directed graph, without storing every (root, node) pair."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct, to_json

from wikiops.functions.expressions import text_digest
from wikiops.operators.ordering import number_rows
from wikiops.operators.tuning import prepare_for_skew_join
from wikiops.scratch import MaterializedTable, materialize

_EXPLODE_SET_BITS = (
    "explode(filter(sequence(0, 63), bit -> getbit(mask, bit) = 1)) AS bit"
)


class Reachability(NamedTuple):
    """Reachability results, compressed into equivalence classes.

    Nodes reachable from the same roots form a *class*, so all nodes of a cycle share one.

    `classes` has (``node``, ``class``) for every reachable node. `closure` has pairs of classes
    (``root``, ``node``), where the roots in the first reach the second. `roots` has each ``root``
    with its ``class`` and its ``depth``, the distance to its farthest reachable node.
    """

    classes: DataFrame
    closure: DataFrame
    roots: DataFrame


def compute_reachability(edges: DataFrame, roots: DataFrame) -> Reachability:
    """Compute reachability, at any depth, from the distinct nodes in the single column of `roots`.

    Roots are propagated in blocks of 64, encoded as a bitmask on each node. Mutually reachable
    roots end up in one class, so their descendants are listed and counted once.
    `edges` is scanned once per level, so pass a materialized table.
    """
    indexed_roots = number_rows(roots.toDF("root"), ["root"]).selectExpr(
        "root", "pos DIV 64 AS block", "int(pos % 64) AS bit"
    )
    state = _propagate_root_masks(edges, indexed_roots)
    masks = state.filter("node IS NOT NULL")
    masks_json = to_json(sort_array(collect_list(struct("block", "mask"))))
    classes = materialize(
        masks.groupBy("node").agg(text_digest(masks_json).alias("class"))
    )

    depths = (
        state.filter("node IS NULL")
        .selectExpr("block", "level", _EXPLODE_SET_BITS)
        .groupBy("block", "bit")
        .agg(F.max("level").alias("depth"))
    )
    root_info = materialize(
        indexed_roots.join(depths, ["block", "bit"]).join(
            classes.toDF("root", "class"), "root"
        )
    )
    return Reachability(
        classes,
        _build_closure(masks, classes, root_info),
        root_info.drop("block", "bit"),
    )


def _propagate_root_masks(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Propagate root bitmasks breadth-first and return the ``mask`` per ``block`` and ``node``.

    Additional rows with a null node record which roots discovered a new node at each ``level``.
    """
    seed_exprs = [
        "block",
        "root AS node",
        "int(NULL) AS level",
        "shiftleft(1L, bit) AS mask",
    ]
    frontier_size = expr("count_if(fresh != 0)")
    state = MaterializedTable(
        roots.selectExpr(*seed_exprs).selectExpr("*", "mask AS fresh"),
        moving=frontier_size,
    )
    level = 0
    while state.measures["moving"]:
        frontier = state.rows.filter("fresh != 0")
        visited = state.rows.selectExpr(
            "block", "node", "level", "mask", "0L AS arriving"
        )
        out_edges = frontier.join(edges, expr("node = src"))
        merged = (
            visited.union(out_edges.selectExpr("block", "dst", "NULL", "0L", "fresh"))
            .union(frontier.selectExpr("block", "NULL", str(level), "fresh", "0L"))
            .groupBy("block", "node", "level")
            .agg(
                expr("bit_or(mask | arriving) AS mask"),
                expr("bit_or(arriving) & ~bit_or(mask) AS fresh"),
            )
        )
        previous = state
        state = MaterializedTable(merged, moving=frontier_size)
        level = level + 1
        previous.discard()
    return state.rows


def _build_closure(masks: DataFrame, classes: DataFrame, roots: DataFrame) -> DataFrame:
    """Explode the bitmasks into class pairs, using one representative node and root per class."""
    representative_nodes = classes.groupBy("class").agg(F.min("node").alias("node"))
    representative_roots = (
        roots.groupBy(col("class").alias("root"))
        .agg(F.min(struct("block", "bit")).alias("first"))
        .select("root", "first.*")
    )
    root_bits = representative_roots.groupBy("block").agg(
        expr("bit_or(shiftleft(1L, bit)) AS chosen")
    )
    exploded = (
        masks.join(representative_nodes, "node")
        .join(prepare_for_skew_join(root_bits), "block")
        .withColumn("mask", expr("mask & chosen"))
        .selectExpr("block", "class AS node", _EXPLODE_SET_BITS)
    )
    closure = prepare_for_skew_join(exploded).join(
        representative_roots, ["block", "bit"]
    )
    return materialize(closure.select("root", "node"))
