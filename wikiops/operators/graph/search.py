"""Breadth-first search and chain resolution by pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, count_if, expr

from wikiops.scratch import MaterializedTable, read_materialized_tables

# Maximum number of visited levels to anti-join against before their incoming edges are pruned.
MAX_OPEN_LEVELS = 8


def shortest_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its ``distance`` from the nearest node in `sources`.

    `sources` has a single column of distinct nodes. Whenever half of the remaining targets have
    been visited, their incoming edges are pruned. Later levels of a deep search therefore scan few
    edges, and each new level is anti-joined only against the levels since the last pruning.
    """
    target_count = approx_count_distinct("dst")
    remaining = MaterializedTable(edges.select("src", "dst"), targets=target_count)
    frontier = MaterializedTable(
        sources.toDF("node").selectExpr("node", "0 AS distance")
    )
    closed_levels, open_levels = [], [frontier]
    while frontier.count:
        visited = read_materialized_tables(open_levels).selectExpr("node AS dst")
        half_visited = (
            2 * sum(level.count for level in open_levels)
            >= remaining.measures["targets"]
        )
        if half_visited or len(open_levels) >= MAX_OPEN_LEVELS:
            previous = remaining
            remaining = MaterializedTable(
                previous.rows.join(visited, "dst", "left_anti"), targets=target_count
            )
            previous.discard()
            closed_levels, open_levels = closed_levels + open_levels, []
        out_edges = remaining.rows.join(frontier.rows, expr("src = node"), "left_semi")
        neighbours = out_edges.select("dst").distinct()
        unvisited = (
            neighbours.join(visited, "dst", "left_anti") if open_levels else neighbours
        )
        frontier = MaterializedTable(
            unvisited.selectExpr(
                "dst AS node", f"{len(closed_levels) + len(open_levels)} AS distance"
            )
        )
        open_levels.append(frontier)
    remaining.discard()
    return read_materialized_tables(closed_levels + open_levels)


def follow_chains(pointers: DataFrame) -> DataFrame:
    """Follow each node's single pointer to the end of its chain.

    `pointers` has one row per ``node``, with its successor ``next`` (null at a dead end) and
    whether the chain has ``ended`` there; if not, ``next`` must have its own row. The result has
    the same columns plus ``hops``. Rows that remain unresolved are in a cycle or lead into one.

    Each iteration replaces every pointer with its target's pointer, so a chain of length n takes
    log n iterations. As long as any chain can still terminate, each iteration resolves a row.
    """
    num_unresolved = count_if(~col("ended"))
    state = MaterializedTable(
        pointers.selectExpr("node", "next", "ended", "1L AS hops"),
        still_open=num_unresolved,
    )
    while previous_unresolved := state.measures["still_open"]:
        successors = state.rows.selectExpr(
            "node AS next", "struct(next, ended, hops) AS ahead"
        )
        updated = (
            state.rows.filter("NOT ended")
            .join(successors, "next")
            .selectExpr(
                "node", "ahead.next", "ahead.ended", "hops + ahead.hops AS hops"
            )
        )
        previous = state
        state = MaterializedTable(
            previous.rows.filter("ended").union(updated), still_open=num_unresolved
        )
        previous.discard()
        if state.measures["still_open"] == previous_unresolved:
            break
    return state.rows
