"""Connected and strongly connected components.

Both algorithms propagate the label of the neighbour with the lowest hash. Comparing raw ids would
take one iteration per node along a path of ascending ids, which is how pages tend to be created.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    when,
    xxhash64,
)

from wikiops.operators.tuning import prepare_for_skew_join
from wikiops.scratch import MaterializedTable, materialize


def _with_component_sizes(labels: DataFrame) -> DataFrame:
    """Convert (``node``, ``label``) to (``node``, ``component``, ``size``, ``largest``)."""
    members = materialize(labels)
    components = members.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    largest = components.selectExpr("min_by(component, (-size, component))").scalar()
    flagged = components.withColumn("largest", col("component") == largest)
    return members.join(prepare_for_skew_join(flagged), "label").drop("label")


def connected_components(
    nodes: DataFrame, edges: DataFrame, steps_by_id: int = 0
) -> DataFrame:
    """Return (``node``, ``component``, ``size``, ``largest``) for the single column of `nodes`.

    Edges are treated as undirected. A component's id is its smallest node, which also breaks ties
    for the largest component. Each step merges every node into the representative of its
    lowest-hash neighbour, shrinking the graph by a constant factor (randomised contraction;
    Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).

    The first `steps_by_id` steps choose representatives by smallest id instead. This contracts a
    star centred on its smallest node in one step, whereas hashing only halves it per step.
    """
    graph = MaterializedTable(edges.select("src", "dst").filter("src != dst"))
    merges = []
    while graph.count:
        representatives = materialize(
            _select_leaders(graph.rows, step=len(merges) - steps_by_id)
        )
        merges.append(representatives)
        previous = graph
        graph = MaterializedTable(_contract_edges(graph.rows, representatives))
        previous.discard()
    initial_labels = nodes.toDF("node").selectExpr("node", "node AS label")
    return _with_component_sizes(
        reduce(_propagate_labels, reversed([initial_labels, *merges]))
    )


def _select_leaders(edges: DataFrame, step: int) -> DataFrame:
    def priority(column: str) -> Column:
        return col(column) if step < 0 else xxhash64(column, lit(step))

    preferred = when(priority("src") < priority("dst"), col("src")).otherwise(
        col("dst")
    )
    candidates = edges.select(
        explode(array("src", "dst")).alias("node"), preferred.alias("label")
    )
    labels = candidates.groupBy("node").agg(
        min_by("label", priority("label")).alias("label")
    )
    return _propagate_labels(prepare_for_skew_join(labels), labels)


def _with_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    src_labels = labels.selectExpr("node AS src", "label AS src_label")
    dst_labels = labels.selectExpr("node AS dst", "label AS dst_label")
    return edges.join(src_labels, "src").join(dst_labels, "dst")


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    return (
        _with_endpoint_labels(edges, representatives)
        .filter("src_label != dst_label")
        .selectExpr(
            "least(src_label, dst_label) AS src",
            "greatest(src_label, dst_label) AS dst",
        )
        .distinct()
    )


def _propagate_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Relabel each node in `earlier` with its representative's label in `later`, if any."""
    final_labels = later.selectExpr("node AS label", "label AS final_label")
    joined = earlier.join(final_labels, "label", "left")
    return joined.selectExpr("node", "coalesce(final_label, label) AS label")


def cyclic_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``, ``size``) for the nodes that lie on a cycle.

    Mutually reachable nodes form a strongly connected component, identified by its smallest node.
    They have the same ancestors and descendants, so each iteration labels every node with its
    lowest-hash ancestor and descendant and drops the edges whose endpoints differ on either. When
    both labels are the same representative, the node is resolved to that one's component.
    """
    graph = MaterializedTable(edges.select("src", "dst"))
    remaining, edge_count = graph.rows, graph.count
    resolved = [remaining.filter("false").selectExpr("src AS node", "src AS label")]
    while edge_count:
        remaining = _trim_sources_and_sinks(remaining, edge_count)
        labelled = _with_endpoint_labels(
            remaining, prepare_for_skew_join(_label_bidirectionally(remaining))
        )
        matched = MaterializedTable(
            labelled.filter("src_label = dst_label").select(
                "src", "dst", "src_label.*"
            ),
            undecided=expr("count_if(above != below)"),
        )
        resolved.append(
            matched.rows.filter("above = below").selectExpr(
                "src AS node", "above AS label"
            )
        )
        remaining = matched.rows.filter("above != below").select("src", "dst")
        edge_count = matched.measures["undecided"]
    return _with_component_sizes(reduce(DataFrame.union, resolved).distinct()).drop(
        "largest"
    )


def _trim_sources_and_sinks(edges: DataFrame, edge_count: int) -> DataFrame:
    """Drop edges of source and sink nodes until an iteration removes under 25% of the edges."""
    while edge_count:
        internal_nodes = prepare_for_skew_join(
            edges.selectExpr("stack(2, src, 1, dst, 2) AS (node, side)")
            .groupBy("node")
            .agg(bit_or("side").alias("sides"))
            .filter("sides = 3")
            .select("node")
        )
        filtered = edges
        for endpoint in ("src", "dst"):
            filtered = filtered.join(
                internal_nodes.toDF(endpoint), endpoint, "left_semi"
            )
        trimmed = MaterializedTable(filtered)
        if trimmed.count > edge_count * 3 / 4:
            return trimmed.rows
        edges, edge_count = trimmed.rows, trimmed.count
    return edges


def _label_bidirectionally(edges: DataFrame) -> DataFrame:
    """Label each node with its lowest-hash ancestor (``above``) and descendant (``below``).

    A node counts as its own ancestor and descendant.
    """
    arcs = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (downward, via, node)"
    )
    min_label = expr("min_by(label, xxhash64(label)) AS label")
    candidates = arcs.selectExpr(
        "downward", "stack(3, via, via, node, node, node, via) AS (node, label)"
    )
    initial_labels = candidates.groupBy("downward", "node").agg(min_label)
    num_changed = expr("count_if(label != before)")
    state = MaterializedTable(
        initial_labels.withColumn("before", col("node")), moved=num_changed
    )
    while state.measures["moved"]:
        # Unchanged labels have already been propagated to neighbours.
        labels, changed = (
            df.selectExpr("downward", "node AS via", "label")
            for df in (
                state.rows.filter("label != node"),
                state.rows.filter("label != before"),
            )
        )
        # Pointer jumping: also read the representative's label, so paths converge in log time.
        shortcuts = labels.selectExpr("downward", "label AS via", "via AS node")
        join_key = ["downward", "via"]
        messages = (
            arcs.join(changed, join_key)
            .union(shortcuts.join(labels, join_key))
            .drop("via")
        )
        current = state.rows.selectExpr("downward", "node", "label", "label AS before")
        updated = (
            current.unionByName(messages, allowMissingColumns=True)
            .groupBy("downward", "node")
            .agg(min_label, expr("max(before) AS before"))
        )
        previous, state = state, MaterializedTable(updated, moved=num_changed)
        previous.discard()
    ancestor = "max(if(downward, label, NULL))"
    descendant = "max(if(downward, NULL, label))"
    return state.rows.groupBy("node").agg(
        expr(f"struct({ancestor} AS above, {descendant} AS below) AS label")
    )
