"""PageRank."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    pmod,
    xxhash64,
)

from wikiops.operators.tuning import prepare_for_skew_join
from wikiops.scratch import MaterializedTable

# Approximate links per adjacency list row, so that high-degree nodes are split across rows.
LINKS_PER_ROW = 1024
# Target links per partition. A node with more is a hub and is spread over several partitions.
LINKS_PER_PARTITION = 100_000


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return (``node``, ``score``) after exactly `iterations`. Scores start at 1 and average 1.

    `nodes` has a single column. `edges` must be distinct, with both endpoints in `nodes`. Dangling
    nodes distribute their score evenly over all nodes.

    Each score is a shared base score plus the damped inflow from incoming links. Scores always sum
    to the node count, so the base score is derived from the total inflow and an iteration needs one
    join and one aggregation. Links stay partitioned by the join key, except for those of hubs.
    """
    node_count = max(nodes.count(), 1)
    base_score, inflow = 1.0, None

    def with_score(df: DataFrame) -> DataFrame:
        if inflow is None:
            return df.withColumn("score", lit(base_score))
        score = base_score + damping * coalesce("inflow", lit(0.0))
        return df.join(inflow.rows, "node", "left").withColumn("score", score)

    with _cached_adjacency_lists(edges) as adjacency_lists:
        for _ in range(iterations):
            next_inflow = (
                reduce(DataFrame.union, map(with_score, adjacency_lists))
                .selectExpr("explode(targets) AS node", "score / degree AS share")
                .groupBy("node")
                .agg(F.sum("share").alias("inflow"))
            )
            previous, inflow = inflow, MaterializedTable(
                next_inflow, total=F.sum("inflow")
            )
            base_score = 1.0 - damping * (inflow.measures["total"] or 0.0) / node_count
            if previous:
                previous.discard()
    return with_score(nodes.toDF("node")).select("node", "score")


@contextmanager
def _cached_adjacency_lists(edges: DataFrame) -> Iterator[list[DataFrame]]:
    """Yield the non-hub adjacency lists, partitioned by node and cached, plus those of any hubs.

    The cache is backed by a materialized table, from which lost partitions are reloaded.
    """
    graph = MaterializedTable(edges)
    adjacency = MaterializedTable(
        _packed_links(graph.rows), highest_degree=F.max("degree")
    )
    graph.discard()
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(max_partitions, graph.count // LINKS_PER_PARTITION + 1)
    is_hub = col("degree") > LINKS_PER_PARTITION
    has_hubs = (adjacency.measures["highest_degree"] or 0) > LINKS_PER_PARTITION
    non_hubs = adjacency.rows.filter(~is_hub).repartition(num_partitions, "node")
    cached = non_hubs.sortWithinPartitions("node").persist()
    try:
        yield [cached, adjacency.rows.filter(is_hub)] if has_hubs else [cached]
    finally:
        cached.unpersist()
        adjacency.discard()


def _packed_links(edges: DataFrame) -> DataFrame:
    """Group edges into adjacency lists (``node``, ``degree``, ``targets``) to shrink the join."""
    degrees = prepare_for_skew_join(
        edges.groupBy("src").agg(count("*").alias("degree"))
    )
    salt = pmod(xxhash64("dst"), ceil(col("degree") / LINKS_PER_ROW))
    return (
        prepare_for_skew_join(edges.join(degrees, "src"))
        .groupBy(col("src").alias("node"), "degree", salt.alias("row"))
        .agg(collect_list("dst").alias("targets"))
        .drop("row")
    )
