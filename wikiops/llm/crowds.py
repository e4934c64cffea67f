"""Resolve large groups of near-duplicates without all-pairs comparison.

Texts that share buckets too large for one tile form a *candidate cluster* (the ``crowd`` column).
Each member is compared once against a centroid built from a small sample, and the members close to
it form the cluster's *core*:

- When counting links, the centroid is the set of shingles found in a majority of the samples. Two
  texts that lack ``m1`` and ``m2`` of its ``n`` shingles and have ``e1`` and ``e2`` extra ones have
  a similarity of at least ``(n - m1 - m2) / (n + e1 + e2)``. The core consists of members for which
  this lower bound guarantees that every pair is linked.
- When only connected components are needed, the centroid is the most representative sample, and the
  core is every member linked to it.

In both cases a core lies within one connected component, so only pairs that include a text outside
the core still need to be compared.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, inline, row_number, struct

from wikiops.llm import minhash
from wikiops.llm.arrays import lengths_to_offsets, segment_sums, to_numpy
from wikiops.llm.hot_keys import look_up
from wikiops.llm.minhash import SimilarityConfig
from wikiops.llm.tables import checkpoint_step
from wikiops.llm.workers import PORTION_BYTES, apply_to_groups, group_boundaries

SAMPLES_PER_CLUSTER = 7

_PARTITION_KEYS = ("crowd", "part")


def assign_candidate_clusters(bucket_members: DataFrame) -> DataFrame:
    """Assign a cluster (``crowd``) to each node, given rows of ``node``, ``bucket`` and ``pull``.

    Each node is assigned to the node with the highest priority (``pull``) in any of its buckets. Any
    other rule would give the same components and links, but leave more pairs to compare.
    """
    leaders = checkpoint_step(
        bucket_members.groupBy("bucket").agg(
            F.max(struct("pull", "node")).alias("head")
        )
    )
    joined_df = look_up(
        bucket_members, leaders.rows, leaders.count, ["bucket"], col("node")
    )
    return joined_df.groupBy("node").agg(F.max("head").node.alias("crowd"))


def partition_cluster_members(members: DataFrame) -> DataFrame:
    """Hash-partition each cluster's `members`, recording the assignments in ``roles``.

    Up to `SAMPLES_PER_CLUSTER` members are also assigned to all of its partitions as samples.
    """
    num_partitions = ceil(F.sum("bytes") / (4 * PORTION_BYTES)).alias("parts")
    partition_counts = checkpoint_step(members.groupBy("crowd").agg(num_partitions))
    # Spark pushes the top-k limit on this ranking below the shuffle.
    rank = (
        row_number().over(Window.partitionBy("crowd").orderBy("digest")).alias("rank")
    )
    samples_df = members.select("node", rank).filter(col("rank") <= SAMPLES_PER_CLUSTER)
    member_role = "array((pmod(xxhash64(digest), parts) AS part, false AS is_sample))"
    sample_roles = (
        "transform(sequence(0L, parts - 1), part -> (part AS part, true AS is_sample))"
    )
    return (
        look_up(
            members,
            partition_counts.rows,
            partition_counts.count,
            ["crowd"],
            col("node"),
        )
        .join(samples_df, "node", "left")
        .withColumn(
            "roles",
            expr(f"if(rank IS NULL, {member_role}, {member_role} || {sample_roles})"),
        )
    )


def find_cores(
    members: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return ``node``, ``crowd``, ``copies`` and ``is_core`` for each cluster member.

    `members` must have a ``text`` column and the ``roles`` from `partition_cluster_members`.
    """
    return apply_to_groups(
        members.select("crowd", inline("roles"), "node", "copies", "text"),
        _PARTITION_KEYS,
        partial(_mark_cores, similarity=similarity, count_links=count_links),
        "node bigint, crowd bigint, copies bigint, is_core boolean",
        sized_by="text",
        order=["node"],
    )


def _mark_cores(
    rows: pa.RecordBatch, similarity: SimilarityConfig, count_links: bool
) -> pa.RecordBatch:
    hashes, offsets = minhash.hash_shingles(rows["text"], similarity.shingle_words)
    shingle_sets = [
        np.unique(text_hashes) for text_hashes in np.split(hashes, offsets[1:-1])
    ]
    boundaries = group_boundaries(rows, _PARTITION_KEYS)
    is_sample = to_numpy(rows["is_sample"])
    is_core = np.zeros(len(rows), bool)
    threshold = similarity.threshold
    for partition in map(slice, boundaries, boundaries[1:]):
        samples = [
            shingle_sets[partition.start + i]
            for i in np.flatnonzero(is_sample[partition])
        ]
        shingles, counts = np.unique(np.concatenate(samples), return_counts=True)
        centroid = shingles[2 * counts > len(samples)]
        if count_links:
            shared, extra = _count_overlaps(shingle_sets[partition], centroid)
            distance = len(centroid) - shared + threshold * extra
            is_core[partition] = 2 * distance <= (1 - threshold) * len(centroid)
        else:
            centroid = samples[
                np.argmax(np.subtract(*_count_overlaps(samples, centroid)))
            ]
            shared, extra = _count_overlaps(shingle_sets[partition], centroid)
            is_core[partition] = shared / (len(centroid) + extra) >= threshold
    flagged = rows.select(["node", "crowd", "copies"]).append_column(
        "is_core", pa.array(is_core)
    )
    return flagged.filter(~is_sample)


def _count_overlaps(
    shingle_sets: list[np.ndarray], centroid: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each set, the number of shingles that are in `centroid` and that are not."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    in_centroid = to_numpy(pc.is_in(np.concatenate(shingle_sets), pa.array(centroid)))
    shared = segment_sums(in_centroid, lengths_to_offsets(sizes))
    return shared, sizes - shared


def build_core_star_edges(members: DataFrame) -> DataFrame:
    """Return an edge from each core node (``src``) to the smallest node in its core (``dst``).

    ``links`` is the source node's link count within the core.
    """
    core_df = members.filter("is_core")
    agg_exprs = F.min("node").alias("dst"), F.sum("copies").alias("size")
    core_stats = checkpoint_step(core_df.groupBy("crowd").agg(*agg_exprs))
    joined_df = look_up(
        core_df, core_stats.rows, core_stats.count, ["crowd"], col("node")
    )
    return joined_df.selectExpr("node AS src", "dst", "size - copies AS links").filter(
        "links > 0"
    )
