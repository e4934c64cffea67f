"""Near-duplicate detection by self-joining documents on the Jaccard similarity of word shingles.

1. Identical texts are collapsed into one node with one MinHash signature.
2. Nodes whose signatures match in a band share an LSH bucket. Nodes in oversized buckets form
   candidate clusters (see `crowds`), whose cores are resolved in bulk. A cluster's remaining pairs
   get one bucket instead of one per band.
3. Oversized buckets are split into blocks of bounded size. Each pair of blocks that still needs
   comparing is a *tile*, which spreads the work over many tasks.
4. Each tile prunes its pairs with the Bayesian test, using signatures only. A pair is assigned to
   its candidate cluster, or else to its first matching band, so it is evaluated only once.
5. Only nodes in a remaining candidate pair are joined to their texts and verified exactly.
6. Cores and tiles emit a link count and a root for each node. The connected components of these
   star graphs are the similarity classes.

Pairs are only materialized within a task, in bounded batches, and no link is lost.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
)

from wikiops.llm import crowds, minhash
from wikiops.llm.arrays import (
    slice_by_budget,
    to_byte_buffer,
    parent_indices,
    concat_ranges,
    segment_sums,
    to_numpy,
)
from wikiops.llm.hot_keys import look_up
from wikiops.llm.minhash import SimilarityConfig
from wikiops.llm.tables import (
    NULL_ID_SENTINEL,
    document_key,
    checkpoint_step,
    temp_column_name,
    text_bytes,
    sanitized_text,
    join_annotations,
)
from wikiops.llm.workers import apply_to_column, apply_to_groups, group_boundaries
from wikiops.operators.graph.components import connected_components
from wikiops.operators.pruning import bloom_filter
from wikiops.operators.tuning import prepare_for_skew_join, with_column_computed_once
from wikiops.scratch import MaterializedTable

# Target number of nodes per block, reduced if their texts would exceed BLOCK_BYTES.
BLOCK_NODES = 512
BLOCK_BYTES = 2 * 2**20

_PAIR_BATCH_SIZE = 2**17
_TILE_KEY = ("bucket", "tile")
_TILE_ORDER = ("is_second", "node")


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Add ``class_id`` and ``n_links``, the number of other rows similar to each row.

    A class contains directly or transitively linked documents and is identified by its smallest
    ``doc_id``. Identical texts and duplicate rows are linked to each other. A text shorter than a
    shingle is linked only to texts with the same words. A text that is null, empty or has no words
    has no links and uses its own id as ``class_id``. `block_nodes` does not affect the result.
    Existing output columns are overwritten.
    """
    class_id = nullif(col("leader.id"), lit(NULL_ID_SENTINEL)).alias("class_id")
    clusters = _cluster_similar_texts(docs, similarity, block_nodes, count_links=True)
    annotations = clusters.select("digest", class_id, "n_links")
    defaults = {"class_id": col("doc_id"), "n_links": lit(0)}
    joined = join_annotations(docs, annotations, key=_digest())
    return joined.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` from each class (see `similarity_classes`)."""
    tmp_col = temp_column_name()
    clusters = _cluster_similar_texts(docs, similarity, block_nodes, count_links=False)
    annotations = clusters.select(
        "digest", struct("leader", "is_repeated").alias(tmp_col)
    )
    is_unique_leader = (col(tmp_col).leader == document_key()) & ~col(
        tmp_col
    ).is_repeated
    deduped = (
        join_annotations(docs, annotations, key=_digest())
        .filter(isnull(tmp_col) | is_unique_leader)
        .drop(tmp_col)
    )

    duplicate_keys = clusters.filter("is_repeated").select(col("leader").alias(tmp_col))
    if duplicate_keys.isEmpty():
        return deduped
    duplicates = docs.withColumn(tmp_col, document_key()).join(
        duplicate_keys, tmp_col, "left_semi"
    )
    return deduped.union(
        prepare_for_skew_join(duplicates).dropDuplicates([tmp_col]).drop(tmp_col)
    )


def _digest() -> Column:
    return unhex(substring(sha2(text_bytes(), 256), 1, 32))


def _cluster_similar_texts(
    docs: DataFrame, similarity: SimilarityConfig, block_nodes: int, count_links: bool
) -> DataFrame:
    """Return the ``digest``, ``n_links`` and class ``leader`` of each distinct text with links.

    ``is_repeated`` flags the leader's text if multiple rows share the leader's key. ``n_links`` is
    only an estimate unless `count_links` is set.
    """
    nodes = _build_signature_nodes(docs, similarity)
    bucketed = _find_shared_buckets(nodes.rows, similarity, block_nodes)
    cores = None
    if bucketed.measures["crowded"]:
        members = checkpoint_step(
            nodes.rows.join(
                crowds.assign_candidate_clusters(
                    _find_oversized_bucket_members(bucketed.rows)
                ),
                "node",
            )
        )
        texts = _with_texts(
            crowds.partition_cluster_members(members.rows), docs, members.rows
        )
        cores = checkpoint_step(crowds.find_cores(texts, similarity, count_links)).rows
        members.discard()
    candidates = checkpoint_step(
        apply_to_groups(
            _tiles(
                nodes.rows, _assign_comparison_groups(bucketed.rows, cores, block_nodes)
            ),
            _TILE_KEY,
            partial(_filter_candidate_rows, similarity=similarity),
            "bucket bigint, tile bigint, is_second boolean, party bigint, node bigint",
            sized_by="signature",
            order=_TILE_ORDER,
        )
    )
    tiles = collect_list(struct(*_TILE_KEY, "is_second", "party")).alias("tiles")
    to_verify = checkpoint_step(
        nodes.rows.join(candidates.rows.groupBy("node").agg(tiles), "node")
    )
    with_texts = _with_texts(to_verify.rows, docs, to_verify.rows)
    star_edges = checkpoint_step(
        apply_to_groups(
            with_texts.select(inline("tiles"), "node", "copies", "signature", "text"),
            _TILE_KEY,
            partial(_verify, similarity=similarity),
            "src bigint, dst bigint, links bigint",
            sized_by="text",
            order=_TILE_ORDER,
        )
    )
    all_edges = (
        star_edges.rows
        if cores is None
        else star_edges.rows.union(crowds.build_core_star_edges(cores))
    )
    clusters = checkpoint_step(_build_clusters(nodes.rows, all_edges))
    for checkpoint in (nodes, bucketed, candidates, to_verify, star_edges):
        checkpoint.discard()
    return clusters.rows


def _with_texts(rows: DataFrame, docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join document text to `rows` on ``doc``. `wanted` is a checkpoint with the same keys."""
    prefiltered = bloom_filter(
        docs.select(document_key(), "text"), "doc", wanted.select("doc")
    )
    texts = prefiltered.select("doc", sanitized_text().alias("text")).dropDuplicates(
        ["doc"]
    )
    return rows.join(texts.hint("merge"), "doc")


def _build_signature_nodes(
    docs: DataFrame, similarity: SimilarityConfig
) -> MaterializedTable:
    """Save the first ``doc``, ``copies`` and ``signature`` of each distinct text with words."""
    signature_fn = partial(minhash.signatures, similarity=similarity)
    signature = apply_to_column(
        docs.sparkSession, signature_fn, sanitized_text(), "binary"
    )
    hashed = with_column_computed_once(
        docs.select("doc_id", "text"), "signature", signature
    )
    content_cols = (
        _digest().alias("digest"),
        octet_length("text").alias("bytes"),
        "signature",
    )
    fingerprints = hashed.filter(isnotnull("signature")).select(
        document_key(), *content_cols
    )
    # The smallest key is duplicated if and only if opposite tie-breakers select different rows.
    row_id = col("serial")
    min_id, max_id = (
        min_by(row_id, struct("doc", tiebreak)) for tiebreak in (row_id, -row_id)
    )
    distinct = (
        fingerprints.withColumn("serial", monotonically_increasing_id())
        .groupBy("digest", "bytes", "signature")
        .agg(
            F.min("doc").alias("doc"),
            F.count("*").alias("copies"),
            (min_id != max_id).alias("is_repeated"),
        )
    )
    return checkpoint_step(distinct.withColumn("node", monotonically_increasing_id()))


def _block_count_sql(count: str, size: str, block_nodes: int) -> str:
    """Return SQL for the number of blocks needed for `count` nodes with `size` bytes of text."""
    by_nodes = f"ceil(({count}) / {block_nodes})"
    by_bytes = f"ceil(({size}) / {BLOCK_BYTES})"
    return f"least({count}, greatest({by_nodes}, {by_bytes}))"


def _find_shared_buckets(
    nodes: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> MaterializedTable:
    """Checkpoint each node's shared ``buckets``. The low byte of a bucket id is its band."""
    size = similarity.band_width * minhash.SIGNATURE_DTYPE.itemsize
    bands = f"explode(sequence(0, {similarity.bands - 1})) AS band"
    bucket = f"shiftleft(xxhash64(substring(signature, band * {size} + 1, {size})), 8) | band"
    banded = nodes.selectExpr("*", bands).selectExpr(
        "node", "bytes", f"{bucket} AS bucket"
    )

    is_oversized = expr(
        f"{_block_count_sql('count(*)', 'sum(bytes)', block_nodes)} > 1 AS crowded"
    )
    bucket_stats = banded.groupBy("bucket").agg(
        F.count("*").alias("count"), is_oversized
    )
    bucketed = (
        banded.join(prepare_for_skew_join(bucket_stats.filter("count > 1")), "bucket")
        .groupBy("node", "bytes")
        .agg(collect_list(struct("bucket", "count", "crowded")).alias("buckets"))
    )
    return checkpoint_step(
        bucketed, crowded=expr("bool_or(array_contains(buckets.crowded, true))")
    )


def _find_oversized_bucket_members(bucketed: DataFrame) -> DataFrame:
    """Return one row per node and multi-block bucket.

    ``pull`` is the total size of all the node's shared buckets.
    """
    scored = bucketed.withColumn(
        "pull", expr("aggregate(buckets.count, 0L, (sum, n) -> sum + n)")
    )
    return scored.select("node", "bytes", "pull", inline("buckets")).filter("crowded")


def _assign_comparison_groups(
    bucketed: DataFrame, cores: DataFrame | None, block_nodes: int
) -> DataFrame:
    """Return each node's assignments (``seats``) to buckets that still have pairs to compare.

    Nodes in the same group (``party``) need not be compared within a bucket. A group is a candidate
    cluster in a band bucket, or the core in a cluster's own bucket. The largest group is marked
    ``settled`` and placed in the blocks after the ``open`` ones.
    """
    layout = "crowd AS party, false AS settled, 1L AS open, 1L AS blocks"
    small_buckets = f"transform(filter(buckets, b -> NOT b.crowded), b -> (b.bucket AS bucket, {layout}))"
    if cores is None:
        unclustered = bucketed.withColumn("crowd", lit(None).cast("bigint"))
        return unclustered.selectExpr("node", f"{small_buckets} AS seats")

    members = checkpoint_step(bucketed.join(cores, "node")).rows
    oversized_sql = "filter(buckets, b -> b.crowded)"
    bands_sql = f"transform({oversized_sql}, b -> (b.bucket AS bucket, crowd AS party))"
    cluster_sql = (
        "(shiftleft(xxhash64(crowd), 8) AS bucket, if(is_core, crowd, NULL) AS party)"
    )
    assignments = members.selectExpr(
        "node", "bytes", f"inline({bands_sql} || array({cluster_sql}))"
    )
    layouts = checkpoint_step(_plan_bucket_layouts(assignments, block_nodes))
    assignment = expr(
        "(bucket, party, (party = largest) IS TRUE AS settled, open, blocks)"
    )
    large_buckets = (
        look_up(assignments, layouts.rows, layouts.count, ["bucket"], col("node"))
        .groupBy("node")
        .agg(collect_list(assignment).alias("large"))
    )
    assigned = bucketed.join(cores, "node", "left").join(large_buckets, "node", "left")
    return assigned.selectExpr(
        "node", f"{small_buckets} || coalesce(large, array()) AS seats"
    )


def _plan_bucket_layouts(seats: DataFrame, block_nodes: int) -> DataFrame:
    """Compute each bucket's ``largest`` group and its ``open`` and total block counts."""
    largest_group = "max(if(party IS NULL, NULL, (count, size, party)))"
    open_blocks = _block_count_sql("count - own_count", "size - own_size", block_nodes)
    return (
        seats.groupBy("bucket", "party")
        .agg(F.count("*").alias("count"), F.sum("bytes").alias("size"))
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("count"),
            F.sum("size").alias("size"),
            expr(f"{largest_group}.party AS largest"),
            expr(f"coalesce({largest_group}.count, 0) AS own_count"),
            expr(f"coalesce({largest_group}.size, 0) AS own_size"),
        )
        .filter("count > own_count")
        .selectExpr(
            "bucket",
            "largest",
            f"{open_blocks} AS open",
            f"{open_blocks} + {_block_count_sql('own_count', 'own_size', block_nodes)} AS blocks",
        )
    )


def _tiles(nodes: DataFrame, seats: DataFrame) -> DataFrame:
    """Replicate each node to its tiles. ``settled`` blocks are paired only with ``open`` ones."""
    block_hash = "xxhash64(digest, bucket)"
    block_id = f"if(settled, open + pmod({block_hash}, blocks - open), pmod({block_hash}, open))"
    return (
        nodes.join(seats, "node")
        .select("node", "signature", "digest", inline("seats"))
        .withColumn("own", expr(block_id))
        .withColumn(
            "other", expr("explode(sequence(0L, if(settled, open, blocks) - 1))")
        )
        .selectExpr(
            "bucket",
            "least(own, other) * blocks + greatest(own, other) AS tile",
            "if(own = other, NULL, own > other) AS is_second",
            "coalesce(party, -1 - node) AS party",
            "node",
            "signature",
        )
    )


def _iter_candidate_pairs(
    rows: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs that are assigned to their tile and survive pruning."""
    bounds = group_boundaries(rows, _TILE_KEY)
    tile_ids = parent_indices(np.diff(bounds))
    row_ids = np.arange(len(rows))
    ends = bounds[1:][tile_ids]
    is_second = to_numpy(rows["is_second"].fill_null(False))
    # In a single-block tile, pair each row with all later rows; otherwise cross join the blocks.
    cross_starts = np.where(
        is_second, ends, ends - segment_sums(is_second, bounds)[tile_ids]
    )
    right_starts = np.where(
        to_numpy(rows["is_second"].is_null()), row_ids + 1, cross_starts
    )
    pair_counts = ends - right_starts

    signatures = (
        to_byte_buffer(rows["signature"])[0]
        .view(minhash.SIGNATURE_DTYPE)
        .reshape(len(rows), -1)
    )
    row_bands = to_numpy(rows["bucket"]) & 0xFF
    band_type = pa.binary(similarity.band_width * minhash.SIGNATURE_DTYPE.itemsize)
    band_values = pa.Array.from_buffers(
        band_type, len(rows) * similarity.bands, [None, pa.py_buffer(signatures)]
    )
    codes = to_numpy(band_values.dictionary_encode().indices).reshape(len(rows), -1).T
    # Mask each row's current and later bands with a unique code so only earlier bands can match.
    earlier_codes = np.where(
        np.arange(similarity.bands)[:, None] < row_bands, codes, -1 - row_ids
    )
    group_ids = to_numpy(rows["party"])

    for chunk in slice_by_budget(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(row_ids[chunk], pair_counts[chunk])
        right = concat_ranges(right_starts[chunk], pair_counts[chunk])
        for exclusion_keys in (group_ids, *earlier_codes[: row_bands[chunk].max()]):
            differs = exclusion_keys[left] != exclusion_keys[right]
            left, right = left[differs], right[differs]
        yield minhash.prune_candidate_pairs(signatures, left, right, similarity)


def _filter_candidate_rows(
    rows: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    is_candidate = np.zeros(len(rows), bool)
    for left, right in _iter_candidate_pairs(rows, similarity):
        is_candidate[left] = is_candidate[right] = True
    return rows.drop_columns("signature").filter(is_candidate)


def _verify(rows: pa.RecordBatch, similarity: SimilarityConfig) -> pa.RecordBatch:
    """Verify candidate pairs by exact Jaccard similarity.

    Return each linked row's node, component root and link count, including links to copies.
    """
    bounds = group_boundaries(rows, _TILE_KEY)
    hashes, offsets = minhash.hash_shingles(rows["text"], similarity.shingle_words)
    all_left, all_right = map(
        np.concatenate, zip(*_iter_candidate_pairs(rows, similarity))
    )
    pair_offsets = np.searchsorted(all_left, bounds)
    is_match = np.zeros(len(all_left), bool)
    for tile, (start, stop) in enumerate(zip(bounds, bounds[1:])):
        tile_hashes = hashes[offsets[start] : offsets[stop]]
        shared = minhash.count_shared_shingles(
            tile_hashes, np.diff(offsets[start : stop + 1])
        )
        pairs = slice(pair_offsets[tile], pair_offsets[tile + 1])
        left = all_left[pairs] - start
        right = all_right[pairs] - start
        union = shared[left, left] + shared[right, right] - shared[left, right]
        is_match[pairs] = shared[left, right] / union >= similarity.threshold

    left = all_left[is_match]
    right = all_right[is_match]
    copies = to_numpy(rows["copies"])
    links = np.zeros(len(rows), np.int64)
    np.add.at(links, left, copies[right])
    np.add.at(links, right, copies[left])
    roots = rows["node"].take(_find_component_roots(left, right, len(rows)))
    return pa.record_batch({"src": rows["node"], "dst": roots, "links": links}).filter(
        links > 0
    )


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, count: int
) -> np.ndarray:
    """Return the smallest row index in the connected component of each of `count` rows."""
    roots = np.arange(count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _build_clusters(nodes: DataFrame, star_edges: DataFrame) -> DataFrame:
    link_counts = star_edges.groupBy(col("src").alias("node")).agg(
        F.sum("links").alias("links")
    )
    n_links = "coalesce(links, 0) + copies - 1 AS n_links"
    node_stats = nodes.join(link_counts, "node", "left").selectExpr(
        "node", "digest", "doc", "is_repeated", n_links
    )
    linked = checkpoint_step(node_stats.filter("n_links > 0")).rows
    edges = star_edges.select("src", "dst").distinct()
    components = connected_components(linked.select("node"), edges, steps_by_id=2)
    members = linked.join(components.select("node", "component"), "node")
    leaders = members.groupBy("component").agg(F.min("doc").alias("leader"))
    return members.join(prepare_for_skew_join(leaders), "component").selectExpr(
        "digest", "n_links", "leader", "is_repeated AND doc = leader AS is_repeated"
    )
