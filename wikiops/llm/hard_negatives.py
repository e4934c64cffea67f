"""Mine hard negatives: rows with another label that score just below one of an anchor's positives.

Every anchor is scored exactly against every row, in tiles of one anchor block by one row block.
Scores are packed into sort keys (anchor, descending score, id), which are partitioned by anchor and
sorted in the shuffle. An iterator then streams through them: each positive opens a window that the
following negatives fill. Only the open windows are held in memory, never all of an anchor's rows.

Very few pairs can appear in the result, so a first pass finds the positives. Each tile then emits
only its top few keys per window, which prunes candidates without changing the result.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from wikiops.llm.arrays import concat_ranges, run_boundaries, to_numpy
from wikiops.llm.tables import checkpoint_step
from wikiops.llm.workers import prepare_workers
from wikiops.scratch import read_materialized_tables

# Approximate number of vector components per block of anchors or rows.
BLOCK_VALUES = 2**22

RESULT_SCHEMA = (
    "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
    "positive_score bigint, negative_score bigint"
)

_SCORES_PER_BATCH = 2**22
_INT64_MAX = 2**63 - 1

# Key layout: anchor, score, is_negative, row id. Positives sort first among equal scores, so their
# windows are already open for any negatives that tie with them.
_SORT_KEY = struct.Struct(">qQ?Q")


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: the number of `positives` per anchor and `negatives` per positive.

    A negative must score no higher than its positive, and at least `min_percent` of that score.
    Components are multiplied by `scale` and floored so that scores are exact integers.
    """

    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    scale: float = 256

    def lowest(self, positive_score: int) -> int:
        """Return the minimum score a negative needs to be paired with this positive."""
        return -(-self.min_percent * positive_score // 100)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Mine triplets for the anchors in `vectors` (``vec_id``, ``embedding``, ``label``).

    The output follows `RESULT_SCHEMA`. Rows are ranked by descending inner product with the anchor,
    with ties broken by ascending id. Positives are the top rows with the anchor's label, excluding
    the anchor itself. ``rank`` is 1-based.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows
    are deduplicated by id deterministically. Shorter vectors are zero-padded. Components and scores
    are clamped to the range of a long. A positive that scores below zero gets no negatives. Extra
    columns are ignored, empty input returns no rows, and `block_values` never affects the result.
    """
    spark = vectors.sparkSession
    vector = col("embedding")
    prepare_workers(spark)
    is_finite = forall(vector, lambda value: F.abs(value.cast("double")) < float("inf"))
    valid_df = vectors.filter(
        isnotnull("vec_id") & isnotnull("label") & is_finite
    ).select(
        col("vec_id").cast("bigint").alias("id"),
        xxhash64("label").alias("label"),
        xxhash64("label", vector).alias("content"),
        vector.alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    stats_df = valid_df.selectExpr(
        "count(*)", "count_if(is_anchor)", "max(size(vector))"
    )
    n_rows, n_anchors, width = stats_df.first()
    rows_per_block = max(block_values // max(width or 0, 8), 1)
    n_row_blocks = max(
        ceil(n_rows / rows_per_block), spark.sparkContext.defaultParallelism
    )
    n_anchor_blocks = max(ceil(n_anchors / rows_per_block), 1)

    # Process one anchor block at a time, so only its replicas and one copy of the rows are on disk.
    results = []
    for block_id in range(n_anchor_blocks):
        block_df = valid_df.filter(
            col("is_anchor") & (_block_id(n_anchor_blocks) == block_id)
        )
        distinct_anchors = checkpoint_step(
            block_df.groupBy("id").agg(
                _first_by_content("label"), _first_by_content("vector")
            )
        )
        results.append(
            checkpoint_step(
                _mine_triplets(
                    distinct_anchors.rows,
                    valid_df.drop("is_anchor"),
                    n_row_blocks,
                    mining,
                )
            )
        )
        distinct_anchors.discard()
    return read_materialized_tables(results)


def _block_id(n_blocks: int) -> Column:
    return pmod(xxhash64("id"), n_blocks).cast("int")


def _first_by_content(name: str) -> Column:
    return min_by(name, "content").alias(name)


def _mine_triplets(
    anchors_df: DataFrame, df: DataFrame, n_blocks: int, mining: MiningConfig
) -> DataFrame:
    score_schema = "anchor bigint, score bigint, id bigint"
    rank_window = Window.partitionBy("anchor").orderBy(desc("score"), "id")
    # Spark applies the top-k limit on this window before the shuffle.
    positives_df = (
        _apply_per_block(
            anchors_df,
            df,
            n_blocks,
            partial(_top_positives, mining=mining),
            score_schema,
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= mining.positives)
        .groupBy(col("anchor").alias("id"))
        .agg(collect_list(F.struct("score", "id")).alias("positives"))
    )
    with_positives_df = checkpoint_step(anchors_df.join(positives_df, "id")).rows
    keys = checkpoint_step(
        _apply_per_block(
            with_positives_df,
            df,
            n_blocks,
            partial(_pack_candidate_keys, mining=mining),
            "keys binary",
        )
    )
    return (
        keys.rows.rdd.flatMap(_split_packed_keys)
        .repartitionAndSortWithinPartitions(n_blocks, _anchor_hash)
        .mapPartitions(partial(_fill_windows, mining=mining))
        .toDF(RESULT_SCHEMA)
    )


def _apply_per_block(
    anchors_df: DataFrame, df: DataFrame, n_blocks: int, func: Callable, schema: str
) -> DataFrame:
    """Apply `func` to the anchors and each row block. Blocks hash on id to avoid label skew."""
    replicated_df = anchors_df.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    sides = replicated_df, df.withColumn("block", _block_id(n_blocks))
    left, right = (
        side.repartition(n_blocks, "block").groupBy("block") for side in sides
    )
    return left.cogroup(right).applyInArrow(
        lambda anchors, block: func(anchors, block), schema
    )


class _Block(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray


def _quantize(table: pa.Table, scale: float, width: int) -> _Block:
    lengths = to_numpy(pc.list_value_length(table["vector"]))
    matrix = np.zeros((len(table), width))
    with np.errstate(over="ignore"):
        values = np.floor(
            to_numpy(pc.list_flatten(table["vector"])).astype(float) * scale
        )
    flat_indices = concat_ranges(width * np.arange(len(table)), lengths)
    matrix.ravel()[flat_indices] = values.clip(-(2.0**63), 2.0**63)
    return _Block(to_numpy(table["id"]), to_numpy(table["label"]), matrix)


def _build_blocks(
    anchors: pa.Table, rows: pa.Table, scale: float
) -> tuple[_Block, _Block]:
    """Convert both tables to matrices of the cheapest exact dtype, deduplicating `rows` by id."""
    rows = rows.sort_by([("id", "ascending"), ("content", "ascending")])
    tables = anchors, rows.take(run_boundaries(to_numpy(rows["id"]))[:-1])
    width = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 0 for table in tables
    )
    blocks = [_quantize(table, scale, width) for table in tables]
    bound = np.prod(
        [np.linalg.norm(block.matrix, axis=1).max(initial=1) for block in blocks]
    )

    def to_exact_dtype(matrix: np.ndarray) -> np.ndarray:
        if bound < 2**62:
            return matrix.astype(
                "f4" if bound < 2**23 else "f8" if bound < 2**52 else "i8"
            )
        return np.minimum(np.frompyfunc(int, 1, 1)(matrix), _INT64_MAX)

    return tuple(
        block._replace(matrix=to_exact_dtype(block.matrix)) for block in blocks
    )


def _iter_scores(anchors: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each anchor's scores against all `rows`."""
    batch_size = max(_SCORES_PER_BATCH // max(len(rows), 1), 1)
    for start in range(0, len(anchors), batch_size):
        scores = anchors[start : start + batch_size] @ rows.T
        if scores.dtype == object:
            scores = scores.clip(-_INT64_MAX, _INT64_MAX)
        yield from scores.astype(np.int64)


def _top_positives(
    anchor_rows: pa.Table, block: pa.Table, mining: MiningConfig
) -> pa.Table:
    anchors, rows = _build_blocks(anchor_rows, block, mining.scale)
    results = [np.zeros((3, 0), np.int64)]
    for label in np.intersect1d(anchors.labels, rows.labels):
        anchor_mask = anchors.labels == label
        row_mask = rows.labels == label
        ids = rows.ids[row_mask]
        k = min(mining.positives + 1, np.count_nonzero(row_mask))
        all_scores = _iter_scores(anchors.matrix[anchor_mask], rows.matrix[row_mask])
        for anchor, scores in zip(anchors.ids[anchor_mask], all_scores):
            candidates = np.flatnonzero(
                (scores >= np.partition(scores, -k)[-k]) & (ids != anchor)
            )
            best = candidates[
                np.argsort(-scores[candidates], kind="stable")[: mining.positives]
            ]
            results.append(
                np.array([np.full(len(best), anchor), scores[best], ids[best]])
            )
    return pa.table(list(np.hstack(results)), ["anchor", "score", "id"])


def _pack_candidate_keys(
    anchor_rows: pa.Table, block: pa.Table, mining: MiningConfig
) -> pa.Table:
    """Pack each anchor's sort keys for this block's positives and top negatives per window."""
    anchors, rows = _build_blocks(anchor_rows, block, mining.scale)
    packed, row_ids = [], set(rows.ids.tolist())
    anchor_columns = anchors.ids, anchors.labels, anchor_rows["positives"].to_pylist()
    for anchor, label, positives, scores in zip(
        *anchor_columns, _iter_scores(anchors.matrix, rows.matrix)
    ):
        positive_scores = [positive["score"] for positive in positives]
        candidates = np.flatnonzero(scores >= mining.lowest(min(positive_scores)))
        candidates = candidates[
            (rows.labels[candidates] != label)
            & (scores[candidates] <= max(positive_scores))
        ]
        candidates = candidates[np.argsort(-scores[candidates], kind="stable")]
        starts = np.searchsorted(-scores[candidates], np.negative(positive_scores))
        positions = np.unique(starts[:, None] + np.arange(mining.negatives))
        selected = candidates[positions[positions < len(candidates)]]
        entries = [
            (p["score"], False, p["id"]) for p in positives if p["id"] in row_ids
        ]
        entries += zip(
            scores[selected].tolist(),
            [True] * len(selected),
            rows.ids[selected].tolist(),
        )
        packed.append(b"".join(_encode_sort_key(anchor, *entry) for entry in entries))
    return pa.table({"keys": pa.array(filter(None, packed), pa.binary())})


def _encode_sort_key(anchor: int, score: int, is_negative: bool, row: int) -> bytes:
    return _SORT_KEY.pack(anchor, _INT64_MAX - score, is_negative, row + 2**63)


def _split_packed_keys(row: tuple[bytes]) -> Iterator[tuple[bytes, None]]:
    keys = bytes(row[0])
    return (
        (keys[i : i + _SORT_KEY.size], None)
        for i in range(0, len(keys), _SORT_KEY.size)
    )


def _anchor_hash(key: bytes) -> int:
    return crc32(key[:8])


@dataclass
class _NegativeWindow:
    positive: int
    score: int
    lowest: int
    filled: int = 0


def _fill_windows(
    ordered: Iterable[tuple[bytes, None]], mining: MiningConfig
) -> Iterator[tuple]:
    for anchor, keys in groupby(
        (_SORT_KEY.unpack(key) for key, _ in ordered), lambda key: key[0]
    ):
        windows = []
        for _, inverted_score, is_negative, shifted_id in keys:
            score, row_id = _INT64_MAX - inverted_score, shifted_id - 2**63
            if not is_negative:
                windows.append(_NegativeWindow(row_id, score, mining.lowest(score)))
                continue
            windows = [
                w for w in windows if score >= w.lowest and w.filled < mining.negatives
            ]
            for window in windows:
                window.filled += 1
                yield anchor, window.positive, window.filled, row_id, window.score, score
