"""Hash-based deduplication of lines, paragraphs and passages across a corpus.

Line matching misses passages pasted into the middle of a line, so sliding windows of words are
compared as well. Segments of consecutive windows are hashed first, which covers the interior of a
copied passage. Distinct segments can only have windows in common if they share an anchor, so only
those are then compared window by window.

The corpus is split and hashed once, and the result is materialized per document. Each unit's hashes
and position are shuffled once: after range partitioning and sorting, nearly all duplicates can be
identified from adjacent rows. To avoid skew, a very frequent line is spread over many partitions,
and only its first occurrence in each is compared across partitions.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from wikiops.llm.arrays import parent_indices, run_boundaries, to_numpy
from wikiops.llm.passages import units_and_stretches, windows
from wikiops.llm.spans import merge_spans, text_without_spans
from wikiops.llm.tables import (
    document_key,
    checkpoint_step,
    text_bytes,
    join_annotations,
)
from wikiops.llm.workers import apply_to_column, prepare_workers
from wikiops.scratch import MaterializedTable

MIN_PASSAGE_BYTES = 150

# Number of consecutive line feeds that terminate each unit type. They are removed with the unit.
UNIT_LINE_FEEDS = {"line": 1, "paragraph": 2}

_CONTENT_KEY = ("anchor", "digest")
_HASHED_UNIT_SCHEMA = "anchor bigint, digest bigint, start bigint, end bigint"

# Verdicts from comparing adjacent rows: a duplicate of an earlier unit, the first occurrence of a
# segment that shares its anchor with a different segment, or not yet resolved.
_REPEAT, _RIVAL, _OPEN = 1, 2, 3


def deduplicate_units(
    docs: DataFrame,
    unit: str = "line",
    rank: Column | None = None,
    min_bytes: int = 0,
    passage_bytes: int | None = MIN_PASSAGE_BYTES,
) -> DataFrame:
    """Add the deduplicated ``clean_text`` and ``removed_spans`` (byte offsets in the original).

    Only the first occurrence of each ``"line"`` or ``"paragraph"`` is kept, ordered by `rank`
    (nulls last), then ``doc_id``, then offset. To keep short units that repeat by chance, set
    `min_bytes` to the minimum length of consecutive duplicates to remove. Unless `passage_bytes` is
    None, any word sequence that occurs earlier is also removed, regardless of unit boundaries, if
    it has at least 50 words or `passage_bytes` bytes after normalization.

    Units are compared in NFKC, ignoring case, whitespace differences, and quotes or sentence
    punctuation around words. A unit without a letter or digit is never a duplicate. Blank lines
    belong to the preceding unit.

    Null or empty text yields no spans and an empty ``clean_text``. Rows with the same id and text
    count as one document and get the same result. Existing output columns are overwritten.
    """
    if unit not in UNIT_LINE_FEEDS:
        raise ValueError(f"A unit is one of {', '.join(UNIT_LINE_FEEDS)}, not {unit}")
    ranked = docs.select(
        "doc_id", "text", (lit(0) if rank is None else rank).alias("rank")
    )
    units = _UnitComparison(
        _save_hashed_units(ranked, UNIT_LINE_FEEDS[unit], passage_bytes)
    )
    duplicates, comparisons = units.repeats(), [units]
    if passage_bytes is not None:
        passages = _UnitComparison(
            _save_hashed_windows(ranked, units.rivals(), passage_bytes)
        )
        duplicates = duplicates.union(passages.repeats().withColumn("level", lit(1)))
        comparisons.append(passages)

    if min_bytes:
        min_length = when(col("level") == 0, min_bytes).otherwise(0)
        long_spans = F.filter(
            "removed_spans", lambda span: span.end - span.start >= min_length
        )
        duplicates = merge_spans(duplicates, "doc", "level").select(
            "doc", inline(long_spans)
        )
    annotated = join_annotations(
        docs, checkpoint_step(merge_spans(duplicates, "doc")).rows
    )
    for comparison in comparisons:
        comparison.discard()
    removed_spans = coalesce("removed_spans", array())
    clean_text = text_without_spans(docs.sparkSession, removed_spans)
    return annotated.withColumns(
        {"removed_spans": removed_spans, "clean_text": clean_text}
    )


def _save_hashed_units(
    docs: DataFrame, line_feeds: int, passage_bytes: int | None
) -> MaterializedTable:
    """Checkpoint each document's ``units``: lines or paragraphs (level 0), segments (level 1)."""
    hashed_units = apply_to_column(
        docs.sparkSession,
        partial(units_and_stretches, line_feeds=line_feeds, size=passage_bytes),
        text_bytes(),
        f"array<struct<{_HASHED_UNIT_SCHEMA}, level tinyint>>",
    )
    return checkpoint_step(
        docs.select(document_key(), "rank", hashed_units.alias("units"))
    )


def _save_hashed_windows(
    docs: DataFrame, segments: DataFrame, passage_bytes: int
) -> MaterializedTable:
    """Checkpoint the windows in each document's `segments` as ``units`` for exact matching only."""
    doc_segments = collect_list(struct("start", "end")).alias("stretches")
    annotations = checkpoint_step(segments.groupBy("doc").agg(doc_segments))
    units = apply_to_column(
        docs.sparkSession,
        partial(windows, size=passage_bytes),
        struct(text_bytes().alias("text"), "stretches"),
        f"array<struct<{_HASHED_UNIT_SCHEMA}>>",
    )
    annotated = join_annotations(docs, annotations.rows).filter(isnotnull("stretches"))
    level = lit(0).cast("tinyint").alias("level")
    hashed = checkpoint_step(
        annotated.select(document_key(), "rank", level, units.alias("units"))
    )
    annotations.discard()
    return hashed


class _UnitComparison:
    """Checkpointed duplicate detection results for the units in `hashed`, which is discarded."""

    def __init__(self, hashed: MaterializedTable):
        units = hashed.rows.select("*", inline("units")).drop("units")
        self._judged = checkpoint_step(_flag_duplicate_units(units))
        hashed.discard()
        window = Window.partitionBy(*_CONTENT_KEY).orderBy(*_occurrence_order())
        self._open = self._with(_OPEN).withColumn(
            "is_later", row_number().over(window) > 1
        )

    def repeats(self) -> DataFrame:
        """Return the position and ``level`` of each unit that duplicates an earlier one."""
        columns = "doc", "start", "end", "level"
        boundary_duplicates = self._open.filter("is_later")
        return (
            self._with(_REPEAT)
            .select(*columns)
            .union(boundary_duplicates.select(*columns))
        )

    def rivals(self) -> DataFrame:
        """Return the first position of each segment that may share windows with a different one."""
        columns = "doc", "start", "end"
        unresolved = self._open.filter("NOT is_later AND level = 1")
        return self._with(_RIVAL).select(*columns).union(unresolved.select(*columns))

    def discard(self) -> None:
        self._judged.discard()

    def _with(self, verdict: int) -> DataFrame:
        return self._judged.rows.filter(col("verdict") == verdict)


def _occurrence_order() -> list[Column]:
    return [asc_nulls_last("rank"), asc("doc"), asc("start")]


def _flag_duplicate_units(units: DataFrame) -> DataFrame:
    """Sort `units` by content key and position, and return those assigned a ``verdict``.

    Range partitioning splits hot keys by document, and each partition leaves at most one occurrence
    per key unresolved. Only unresolved units keep their hashes.
    """
    prepare_workers(units.sparkSession)
    partitioned = units.repartitionByRange(*_CONTENT_KEY, "doc")
    sorted_units = partitioned.sortWithinPartitions(*_CONTENT_KEY, *_occurrence_order())
    output_schema = units.withColumn("verdict", lit(None).cast("tinyint")).schema
    flagged = sorted_units.mapInArrow(_flag_partition_duplicates, output_schema)
    return flagged.withColumns(
        {c: when(col("verdict") == _OPEN, col(c)) for c in _CONTENT_KEY}
    )


def _flag_partition_duplicates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Flag each batch, carrying over the first occurrence of the previous batch's last key."""
    carryover = []
    for input_batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, input_batch])
        verdicts = _verdicts(batch)
        last_unresolved = np.flatnonzero(verdicts == _OPEN)[-1:]
        verdicts[: len(carryover)] = 0
        yield batch.append_column("verdict", pa.array(verdicts)).filter(verdicts > 0)
        carryover = [batch.take(last_unresolved)]


def _verdicts(batch: pa.RecordBatch) -> np.ndarray:
    """Classify a sorted `batch`, whose first and last keys and anchors may span other batches."""
    anchor, digest, level = (to_numpy(batch[name]) for name in (*_CONTENT_KEY, "level"))
    key_runs = run_boundaries(anchor, digest)
    anchor_runs = run_boundaries(anchor)
    first_rows = key_runs[parent_indices(np.diff(key_runs))]
    is_first = first_rows == np.arange(len(batch))
    position_columns = map(to_numpy, [*batch["doc"].flatten(), batch["start"]])
    is_later = np.any(
        [column != column[first_rows] for column in position_columns], axis=0
    )
    is_unresolved = is_first & np.isin(first_rows, first_rows[[0, -1]])
    shares_anchor = np.repeat(
        digest[anchor_runs[:-1]] != digest[anchor_runs[1:] - 1], np.diff(anchor_runs)
    )
    may_overlap = (
        is_first & (level == 1) & (shares_anchor | np.isin(anchor, anchor[[0, -1]]))
    )
    return np.select(
        [is_later, is_unresolved, may_overlap], [_REPEAT, _OPEN, _RIVAL]
    ).astype(np.int8)
