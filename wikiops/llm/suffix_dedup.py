"""Exact substring deduplication: remove every long byte string that is repeated in a corpus.

A *window* is a substring of the configured length. A suffix array over the whole corpus would put
identical windows next to each other, but would not fit on one machine. Instead, the corpus is
partitioned into bounded blocks that co-locate identical windows, each with its own suffix array:

1. Select about half of each window as its *anchor*, based only on content. Adjacent windows
   usually share an anchor. Windows whose anchor is unique in the corpus are not shuffled.
2. Assign every other anchor a *home* partition, keyed by one of the text sections it occurs in.
   The anchors of a passage tend to share a home, so the passage is shuffled as one segment.
3. Split oversized home partitions into several blocks.
4. Find the duplicate windows within each block using its suffix array.
5. To find duplicates across the blocks of a home partition, each block emits a 128-bit digest per
   distinct window, in one *window batch* (the ``parcel`` column) per digest bucket. Merge the
   batches with bounded fan-in until one remains per bucket.

No pairs are generated, so even a passage shared by a third of all documents has a cost proportional
to its total size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    first,
    greatest,
    inline,
    isnotnull,
    isnull,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from wikiops.llm.arrays import (
    HASH_MULTIPLIER,
    eight_byte_grams,
    to_byte_buffer,
    hash_byte_ranges,
    to_list_array,
    parent_indices,
    concat_ranges,
    to_struct_array,
    run_boundaries,
    segment_sums,
    to_numpy,
)
from wikiops.llm.hot_keys import HotKeys
from wikiops.llm.spans import bytes_without_spans, merge_spans, text_without_spans
from wikiops.llm.suffix_array import shares_prefix_with_previous, suffix_array
from wikiops.llm.tables import (
    KEY_TYPE,
    document_key,
    checkpoint_step,
    temp_column_name,
    text_bytes,
    replace_text,
    join_annotations,
)
from wikiops.llm.workers import (
    PORTION_BYTES,
    apply_to_column,
    apply_to_groups,
    group_boundaries,
)
from wikiops.operators.pruning import bloom_filter
from wikiops.operators.tuning import with_column_computed_once
from wikiops.scratch import MaterializedTable, read_materialized_tables

WINDOW_BYTES = 200
MIN_WINDOW_BYTES = 12

# Approximate per-block limits on text size and on the occurrences of any single anchor.
BLOCK_BYTES = 2**20
BLOCK_OCCURRENCES = 128

# Size of the text sections that home keys are derived from, and the maximum windows per segment.
SECTION_BYTES = 8192
PIECE_WINDOWS = 2048

# Maximum number of window batches that a task merges for one bucket.
FAN_IN = 4096

_BLOCK_KEY = ("home", "part")
_WINDOW_BATCH_KEY = ("home", "bucket", "part")
_SEARCH_RESULT_SCHEMA = (
    f"span struct<doc {KEY_TYPE}, start bigint, end bigint>, "
    "parcel struct<home bigint, part bigint, parts int, bucket bigint, "
    f"windows array<struct<digest binary, doc {KEY_TYPE}, start bigint>>>"
)
_GRAM_BYTES = 8
_CHUNK_WINDOWS = 2**15


def find_repeats(
    docs: DataFrame, width: int = WINDOW_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, the UTF-8 text with those spans removed.

    Spans are the maximal byte ranges covered by `width`-byte windows that also occur elsewhere, in
    the same text or another. All occurrences are removed, including overlapping ones.
    `block_bytes` limits the input size of each suffix array and does not affect the result.

    Texts that are null, empty or shorter than `width` have no spans. A duplicate row counts as
    another occurrence of its text, regardless of its id. Existing output columns are overwritten.
    """
    annotated = join_annotations(docs, _find_repeated_spans(docs, width, block_bytes))
    spans = coalesce("removed_spans", array())
    kept_bytes = bytes_without_spans(docs.sparkSession, spans)
    return annotated.withColumns({"removed_spans": spans, "kept_bytes": kept_bytes})


def remove_repeats(
    docs: DataFrame, width: int = WINDOW_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove the spans found by `find_repeats` and drop documents that become empty.

    A character is removed if any of its bytes is in a span, so texts remain valid UTF-8. Documents
    without spans are returned unchanged.
    """
    spans_col = temp_column_name()
    deduped_col = temp_column_name()
    annotated = join_annotations(
        docs, _find_repeated_spans(docs, width, block_bytes).toDF("doc", spans_col)
    )
    deduped = with_column_computed_once(
        annotated, deduped_col, text_without_spans(docs.sparkSession, col(spans_col))
    )
    is_unchanged = isnull(spans_col)
    remaining = deduped.filter(is_unchanged | (col(deduped_col) != ""))
    text = when(is_unchanged, col("text")).otherwise(col(deduped_col))
    return replace_text(remaining, text).drop(spans_col, deduped_col)


def _find_repeated_spans(docs: DataFrame, width: int, block_bytes: int) -> DataFrame:
    if width < MIN_WINDOW_BYTES:
        raise ValueError(f"Repeats must have at least {MIN_WINDOW_BYTES} bytes")
    texts = docs.select(document_key(), text_bytes().alias("text"))
    routes = _route_windows(texts, width, block_bytes)
    segments = _pieces(texts, routes.rows, width)
    search = partial(_search_blocks, width=width)
    block_results = apply_to_groups(
        segments,
        _BLOCK_KEY,
        search,
        _SEARCH_RESULT_SCHEMA,
        "piece",
        (),
        PORTION_BYTES // 2,
    )
    checkpoints = [checkpoint_step(block_results, parcels=count("parcel"))]
    while checkpoints[-1].measures["parcels"]:
        window_batches = (
            checkpoints[-1].rows.filter(isnotnull("parcel")).select("parcel.*")
        )
        fan_in_exprs = {
            "part": f"part DIV {FAN_IN}",
            "parts": f"int(ceil(parts / {FAN_IN}))",
        }
        grouped = window_batches.withColumns(
            {name: expr(sql) for name, sql in fan_in_exprs.items()}
        )
        merge = partial(_merge_window_batches, width=width)
        merged = apply_to_groups(
            grouped, _WINDOW_BATCH_KEY, merge, _SEARCH_RESULT_SCHEMA, "windows"
        )
        checkpoints.append(checkpoint_step(merged, parcels=count("parcel")))
    raw_spans = (
        read_materialized_tables(checkpoints).filter(isnotnull("span")).select("span.*")
    )
    spans = checkpoint_step(merge_spans(raw_spans, "doc"))
    for checkpoint in (routes, *checkpoints):
        checkpoint.discard()
    return spans.rows


def _route_windows(texts: DataFrame, width: int, block_bytes: int) -> MaterializedTable:
    """Compute ``routes`` per ``doc``: window runs with their home partition and its block count."""
    runs = apply_to_column(
        texts.sparkSession,
        partial(_anchored_runs, width=width),
        col("text"),
        "array<struct<anchor bigint, first int, windows int, occurrences int>>",
    )
    anchor_runs = texts.select("doc", inline(runs))
    repeated_anchors = checkpoint_step(
        anchor_runs.groupBy("anchor")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            expr(f"min(xxhash64(doc, first DIV {SECTION_BYTES})) AS home"),
            expr(f"sum(windows + {width - 1}) AS bytes"),
            count("*").alias("runs"),
        )
        .filter("occurrences > 1"),
        total=F.sum("runs"),
    )
    hot_keys = HotKeys(
        repeated_anchors.rows.select("anchor", "runs"),
        repeated_anchors.measures["total"],
    )
    load_factor = greatest(
        F.sum("bytes") / block_bytes, F.max("runs") / BLOCK_OCCURRENCES
    )
    num_blocks = ceil(load_factor).cast("int").alias("parts")
    homes = repeated_anchors.rows.join(
        repeated_anchors.rows.groupBy("home").agg(num_blocks), "home"
    )
    route = struct("first", "windows", "home", "parts")
    salt_key = struct("doc", "first")
    routed = hot_keys.join(
        anchor_runs, homes.select("anchor", "home", "parts"), salt_key, "inner"
    )
    routes = checkpoint_step(
        routed.groupBy("doc").agg(collect_set(route).alias("routes"))
    )
    repeated_anchors.discard()
    return routes


def _anchored_runs(texts: pa.Array, width: int) -> pa.Array:
    """Return the runs of consecutive windows that share an anchor in each text.

    A window's anchor starts or ends with its lowest-hashing 8-byte gram, whichever fits in the
    window (the mod-minimizer of Groot Koerkamp and Pibiri, 2024).
    """
    data, offsets = to_byte_buffer(texts)
    modulus = (width - _GRAM_BYTES + 1) // 2
    change_points, anchor_starts = _anchor_changes(data, modulus)

    window_limits = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([change_points, offsets, window_limits]))
    nonempty = np.flatnonzero(np.diff(boundaries))
    run_starts = boundaries[nonempty]
    run_ends = boundaries[nonempty + 1]
    text_indices = np.searchsorted(offsets, run_starts, side="right") - 1
    in_bounds = run_starts < window_limits[text_indices]
    run_starts = run_starts[in_bounds]
    run_ends = run_ends[in_bounds]
    text_indices = text_indices[in_bounds]
    starts = anchor_starts[np.searchsorted(change_points, run_starts, side="right") - 1]
    anchors = hash_byte_ranges(data, starts, starts + width - modulus + 1).view(
        np.int64
    )

    # Periodic text selects the same anchor repeatedly; collapse those occurrences into one run.
    merged_boundaries = run_boundaries(text_indices, anchors)
    first_indices = merged_boundaries[:-1]
    last_indices = merged_boundaries[1:] - 1
    runs = to_struct_array(
        anchor=anchors[first_indices],
        first=(run_starts[first_indices] - offsets[text_indices[first_indices]]).astype(
            np.int32
        ),
        windows=(run_ends[last_indices] - run_starts[first_indices]).astype(np.int32),
        occurrences=np.diff(merged_boundaries).astype(np.int32),
    )
    return to_list_array(
        runs, np.searchsorted(text_indices[first_indices], np.arange(len(offsets)))
    )


def _anchor_changes(data: np.ndarray, modulus: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, and each new anchor's start offset."""
    num_candidates = 2 * modulus
    grams = eight_byte_grams(np.concatenate([data, np.zeros(num_candidates, np.uint8)]))
    change_points = [np.zeros(0, np.int64)]
    starts = [np.zeros(0, np.int64)]
    prev_anchor = -1
    for base in range(0, len(data), _CHUNK_WINDOWS):
        windows = np.arange(min(_CHUNK_WINDOWS, len(data) - base))
        hashes = (
            grams[base : base + len(windows) + num_candidates - 1] * HASH_MULTIPLIER
        ).view(np.int64)
        # Pack the position into the low bits so the sliding minimum also gives the first argmin.
        min_hashes = hashes >> 32 << 32 | np.arange(len(hashes))
        covered = 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        min_positions = min_hashes & 0xFFFFFFFF
        anchors = base + min_positions - modulus * (min_positions - windows >= modulus)
        changed = np.flatnonzero(np.diff(anchors, prepend=prev_anchor) != 0)
        change_points.append(base + changed)
        starts.append(anchors[changed])
        prev_anchor = anchors[-1]
    return np.concatenate(change_points), np.concatenate(starts)


def _pieces(texts: DataFrame, routes: DataFrame, width: int) -> DataFrame:
    """Extract the routed text segments and assign each to a block."""
    segments = apply_to_column(
        texts.sparkSession,
        partial(_split_routed_texts, width=width),
        struct("text", "routes"),
        "array<struct<first bigint, home bigint, parts int, piece binary>>",
    )
    candidates = bloom_filter(texts, "doc", routes.select("doc"))
    # Duplicate rows would all land in the same block, so deduplicate them and keep a count.
    deduped = candidates.groupBy("doc").agg(
        first("text").alias("text"), count("*").alias("copies")
    )
    exploded = deduped.join(routes, "doc").select("doc", "copies", inline(segments))
    return exploded.withColumn("part", pmod(xxhash64("doc", "first"), "parts"))


def _split_routed_texts(routed: pa.StructArray, width: int) -> pa.Array:
    data, offsets = to_byte_buffer(routed.field("text"))
    routes = routed.field("routes")
    text_indices = parent_indices(to_numpy(pc.list_value_length(routes)))
    order = np.lexsort([to_numpy(routes.flatten().field("first")), text_indices])
    route_starts, window_counts, homes, block_counts = map(
        to_numpy, routes.flatten().take(order).flatten()
    )

    # Contiguous routes have the same cumulative count of skipped windows.
    skipped = route_starts - (np.cumsum(window_counts) - window_counts)
    boundaries = run_boundaries(text_indices, homes, skipped)
    first_indices = boundaries[:-1]
    ends = (route_starts + window_counts)[boundaries[1:] - 1]
    counts = -((route_starts[first_indices] - ends) // PIECE_WINDOWS)
    route_indices = np.repeat(first_indices, counts)
    starts = route_starts[route_indices] + PIECE_WINDOWS * concat_ranges(
        np.zeros_like(counts), counts
    )
    stops = np.minimum(starts + PIECE_WINDOWS, np.repeat(ends, counts)) + width - 1

    raw = data.tobytes()
    base = offsets[text_indices[route_indices]]
    byte_ranges = zip((base + starts).tolist(), (base + stops).tolist())
    content = pa.array([raw[start:stop] for start, stop in byte_ranges], pa.binary())
    segments = to_struct_array(
        first=starts,
        home=homes[route_indices],
        parts=block_counts[route_indices],
        piece=content,
    )
    return to_list_array(
        segments, np.searchsorted(text_indices[route_indices], np.arange(len(offsets)))
    )


def _search_blocks(rows: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the duplicate spans within each block, and window batches for cross-block matching."""
    boundaries = group_boundaries(rows, ["home"])
    block_ids = parent_indices(np.diff(boundaries))
    segment_keys = block_ids * len(rows) + to_numpy(
        rows["piece"].dictionary_encode().indices
    )
    _, unique_rows, inverse = np.unique(
        segment_keys, return_index=True, return_inverse=True
    )
    has_copies = np.bincount(inverse, to_numpy(rows["copies"])) > 1

    # Append a separator to each distinct segment, and give each block a disjoint alphabet.
    data, offsets = to_byte_buffer(rows["piece"].take(unique_rows))
    lengths = np.diff(offsets)
    buffer_starts = offsets[:-1] + np.arange(len(unique_rows))
    segment_ids = parent_indices(lengths + 1)
    separated = np.insert(data.astype(np.int32), offsets[1:], -1)
    symbols = (257 * block_ids[unique_rows]).astype(np.int32)[segment_ids] + separated
    is_window = np.zeros(len(symbols), bool)
    is_window[concat_ranges(buffer_starts, lengths - width + 1)] = True

    suffixes = suffix_array(symbols)
    windows = suffixes[is_window[suffixes]]
    matches_previous = shares_prefix_with_previous(symbols, windows, width)
    is_duplicate = np.zeros(len(symbols), bool)
    is_duplicate[windows] = (
        matches_previous | np.roll(matches_previous, -1)
    ) & ~has_copies[segment_ids[windows]]

    segment_starts = to_numpy(rows["first"])
    to_text_offset = segment_starts[unique_rows] - buffer_starts
    duplicate_rows = np.flatnonzero(has_copies[inverse])
    segment_spans = _build_spans(
        rows["doc"].take(duplicate_rows),
        segment_starts[duplicate_rows],
        lengths[inverse[duplicate_rows]],
    )
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    docs = rows["doc"].take(unique_rows[segment_ids[run_starts]])
    starts = run_starts + to_text_offset[segment_ids[run_starts]]
    spans = pa.concat_arrays(
        [segment_spans, _build_spans(docs, starts, run_ends - run_starts + width - 1)]
    )

    block_counts = to_numpy(rows["parts"])[unique_rows]
    pending = windows[~matches_previous & (block_counts > 1)[segment_ids[windows]]]
    raw = separated.astype(np.uint8).tobytes()
    pending_segments = segment_ids[pending]
    digests = [
        xxh3_128_digest(raw[start : start + width]) for start in pending.tolist()
    ]
    window_records = to_struct_array(
        digest=pa.array(digests, pa.binary()),
        doc=rows["doc"].take(
            pa.array(
                unique_rows[pending_segments],
                mask=is_duplicate[pending] | has_copies[pending_segments],
            )
        ),
        start=pending + to_text_offset[pending_segments],
    )
    buckets = (
        np.frombuffer(b"".join(digests), np.int64)[::2] % block_counts[pending_segments]
    )
    return _build_search_results(
        spans,
        _pack_window_batches(
            rows,
            boundaries[block_ids[unique_rows[pending_segments]]],
            buckets,
            window_records,
        ),
    )


def _merge_window_batches(rows: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return spans duplicated across window batches, and merged batches if more rounds remain."""
    boundaries = group_boundaries(rows, _WINDOW_BATCH_KEY)
    windows = rows["windows"]
    source_rows = np.repeat(
        boundaries[:-1],
        segment_sums(to_numpy(pc.list_value_length(windows)), boundaries),
    )
    digests, docs, starts = windows.flatten().flatten()
    window_keys = source_rows * len(digests) + to_numpy(
        digests.dictionary_encode().indices
    )
    _, first_indices, inverse = np.unique(
        window_keys, return_index=True, return_inverse=True
    )
    is_duplicate = (np.bincount(inverse) > 1)[inverse]

    is_new_duplicate = is_duplicate & to_numpy(docs.is_valid())
    spans = _build_spans(
        docs.filter(is_new_duplicate), to_numpy(starts)[is_new_duplicate], width
    )
    pending = first_indices[to_numpy(rows["parts"])[source_rows[first_indices]] > 1]
    pending_docs = docs.take(pa.array(pending, mask=is_duplicate[pending]))
    window_records = to_struct_array(
        digest=digests.take(pending), doc=pending_docs, start=starts.take(pending)
    )
    buckets = to_numpy(rows["bucket"])[source_rows[pending]]
    return _build_search_results(
        spans, _pack_window_batches(rows, source_rows[pending], buckets, window_records)
    )


def _build_spans(
    docs: pa.Array, starts: np.ndarray, lengths: np.ndarray | int
) -> pa.Array:
    return to_struct_array(doc=docs, start=starts, end=starts + lengths)


def _pack_window_batches(
    rows: pa.RecordBatch,
    source_rows: np.ndarray,
    buckets: np.ndarray,
    windows: pa.Array,
) -> pa.Array:
    """Group `windows` into batches by bucket and by the source row that identifies their block.

    A window's ``doc`` is null once it is known to be a duplicate.
    """
    order = np.lexsort([buckets, source_rows])
    boundaries = run_boundaries(source_rows[order], buckets[order])
    first_indices = order[boundaries[:-1]]
    block_fields = {
        name: rows[name].take(source_rows[first_indices])
        for name in ("home", "part", "parts")
    }
    return to_struct_array(
        **block_fields,
        bucket=buckets[first_indices],
        windows=to_list_array(windows.take(order), boundaries),
    )


def _build_search_results(spans: pa.Array, parcels: pa.Array) -> pa.RecordBatch:
    """Build result rows that each hold either a ``span`` or a window batch (``parcel``)."""
    span_col = pa.concat_arrays([spans, pa.nulls(len(parcels), spans.type)])
    batch_col = pa.concat_arrays([pa.nulls(len(spans), parcels.type), parcels])
    return pa.record_batch({"span": span_col, "parcel": batch_col})
