"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

1. Items and documents are split into n-gram windows, each hashed verbatim and as a template.
2. A bounded-size Bloom filter of the benchmark's windows drops nearly all other windows in the scan.
   A document's remaining windows form its *excerpt*; identical excerpts are evaluated only once.
3. Excerpts are joined on the hash to each item's rarer windows. Its most frequent windows, such as
   a stem shared by many questions, are too few to be a leak alone, so their lookup is deferred.
4. `measure_leak` chains the shared windows of each candidate pair and validates their slots.

None of these steps introduces false negatives, regardless of the benchmark's size.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    to_json,
    unhex,
    when,
)

from wikiops.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
    run_boundaries,
    to_numpy,
    window_hashes,
)
from wikiops.llm.chains import MatchingConfig, measure_leak
from wikiops.llm.hot_keys import look_up
from wikiops.llm.tables import (
    document_key,
    checkpoint_step,
    temp_column_name,
    join_annotations,
    with_computed_columns,
)
from wikiops.llm.templates import TokenizedTexts, tokenize_plain_and_template
from wikiops.scratch import MaterializedTable

# The Bloom filter uses about eight 64-bit words per benchmark window, capped at 2**22 words (32 MB).
MAX_FILTER_ADDRESS_BITS = 22

_FILTER_SHIFTS = (18, 24, 30, 36)
_OCCURRENCE_SCHEMA = "position int, parts string"
_ITEM_WINDOWS_SCHEMA = f"""item_tokens int, windows array<struct<
    hash long, places array<struct<{_OCCURRENCE_SCHEMA}, start int, end int>>,
    is_template boolean, width int, bare boolean>>"""
_EXCERPT_SCHEMA = (
    f"windows array<struct<hash long, found array<struct<{_OCCURRENCE_SCHEMA}>>>>"
)
_METRIC_COLUMNS = ("matched_tokens", "changed_slots", "clashes")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return one row per document and `benchmark` item (``item_id``, ``text``) it contains.

    The columns are ``doc_id``, ``item_id``, ``matched_tokens``, ``item_tokens``, ``changed_slots``
    (0 for a verbatim copy) and ``clashes`` (the number of tolerated slot conflicts). Duplicate rows
    are reported once.
    """
    doc_excerpts_df, leaks = _find_excerpt_leaks(
        docs, document_key(), benchmark, matching
    )
    matches_df = look_up(
        doc_excerpts_df.distinct(), leaks.rows, leaks.count, ["excerpt"], col("doc")
    )
    return matches_df.select(
        "doc_id", "item_id", "matched_tokens", "item_tokens", *_METRIC_COLUMNS[1:]
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag, plus the leak's ``item_id`` and three metrics as in `find_leaks`.

    If a document has several leaks, the longest is reported, with ties broken by fewest changed slots
    and then smallest ``item_id``. Matching ignores punctuation and whitespace, and also case for
    verbatim copies. Null and empty texts are never flagged, and an empty benchmark or an item with
    no tokens matches nothing. Duplicate rows get the same result. Existing columns with these names
    are overwritten.
    """
    doc_excerpts_df, leaks = _find_excerpt_leaks(
        docs, document_key(), benchmark, matching
    )
    sort_key = (
        "-matched_tokens AS lack, changed_slots, item_id, matched_tokens, clashes"
    )
    longest_df = leaks.rows.groupBy("excerpt").agg(expr(f"min(({sort_key})) AS leak"))
    matches_df = look_up(
        doc_excerpts_df, longest_df, leaks.count, ["excerpt"], col("doc")
    )
    leak_cols = (f"leak.{name}" for name in ("item_id", *_METRIC_COLUMNS))
    annotations_df = checkpoint_step(
        matches_df.selectExpr("doc", "true AS contaminated", *leak_cols).distinct()
    ).rows
    return join_annotations(docs, annotations_df).fillna(
        {"contaminated": False, **dict.fromkeys(_METRIC_COLUMNS, 0)}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchingConfig = MatchingConfig(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Return the documents that `flag_contaminated` would not flag, with all their columns.

    Cleaning may have removed a question from a text but left its answer. If `originals` is given, all
    rows of a ``doc_id`` are dropped when any of its original or current texts is contaminated; a row
    with a null id is evaluated on its own text. Null and empty texts are kept, and duplicate rows
    are kept or dropped together.
    """
    texts_df = docs.select("doc_id", "text")
    join_key = document_key()
    flag_col = temp_column_name()
    if originals is not None:
        texts_df = texts_df.union(originals.select("doc_id", "text").dropna())
        join_key = when(isnull("doc_id"), join_key).otherwise(
            join_key.withField("mark", expr("0L"))
        )
    doc_excerpts_df, leaks = _find_excerpt_leaks(
        texts_df, join_key, benchmark, matching
    )
    leaked_excerpts_df = leaks.rows.select("excerpt")
    matches_df = look_up(
        doc_excerpts_df,
        leaked_excerpts_df,
        leaks.count,
        ["excerpt"],
        col("doc"),
        "left_semi",
    )
    contaminated_df = checkpoint_step(
        matches_df.select("doc").distinct()
    ).rows.withColumn(flag_col, lit(True))
    return (
        join_annotations(docs, contaminated_df, join_key)
        .filter(isnull(flag_col))
        .drop(flag_col)
    )


def _find_excerpt_leaks(
    docs: DataFrame, doc_key: Column, benchmark: DataFrame, matching: MatchingConfig
) -> tuple[DataFrame, MaterializedTable]:
    """Return the mapping from ``doc`` and ``doc_id`` to ``excerpt``, and each excerpt's leaks."""
    index = _index_benchmark_windows(benchmark, matching)
    widths = sorted(index.measures["widths"] or ())
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(index.rows, index.count)
    )
    keyed_df = docs.select(doc_key.alias("doc"), "doc_id", "text")
    scanned_df = with_computed_columns(
        keyed_df,
        lambda texts: _extract_excerpts(texts, widths, bloom_filter.value),
        _EXCERPT_SCHEMA,
    )
    digest = unhex(substring(sha2(to_json("windows"), 256), 1, 32))
    candidates_df = scanned_df.drop("text").filter("size(windows) > 0")
    doc_excerpts = checkpoint_step(candidates_df.withColumn("excerpt", digest))
    hits_df = doc_excerpts.rows.dropDuplicates(["excerpt"]).select(
        "excerpt", inline("windows")
    )

    shared_windows = collect_list(struct("is_template", "places", "found")).alias(
        "shared"
    )
    group_keys = "excerpt", "item", "item_id", "item_tokens"
    pairs_df = (
        _join_matching_windows(hits_df, index).groupBy(*group_keys).agg(shared_windows)
    )
    metrics_schema = ", ".join(f"{name} int" for name in _METRIC_COLUMNS)
    metrics_df = with_computed_columns(
        pairs_df,
        partial(_compute_leak_metrics, matching),
        metrics_schema,
        2**15,
        col("shared"),
    )
    leaks_df = metrics_df.filter(
        f"matched_tokens >= least({matching.min_tokens}, item_tokens)"
    )
    return doc_excerpts.rows.drop("windows"), checkpoint_step(leaks_df.drop("shared"))


def _join_matching_windows(hits_df: DataFrame, index: MaterializedTable) -> DataFrame:
    """Join excerpt windows to the matching windows of their candidate benchmark items."""
    index_size = index.measures["entries"] or 0
    salt_col = col("excerpt")
    matches_df = look_up(
        hits_df, index.rows.filter("probes"), index_size, ["hash"], salt_col
    )
    if not index.measures["deferred"]:
        return matches_df
    matches_df = checkpoint_step(matches_df).rows
    candidates_df = matches_df.select("excerpt", "item").distinct()
    deferred_df = look_up(
        candidates_df, index.rows.filter("NOT probes"), index_size, ["item"], salt_col
    )
    return matches_df.unionByName(deferred_df.join(hits_df, ["excerpt", "hash"]))


def _index_benchmark_windows(
    benchmark: DataFrame, matching: MatchingConfig
) -> MaterializedTable:
    """Materialize each item's distinct windows; ``probes`` flags those used to find candidates.

    A token's frequency is the highest item count of any window covering it. Windows more frequent
    than the token at rank `min_tokens` cannot cover that many tokens, so every leak includes a window
    at or below this cutoff. A ``bare`` window contains only slots and is treated as the most
    frequent, since a leak requires other windows anyway.
    """
    items_df = benchmark.select("item_id", "text").distinct()
    windowed_df = with_computed_columns(
        items_df, partial(_extract_item_windows, matching), _ITEM_WINDOWS_SCHEMA
    )
    keyed_df = checkpoint_step(
        windowed_df.withColumn("item", monotonically_increasing_id()).drop("text")
    ).rows
    windows_df = keyed_df.select("item", "item_id", "item_tokens", inline("windows"))
    shared_hashes = checkpoint_step(
        windows_df.groupBy("hash").count().filter("count > 1")
    )
    counts_df = look_up(
        windows_df,
        shared_hashes.rows,
        shared_hashes.count,
        ["hash"],
        col("item"),
        "left",
    )
    counts_df = counts_df.withColumn(
        "count", expr("if(bare, double('inf'), coalesce(count, 1))")
    )
    cutoff_rank = f"least({matching.min_tokens}, item_tokens)"
    cutoffs_df = (
        counts_df.filter("count > 1")
        .select("item", "item_tokens", "count", inline("places"))
        .withColumn("token", expr("explode(sequence(start, end - 1))"))
        .groupBy("item", "item_tokens", "token")
        .agg(F.max("count").alias("count"))
        .groupBy("item", "item_tokens")
        .agg(
            expr(
                f"try_element_at(sort_array(collect_list(count), false), {cutoff_rank}) AS most"
            )
        )
    )
    is_probe = expr("NOT bare AND count <= coalesce(most, 1) AS probes")
    return checkpoint_step(
        counts_df.join(cutoffs_df.drop("item_tokens"), "item", "left").select(
            *windows_df.columns, is_probe
        ),
        widths=collect_set("width"),
        entries=expr(
            "sum(size(places) + octet_length(array_join(places.parts, '')) DIV 100)"
        ),
        deferred=expr("count_if(NOT probes)"),
    )


def _compute_leak_metrics(matching: MatchingConfig, pairs: pa.Array) -> pa.Array:
    metrics = np.array(
        [measure_leak(windows, matching) for windows in pairs.to_pylist()], "i4"
    )
    return to_struct_array(**dict(zip(_METRIC_COLUMNS, metrics.T.copy())))


def _extract_item_windows(matching: MatchingConfig, texts: pa.Array) -> pa.Array:
    def select_starts(form: TokenizedTexts, _: np.ndarray, width: int) -> np.ndarray:
        lengths = np.diff(form.offsets)
        slot_counts = np.diff(lengths_to_offsets(form.is_slot)[form.offsets])
        is_eligible = (np.minimum(lengths, matching.window) == width) & (
            slot_counts >= form.is_template
        )
        return np.flatnonzero(np.repeat(is_eligible, lengths))

    forms = tokenize_plain_and_template(texts)
    windows = _extract_windows(forms, range(1, matching.window + 1), select_starts)
    occurrences = windows.select(
        ["position", "parts", "start", "end"]
    ).to_struct_array()
    grouped = _group_by_hash(
        windows, len(texts), "places", occurrences, "is_template", "width", "bare"
    )
    return to_struct_array(
        item_tokens=np.diff(forms[0].offsets).astype(np.int32), windows=grouped
    )


def _extract_excerpts(
    texts: pa.Array, widths: Sequence[int], bloom_filter: np.ndarray
) -> pa.Array:
    def probe_bloom_filter(
        _: TokenizedTexts, hashes: np.ndarray, __: int
    ) -> np.ndarray:
        words = bloom_filter.take(
            (hashes >> np.uint64(65 - len(bloom_filter).bit_length())).view(np.int64)
        )
        hits = np.flatnonzero(words)
        words, hashes = words[hits], hashes[hits]
        for shift in _FILTER_SHIFTS:
            is_set = (
                words >> (hashes >> np.uint64(shift) & np.uint64(63))
            ) & np.uint64(1) != 0
            hits = hits[is_set]
            words = words[is_set]
            hashes = hashes[is_set]
        return hits

    windows = _extract_windows(
        tokenize_plain_and_template(texts), widths or [1], probe_bloom_filter
    )
    # Make positions relative to a text's first hit, so an excerpt doesn't depend on surrounding text.
    positions = to_numpy(windows["position"])
    group_ids = 2 * to_numpy(windows["owner"]) + to_numpy(windows["is_template"])
    min_positions = np.full(2 * len(texts), positions.max(initial=0))
    np.minimum.at(min_positions, group_ids, positions)
    occurrences = to_struct_array(
        position=positions - min_positions[group_ids], parts=windows["parts"]
    )
    return to_struct_array(
        windows=_group_by_hash(windows, len(texts), "found", occurrences)
    )


def _extract_windows(
    forms: Sequence[TokenizedTexts],
    widths: Sequence[int],
    select_starts: Callable[..., np.ndarray],
) -> pa.RecordBatch:
    """Return the windows chosen by `select_starts`, sorted by text index, hash and position."""
    batches = []
    for form in forms:
        slots_before = lengths_to_offsets(form.is_slot)
        for width in widths:
            hashes = window_hashes(form.hashes, width)
            starts = select_starts(form, hashes, width)
            text_indices = np.searchsorted(form.offsets, starts, side="right") - 1
            in_bounds = starts + width <= form.offsets[text_indices + 1]
            starts = starts[in_bounds]
            text_indices = text_indices[in_bounds]
            first_tokens = form.tokens[form.offsets[text_indices]]
            columns = {
                "owner": text_indices,
                "hash": hashes[starts].view(np.int64),
                "position": (starts - form.offsets[text_indices]).astype(np.int32),
                "parts": form.fillings(starts, width),
                "start": (form.tokens[starts] - first_tokens).astype(np.int32),
                "end": (form.tokens[starts + width] - first_tokens).astype(np.int32),
                "is_template": np.full(len(starts), form.is_template),
                "width": np.full(len(starts), width, np.int32),
                "bare": slots_before[starts + width] - slots_before[starts] == width,
            }
            batches.append(pa.record_batch(columns))
    sort_keys = [(name, "ascending") for name in ("owner", "hash", "position")]
    return pa.concat_batches(batches).sort_by(sort_keys)


def _group_by_hash(
    windows: pa.RecordBatch,
    texts: int,
    name: str,
    occurrences: pa.Array,
    *shared_cols: str,
) -> pa.Array:
    """Return each text's distinct hashes, along with their `occurrences` and `shared_cols`."""
    boundaries = run_boundaries(to_numpy(windows["owner"]), to_numpy(windows["hash"]))
    first_rows = windows.take(boundaries[:-1])
    fields = {name: to_list_array(occurrences, boundaries)} | {
        column: first_rows[column] for column in shared_cols
    }
    offsets = np.searchsorted(to_numpy(first_rows["owner"]), np.arange(texts + 1))
    return to_list_array(to_struct_array(hash=first_rows["hash"], **fields), offsets)


def _build_bloom_filter(windows_df: DataFrame, num_windows: int) -> np.ndarray:
    """Build a blocked Bloom filter: a hash's top bits select a word, and others four bits in it."""
    address_bits = min(max(num_windows.bit_length() + 3, 16), MAX_FILTER_ADDRESS_BITS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {n}) & 63))" for n in _FILTER_SHIFTS
    )
    address = shiftrightunsigned("hash", 64 - address_bits).alias("address")
    words = (
        windows_df.groupBy(address).agg(expr(f"bit_or({mask_sql}) AS word")).toArrow()
    )
    bloom_filter = np.zeros(2**address_bits, np.int64)
    bloom_filter[to_numpy(words["address"])] = to_numpy(words["word"])
    return bloom_filter.view(np.uint64)
