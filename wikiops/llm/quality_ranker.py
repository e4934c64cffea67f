"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences.

A document's *strength* is a linear function of its text features. The probability that one document
is preferred to another is the logistic function of the difference in their strengths. The features
describe structure rather than vocabulary, so one model covers all space-delimited languages.
"""

from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    isnotnull,
    lit,
    pmod,
    rint,
    xxhash64,
    zip_with,
)

from wikiops.llm.arrays import hash_strings, to_list_array, segment_sums, to_numpy
from wikiops.llm.quality_rules import LOUD_MARKS, MENU_SEPARATORS, SENTENCE_END
from wikiops.llm.tables import checkpoint_step, with_computed_columns
from wikiops.llm.text import (
    Parts,
    count_characters,
    count_repeated_lines,
    in_repeated_windows,
    split_lines,
    split_words,
)
from wikiops.operators.ordering import number_rows
from wikiops.operators.tuning import prepare_for_skew_join

# Maximum number of preference pairs used to fit the weights.
MAX_PAIRS = 50_000

FEATURES = (
    "log_words",
    "log_word_length",
    "capitals",
    "digits",
    "loud_marks",
    "menu_separators",
    "stutters",
    "repeated_windows",
    "repeated_lines",
    "unfinished_lines",
    "noise_in_worst_line",
)

_REGULARISATION = 1e-4
_NEWTON_STEPS = 30
# Strengths are rounded to multiples of this value to keep their exact histogram small.
_STRENGTH_RESOLUTION = 0.01


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    drop_share: float | None = None,
    cutoff: float = 0.5,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Return ``doc_id``, ``strength``, ``score`` and ``kept`` for every row of `docs`.

    `labels` assigns a ``quality`` of 0 or 1 to some ``doc_id`` values. The labels are converted to
    preference pairs, and the weights are fitted on at most `max_pairs` of them. The threshold is
    the `drop_share` quantile of all document strengths or, by default, the quantile that best
    matches the labels. Scores range from 0 to 1 and equal `cutoff` at the threshold. Documents
    that reach the threshold are kept.

    Null text is scored as empty text. Identical texts get the same score, and ties at the threshold
    are all kept. Null labels and IDs with conflicting labels are ignored. If either class is
    missing, nothing is learned and all documents are kept. Extra columns are ignored.
    """
    features_df = checkpoint_step(
        with_features(docs.select("doc_id", "text")).drop("text")
    ).rows
    matched_labels = checkpoint_step(
        _consensus_labels(labels).join(features_df, "doc_id", "left_semi")
    ).rows
    weights = fit_weights(
        features_df, preferences_from_labels(matched_labels), max_pairs
    )
    strengths_df = features_df.select(
        "doc_id", quality_strength(weights).alias("strength")
    )
    threshold = _find_threshold(strengths_df, matched_labels, drop_share)
    log_odds = col("strength") - threshold + log(cutoff / (1 - cutoff))
    is_kept = col("strength") > threshold
    return strengths_df.withColumns(
        {"score": 1 / (1 + exp(-log_odds)), "kept": is_kept}
    )


def with_features(docs: DataFrame) -> DataFrame:
    """Add a ``features`` array with the values of `FEATURES`, computed over the full text."""
    return with_computed_columns(docs, _extract_features, "features array<float>")


def _extract_features(texts: pa.Array) -> pa.Array:
    lines = split_lines(texts)
    line_words = split_words(lines.strings)
    words = Parts(line_words.strings, line_words.offsets[lines.offsets])
    n_words = np.maximum(words.counts, 1)

    def mean_per_doc(word_values: np.ndarray) -> np.ndarray:
        return segment_sums(word_values, words.offsets) / n_words

    hashes = hash_strings(words.strings)
    equals_previous = hashes == np.roll(hashes, 1)
    equals_previous[words.offsets[:-1][words.counts > 0]] = False
    equals_previous_two = equals_previous & np.roll(equals_previous, 1)
    is_symbol_heavy = count_characters(words.strings, LOUD_MARKS) > 1
    is_separator = to_numpy(pc.is_in(words.strings, pa.array(MENU_SEPARATORS)))
    lengths = to_numpy(pc.utf8_length(words.strings))
    lacks_sentence_end = ~to_numpy(
        pc.match_substring_regex(lines.strings, SENTENCE_END)
    )
    # Smooth by adding five to each line's word count, so very short lines don't dominate the max.
    noise = segment_sums(
        is_symbol_heavy | is_separator | equals_previous_two, line_words.offsets
    ) / (line_words.counts + 5)
    ratio_features = [
        mean_per_doc(to_numpy(pc.utf8_is_upper(words.strings)) & (lengths > 1)),
        mean_per_doc(count_characters(words.strings, "0123456789") > 0),
        mean_per_doc(is_symbol_heavy),
        mean_per_doc(is_separator),
        mean_per_doc(equals_previous_two),
        mean_per_doc(in_repeated_windows(words, 8)),
        count_repeated_lines(lines, line_words.counts > 0) / lines.counts,
        mean_per_doc(np.repeat(lacks_sentence_end, line_words.counts)),
        np.maximum.reduceat(noise, lines.offsets[:-1]),
    ]
    size_features = np.log1p([words.counts, mean_per_doc(lengths)]) / 10
    values = (
        np.vstack([size_features, np.sqrt(ratio_features)]).T.astype(np.float32).ravel()
    )
    offsets = len(FEATURES) * np.arange(len(texts) + 1)
    return pa.StructArray.from_arrays([to_list_array(values, offsets)], ["features"])


def _consensus_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter(isnotnull("doc_id") & col("quality").isin(0, 1))
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    return mean_labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS quality"
    )


def preferences_from_labels(labels: DataFrame) -> DataFrame:
    """Return (``better``, ``worse``) ID pairs that cover every labelled document.

    Both classes are ordered pseudo-randomly, and the minority class is oversampled round-robin.
    """
    n_negative, n_positive = labels.selectExpr(
        "count_if(quality = 0)", "count_if(quality = 1)"
    ).first()
    valid_labels = labels.filter("quality IN (0, 1)").select("doc_id", "quality")
    numbered = number_rows(valid_labels, ["quality", xxhash64("doc_id"), "doc_id"])
    keyed = numbered.withColumn(
        "seat", col("pos") % max(min(n_negative, n_positive), 1)
    )
    positives = keyed.filter("quality = 1").selectExpr("seat", "doc_id AS better")
    negatives = keyed.filter("quality = 0").selectExpr("seat", "doc_id AS worse")
    return positives.join(negatives, "seat").drop("seat")


def fit_weights(
    features_df: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> list[float]:
    """Minimise the logistic loss on the ``features`` differences between ``better`` and ``worse``.

    Preferences are hash-sampled if there are more than `max_pairs`. With none, all weights are 0.
    """
    pair_hash = xxhash64("better", "worse")
    sampled_pairs = preferences.filter(
        pmod(pair_hash, lit(ceil(preferences.count() / max_pairs) or 1)) == 0
    )
    features_by_id = prepare_for_skew_join(
        features_df.groupBy("doc_id").agg(F.min("features"))
    )
    for side in ("better", "worse"):
        sampled_pairs = sampled_pairs.join(
            features_by_id.toDF(side, f"of_{side}"), side
        )
    difference = zip_with("of_better", "of_worse", lambda a, b: a - b)
    sample = (
        sampled_pairs.orderBy(pair_hash)
        .limit(max_pairs)
        .select(difference)
        .toArrow()
        .column(0)
    )
    differences = (
        to_numpy(pc.list_flatten(sample)).astype(float).reshape(-1, len(FEATURES))
    )

    weights = np.zeros(len(FEATURES))
    n_pairs = max(len(differences), 1)
    for _ in range(_NEWTON_STEPS):
        misrank_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = _REGULARISATION * weights - differences.T @ misrank_prob / n_pairs
        hessian = (
            (differences.T * (misrank_prob * (1 - misrank_prob)))
            @ differences
            / n_pairs
        )
        weights -= np.linalg.solve(
            hessian + _REGULARISATION * np.eye(len(FEATURES)), gradient
        )
    return weights.tolist()


def quality_strength(weights: list[float]) -> Column:
    """Return the dot product of ``features`` and `weights`, rounded to two decimals."""
    terms = " + ".join(
        f"features[{index}] * {weight!r}D" for index, weight in enumerate(weights)
    )
    return rint(expr(terms) / _STRENGTH_RESOLUTION) * _STRENGTH_RESOLUTION


def _find_threshold(
    strengths_df: DataFrame, labels: DataFrame, drop_share: float | None
) -> float:
    """Return a threshold between observed strengths that drops the target fraction of documents."""
    histogram = (
        strengths_df.join(labels, "doc_id", "left")
        .groupBy("strength")
        .agg(count("*"), expr("count_if(quality = 1) - count_if(quality = 0)"))
    )
    strengths, doc_counts, net_positives = np.array(
        sorted(histogram.collect()) or [(0, 0, 0)], float
    ).T
    if drop_share is None:
        errors = np.cumsum(net_positives) - net_positives
        best_indices = np.flatnonzero(errors == errors.min())
        split_index = best_indices[len(best_indices) // 2]
    else:
        docs_below = np.cumsum(doc_counts) - doc_counts
        split_index = np.flatnonzero(docs_below <= drop_share * doc_counts.sum())[-1]
    lower_strength = strengths[split_index - 1] if split_index else strengths[0] - 1
    return float(lower_strength + strengths[split_index]) / 2
