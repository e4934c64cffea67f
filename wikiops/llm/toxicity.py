"""Toxicity scoring based on the abusive terms in a text and their context.

The `Lexicon` is seeded with a list of insults and extended with words, in any language, that are
much more frequent in texts labelled toxic. Each term has one weight per edit distance, so fuzzy
matches count unless the labels show them to be ordinary words. The score is a logistic function of
the weighted hits, each scaled by the probability that it is abusive in its context.

Only training reads labels, and it uses a bounded sample. Scoring is a scan over all texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sqrt,
    xxhash64,
)

from wikiops.llm import minhash
from wikiops.llm.arrays import to_list_array, parent_indices, to_struct_array, to_numpy
from wikiops.llm.lexicon import (
    EDIT_LENGTH_THRESHOLDS,
    HITS_SCHEMA,
    TERMS,
    Lexicon,
    normalize_terms,
    split_normalized_words,
)
from wikiops.llm.tables import checkpoint_step, with_computed_columns

# Upper limits on the number of training documents and learned terms.
MAX_EXAMPLES = 20_000
MAX_TERMS = 1000

# Thresholds for learning a word as a term: its lift (frequency in toxic texts relative to clean
# texts) and its z-score (standard deviations above the count expected by chance).
MIN_LIFT, MIN_SURPRISE = 8, 3.5

# Length normalization: above this word count, the evidence required grows with sqrt(length).
_TYPICAL_WORDS = 100
# Priors: the weight of a learned term, the weight decay factor per edit, the log odds of a text
# with no hits, and the log odds added by a full hit.
_LEARNED = 0.1
_PER_EDIT = 0.8
_BIAS = -4.0
_SLOPE = 8.0
_WEIGHT_PENALTY = 4.0
_LINE_PENALTY = 0.05
_FITTING_STEPS = 300

_NUM_EDIT_LEVELS = len(EDIT_LENGTH_THRESHOLDS) + 1


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over `lexicon` hits, with `weights` in [0, 1] by term and edit distance."""

    lexicon: Lexicon
    weights: np.ndarray
    bias: float = _BIAS
    slope: float = _SLOPE

    @classmethod
    def of_terms(cls, terms: Sequence[str] = TERMS, learned_terms: Sequence[str] = ()):
        """Build the untrained prior model. A term is a word or a phrase."""
        seed_lexicon = Lexicon(normalize_terms(terms))
        lexicon = Lexicon([*seed_lexicon.terms, *learned_terms])
        term_weights = np.where(
            np.arange(len(lexicon.terms)) < len(seed_lexicon.terms), 1, _LEARNED
        )
        return cls(
            lexicon, np.outer(term_weights, _PER_EDIT ** np.arange(_NUM_EDIT_LEVELS))
        )

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``score`` and its positively weighted ``hits``, with their terms."""
        matches = self.lexicon.find(texts)
        text_indices, weight_indices, feature_values = _aggregate_hits(
            matches, self.weights.size
        )
        totals = np.bincount(
            text_indices, feature_values * self.weights.take(weight_indices), len(texts)
        )
        term, edits, start, end, abuse = matches.field("hits").flatten().flatten()
        has_weight = self.weights[to_numpy(term), to_numpy(edits)] > 0
        term_strings = pa.array(self.lexicon.terms, pa.string()).take(term)
        hits = to_struct_array(
            term=term_strings, edits=edits, start=start, end=end, abuse=abuse
        ).filter(has_weight)
        hit_text_indices = to_numpy(pc.list_parent_indices(matches.field("hits")))[
            has_weight
        ]
        offsets = np.searchsorted(hit_text_indices, np.arange(len(texts) + 1))
        return to_struct_array(
            score=_sigmoid(self.bias + self.slope * totals),
            hits=to_list_array(hits, offsets),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` in [0, 1] for the whole text, and the ``hits`` that contribute to it.

    Each hit holds the matched ``term``, the edit distance (``edits``), ``start`` and ``end`` byte
    offsets, and the probability that it is ``abuse`` rather than a quotation.

    A null or empty text has no hits and the lowest score. Rows are scored independently, so
    identical texts get the same score. Existing columns with either name are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = f"score double, hits {HITS_SCHEMA.replace('term int', 'term string')}"
    return with_computed_columns(
        docs, lambda texts: broadcast_model.value.score(texts), schema
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    terms: Sequence[str] = TERMS,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model on `labels` (``doc_id``, ``toxic``), extending `terms` by up to `max_terms`.

    Labels are sampled by hash if there are more than `max_examples`. Null labels and ids with
    conflicting labels are ignored, and documents are deduplicated to one text per id. Unless both
    classes are present, the untrained model from `ToxicityModel.of_terms` is returned.
    """
    examples = checkpoint_step(
        _sample_examples(docs, labels, max_examples), toxic=count_if("toxic")
    )
    num_toxic = examples.measures["toxic"]
    num_clean = examples.count - examples.measures["toxic"]
    if not num_toxic or not num_clean:
        return ToxicityModel.of_terms(terms)
    prior = ToxicityModel.of_terms(
        terms, _select_predictive_words(examples.rows, num_toxic, num_clean, max_terms)
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(prior)

    def extract_features(texts: pa.Array) -> pa.Array:
        model = broadcast_model.value
        text_indices, weight_indices, feature_values = _aggregate_hits(
            model.lexicon.find(texts), model.weights.size
        )
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return to_struct_array(
            cells=to_list_array(weight_indices.astype("i4"), offsets),
            amounts=to_list_array(feature_values, offsets),
        )

    features = with_computed_columns(
        examples.rows, extract_features, "cells array<int>, amounts array<double>"
    )
    table = features.drop("text").toArrow().sort_by("doc_id")
    examples.discard()
    text_indices = parent_indices(to_numpy(pc.list_value_length(table["cells"])))
    weight_indices, feature_values = (
        to_numpy(pc.list_flatten(table[name])) for name in ("cells", "amounts")
    )
    return _fit_model(
        prior, text_indices, weight_indices, feature_values, to_numpy(table["toxic"])
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.filter(isnotnull("doc_id") & col("toxic").isin(0, 1))
    id_hash = xxhash64("doc_id")
    sampled_labels = valid_labels.filter(
        pmod(id_hash, lit(ceil(valid_labels.count() / max_examples) or 1)) == 0
    )
    consistent_labels = (
        sampled_labels.groupBy("doc_id")
        .agg(avg("toxic").alias("vote"))
        .filter("vote IN (0, 1)")
    )
    selected_labels = (
        consistent_labels.orderBy(id_hash)
        .limit(max_examples)
        .selectExpr("doc_id", "vote = 1 AS toxic")
    )
    labelled = docs.select("doc_id", "text").join(broadcast(selected_labels), "doc_id")
    repartitioned = labelled.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "doc_id"
    )
    return repartitioned.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))


def _select_predictive_words(
    examples: DataFrame, num_toxic: int, num_clean: int, max_terms: int
) -> list[str]:
    """Return the words most strongly associated with the toxic examples.

    Near-duplicate toxic texts count once, based on the MinHash values from `_sketch`. Otherwise
    every rare word in a heavily duplicated text would qualify.
    """
    sketches = with_computed_columns(
        examples, _sketch, "words array<string>, one bigint, other bigint"
    )
    occurrences = sketches.select(
        "toxic", "one", "other", explode("words").alias("word")
    )
    distinct_count_exprs = (
        f"size(collect_set(if(toxic, {name}, NULL)))" for name in ("one", "other")
    )
    counts = occurrences.groupBy("word").agg(
        expr(f"least({', '.join(distinct_count_exprs)}) AS in_toxic"),
        expr("count_if(NOT toxic) AS in_clean"),
    )
    toxic_rate = num_toxic / (num_toxic + num_clean)
    doc_frequency = expr("in_toxic + in_clean")
    z_score = (col("in_toxic") - toxic_rate * doc_frequency) / sqrt(
        toxic_rate * (1 - toxic_rate) * doc_frequency
    )
    has_min_lift = col("in_toxic") / num_toxic >= MIN_LIFT * col("in_clean") / num_clean
    predictive_words = counts.filter(
        has_min_lift & (col("in_toxic") > 1) & (z_score >= MIN_SURPRISE)
    )
    return [
        row.word
        for row in predictive_words.orderBy(z_score.desc(), "word")
        .limit(max_terms)
        .collect()
    ]


def _sketch(texts: pa.Array) -> pa.Array:
    """Return each text's distinct ``words`` and two MinHash values for near-duplicate detection."""
    words = split_normalized_words(texts)
    encoded = words.strings.dictionary_encode()
    size = max(len(encoded.dictionary), 1)
    text_word_keys = np.sort(
        parent_indices(words.counts) * size + to_numpy(encoded.indices)
    )
    text_indices, word_ids = np.divmod(
        text_word_keys[np.diff(text_word_keys, prepend=-1) > 0], size
    )
    word_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    hashes, hash_offsets = minhash.hash_shingles(texts, 3)
    hash_halves = np.append(hashes, np.uint64(2**64 - 1)).view(np.uint32).reshape(-1, 2)
    minhash_a, minhash_b = np.minimum.reduceat(hash_halves, hash_offsets[:-1]).T.astype(
        np.int64
    )
    return to_struct_array(
        words=to_list_array(encoded.dictionary.take(word_ids), word_offsets),
        one=minhash_a,
        other=minhash_b,
    )


def _aggregate_hits(
    matches: pa.StructArray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum hits by text and weight index, log-scaling repeats and normalizing for text length."""
    term, edits, _, _, abuse = map(to_numpy, matches.field("hits").flatten().flatten())
    hit_text_indices = to_numpy(pc.list_parent_indices(matches.field("hits")))
    unique_keys, group_ids = np.unique(
        hit_text_indices * size + term * _NUM_EDIT_LEVELS + edits, return_inverse=True
    )
    text_indices, weight_indices = np.divmod(unique_keys, max(size, 1))
    length_norms = np.sqrt(1 + to_numpy(matches.field("n_words")) / _TYPICAL_WORDS)
    return (
        text_indices,
        weight_indices,
        np.log1p(np.bincount(group_ids, abuse)) / length_norms[text_indices],
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_model(
    prior: ToxicityModel,
    text_indices: np.ndarray,
    weight_indices: np.ndarray,
    feature_values: np.ndarray,
    labels: np.ndarray,
) -> ToxicityModel:
    """Minimize the logistic loss using Adam, with L2 regularization towards `prior`."""
    prior_params = np.append(prior.weights, [prior.bias, prior.slope])
    is_weight = np.arange(len(prior_params)) < prior.weights.size
    penalties = np.where(is_weight, _WEIGHT_PENALTY, _LINE_PENALTY)
    params = prior_params.copy()
    first_moment = 0
    second_moment = 0
    for step in range(_FITTING_STEPS):
        bias, slope = params[-2:]
        totals = np.bincount(
            text_indices, feature_values * params[weight_indices], len(labels)
        )
        errors = _sigmoid(bias + slope * totals) - labels
        weight_gradient = slope * np.bincount(
            weight_indices, feature_values * errors[text_indices], prior.weights.size
        )
        gradient = np.append(weight_gradient, [errors.sum(), errors @ totals])
        gradient += penalties * (params - prior_params)
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        learning_rates = np.where(is_weight, 0.05, 0.2) * (1 - step / _FITTING_STEPS)
        params -= learning_rates * first_moment / (np.sqrt(second_moment) + 1e-3)
        params[is_weight], params[-1] = params[is_weight].clip(0, 1), max(params[-1], 0)
    weights = params[is_weight].reshape(prior.weights.shape)
    return ToxicityModel(prior.lexicon, weights, *params[-2:].tolist())
