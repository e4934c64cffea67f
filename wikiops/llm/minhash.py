"""Word shingles, MinHash signatures and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for
fast similarity search", 2012.
"""

from dataclasses import dataclass
from functools import cache
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wikiops.llm.arrays import (
    to_binary_array,
    hash_strings,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_boundaries,
    mix64,
    window_hashes,
)
from wikiops.llm.text import split_words

# Signatures store 16 bits of each minimum hash. Collisions can only add candidates.
SIGNATURE_DTYPE = np.dtype("<u2")

_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near-duplicates if their sets of lowercased shingles, each `shingle_words` words
    long, have a Jaccard similarity of at least `threshold`. A pair is a candidate if its signatures
    match in any of `bands` bands of `band_width` values. Signatures are then compared `step` values
    at a time, and a pair is pruned once its probability of reaching the threshold is below
    `tolerance`.

    With the defaults, the false negative rate is about 1 in 120,000 at exactly the threshold and
    1 in 50 million at 0.85. A lower threshold needs narrower bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_width: int = 5
    step: int = 32
    tolerance: float = 1e-6

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 < self.bands <= 256:
            raise ValueError(
                "The threshold must lie in (0, 1] and there must be 1 to 256 bands"
            )

    @property
    def length(self) -> int:
        return self.bands * self.band_width


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of `texts` and each text's offset into them.

    A text with fewer than `width` words yields one shingle, and a text without words yields none.
    """
    words = split_words(pc.utf8_lower(texts))
    padded_offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = hash_strings(
        words.strings
    )
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = window_hashes(padded, width)[concat_ranges(padded_offsets[:-1], counts)]
    return mix64(hashes), lengths_to_offsets(counts)


def signatures(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    """Return the packed MinHash signature of each text, or null if it has no words."""
    hashes, offsets = hash_shingles(texts, similarity.shingle_words)
    has_words = np.diff(offsets) > 0
    starts = offsets[:-1][has_words]
    # Multiplying by an odd number permutes the odd 32-bit integers.
    odd_hashes = hashes.astype(np.uint32) | 1
    factors = (
        mix64(np.arange(1, similarity.length + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    min_hashes = np.array(
        [np.minimum.reduceat(odd_hashes * factor, starts) for factor in factors]
    )
    values = np.zeros((len(texts), similarity.length), SIGNATURE_DTYPE)
    values[has_words] = min_hashes.T >> 1
    row_bytes = similarity.length * SIGNATURE_DTYPE.itemsize
    packed = to_binary_array(
        values.ravel().view(np.uint8), row_bytes * np.arange(len(texts) + 1)
    )
    return pc.if_else(has_words, packed, None)


@cache
def matches_needed(compared: int, threshold: float, tolerance: float) -> int:
    """Return the minimum matches among `compared` signature values for a pair to survive pruning.

    Under a uniform prior, m matches give the similarity a Beta(m + 1, compared - m + 1) posterior.
    Its mass above the threshold equals the probability of at most m successes in ``compared + 1``
    trials.
    """
    trials, p_miss = compared + 1, 1 - threshold
    pmf = (
        comb(trials, m) * threshold**m * p_miss ** (trials - m) for m in range(trials)
    )
    return min(compared, sum(posterior < tolerance for posterior in accumulate(pmf)))


def prune_candidate_pairs(
    signature_matrix: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    similarity: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of `signature_matrix` row indices that may reach the threshold."""
    matches = np.zeros(len(left), np.int64)
    for start in range(0, similarity.length, similarity.step):
        chunk = np.ascontiguousarray(
            signature_matrix[:, start : start + similarity.step]
        )
        matches += np.count_nonzero(
            chunk.take(left, axis=0) == chunk.take(right, axis=0), axis=1
        )
        min_matches = matches_needed(
            start + chunk.shape[1], similarity.threshold, similarity.tolerance
        )
        is_candidate = matches >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right


def count_shared_shingles(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise shingle set intersection sizes for a bounded set of texts."""
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    text_ids = parent_indices(counts)[order]
    distinct = run_boundaries(hashes, text_ids)[:-1]
    text_ids = text_ids[distinct]
    doc_freq = np.diff(run_boundaries(hashes[distinct]))
    rows = text_ids[np.repeat(doc_freq > 1, doc_freq)]
    offsets = lengths_to_offsets(doc_freq[doc_freq > 1])

    intersections = np.zeros((len(counts), len(counts)))
    for start in range(0, len(offsets) - 1, _MATRIX_COLUMNS):
        bounds = offsets[start : start + _MATRIX_COLUMNS + 1]
        incidence = np.zeros((len(counts), len(bounds) - 1), np.float32)
        incidence[rows[bounds[0] : bounds[-1]], parent_indices(np.diff(bounds))] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, np.bincount(text_ids, minlength=len(counts)))
    return intersections
