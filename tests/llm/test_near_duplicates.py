import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_by_id, create_documents_df, words
from wikiops.llm import minhash, near_duplicates
from wikiops.llm.jobs import near_duplicate_classes
from wikiops.llm.minhash import SimilarityConfig
from wikiops.llm.near_duplicates import drop_near_duplicates, similarity_classes


def reference_similarity_classes(texts: dict) -> dict:
    """Return each document's class ID and link count using brute-force Jaccard similarity."""
    shingles = {}
    for doc_id, text in texts.items():
        if tokens := (text or "").lower().split():
            shingles[doc_id] = {
                hash(tuple(tokens[i : i + 5])) for i in range(max(len(tokens) - 4, 1))
            }
    classes = {doc_id: {doc_id} for doc_id in texts}
    link_counts = dict.fromkeys(texts, 0)
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if 5 * overlap >= 4 * (len(shingles[left]) + len(shingles[right]) - overlap):
            link_counts[left] += 1
            link_counts[right] += 1
            if classes[left] is not classes[right]:
                merged = classes[left] | classes[right]
                classes.update(dict.fromkeys(merged, merged))
    return {doc_id: (min(classes[doc_id]), link_counts[doc_id]) for doc_id in texts}


@pytest.fixture(scope="module")
def crowd():
    """Return a large near-threshold cluster with exact duplicates, a long chain, and short texts."""
    rng = random.Random(3)
    base = words(150, "base")
    chain = words(400, "chain")
    variants = [
        " ".join(
            f"new{n}x{i}" if rng.random() < 0.012 else word
            for i, word in enumerate(base)
        )
        for n in range(150)
    ]
    chain_texts = [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts = [
        *variants,
        *variants[:20],
        *chain_texts,
        "a b",
        "A  b",
        "a b c",
        "",
        "",
        None,
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_sample_classes_and_links_match_brute_force(spark, sample, sample_texts):
    result = near_duplicate_classes(spark, sample)
    assert collect_by_id(result, "class_id", "n_links") == reference_similarity_classes(
        sample_texts
    )


def test_bucket_tiling_does_not_drop_or_duplicate_links(spark, crowd):
    result = similarity_classes(
        create_documents_df(spark, crowd.items()), block_nodes=16
    )
    assert collect_by_id(result, "class_id", "n_links") == reference_similarity_classes(
        crowd
    )


def test_keeps_first_document_per_class(spark, crowd):
    retained_rows = (
        drop_near_duplicates(create_documents_df(spark, crowd.items()))
        .select("doc_id")
        .collect()
    )
    expected_ids = {
        class_id for class_id, _ in reference_similarity_classes(crowd).values()
    }
    assert sorted(doc_id for (doc_id,) in retained_rows) == sorted(expected_ids)


def test_threshold_is_inclusive_and_exact(spark):
    first, second = words(104, 1), words(104, 2)
    texts = [" ".join(tokens) for tokens in (first, first[:84], second, second[:83])]
    assert collect_by_id(
        similarity_classes(create_documents_df(spark, texts)), "n_links"
    ) == {0: 1, 1: 1, 2: 0, 3: 0}


def test_matches_needed_is_smallest_count_where_posterior_reaches_tolerance():
    similarities = np.linspace(0, 1, 200_001)

    def compute_posterior(matches, num_hashes):
        density = similarities**matches * (1 - similarities) ** (num_hashes - matches)
        return density[similarities >= 0.8].sum() / density.sum()

    for num_hashes in (32, 96, 160):
        min_matches = minhash.matches_needed(num_hashes, 0.8, 1e-6)
        assert (
            compute_posterior(min_matches - 1, num_hashes)
            < 1e-6
            <= compute_posterior(min_matches, num_hashes)
        )


@pytest.mark.parametrize(("shared_words", "survivors"), [(84, 500), (44, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared_words, survivors
):
    pairs = [(words(104, seed), words(shared_words, seed)) for seed in range(500)]
    texts = pa.array(" ".join(text) for pair in pairs for text in pair)
    packed = b"".join(minhash.signatures(texts, SimilarityConfig()).to_pylist())
    signatures = np.frombuffer(packed, minhash.SIGNATURE_DTYPE).reshape(1000, -1)
    left = np.arange(0, 1000, 2)
    assert (
        len(
            minhash.prune_candidate_pairs(
                signatures, left, left + 1, SimilarityConfig()
            )[0]
        )
        == survivors
    )


def tight_crowd(size):
    """Return `size` variants of a base text, each with one word replaced, plus three prefixes of it."""
    base = words(130, "base")
    texts = [[*base[: n % 130], f"word{n}", *base[n % 130 + 1 :]] for n in range(size)]
    return dict(enumerate(map(" ".join, [*texts, base[:120], base[:113], base[:70]])))


def test_tile_row_count_scales_linearly_with_cluster_size(spark, monkeypatch):
    tile_row_counts = []
    original_tiles = near_duplicates._tiles

    def tiles_spy(nodes, assignments):
        tile_row_counts.append(original_tiles(nodes, assignments).count())
        return original_tiles(nodes, assignments)

    monkeypatch.setattr(near_duplicates, "_tiles", tiles_spy)
    for texts in map(tight_crowd, (400, 800)):
        result = similarity_classes(
            create_documents_df(spark, texts.items()), block_nodes=16
        )
        assert collect_by_id(
            result, "class_id", "n_links"
        ) == reference_similarity_classes(texts)
    assert tile_row_counts[1] < 2.2 * tile_row_counts[0]


def test_deduplication_with_representatives_matches_brute_force(spark, crowd):
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, crowd.items()), block_nodes=4
    ).select("doc_id")
    expected_ids = {
        class_id for class_id, _ in reference_similarity_classes(crowd).values()
    }
    assert sorted(doc_id for (doc_id,) in deduplicated_df.collect()) == sorted(
        expected_ids
    )
