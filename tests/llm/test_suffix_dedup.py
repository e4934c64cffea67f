import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_by_id, create_documents_df, generate_sentence
from wikiops.llm import suffix_dedup
from wikiops.llm.jobs import repeated_passages
from wikiops.llm.suffix_array import shares_prefix_with_previous, suffix_array
from wikiops.llm.suffix_dedup import find_repeats, remove_repeats

REPETITIVE_SEQUENCES = st.lists(
    st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 9))
).map(
    lambda runs: [symbol for pattern, repeats in runs for symbol in pattern * repeats]
)


def reference_suffix_dedup(texts: dict, width: int) -> dict:
    """Return each text's duplicate spans and remaining bytes by counting every `width`-byte window."""
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_hashes = {
        doc_id: [
            hash(data[start : start + width]) for start in range(len(data) - width + 1)
        ]
        for doc_id, data in encoded_texts.items()
    }
    hash_counts = Counter(
        window_hash for hashes in window_hashes.values() for window_hash in hashes
    )
    results = {}
    for doc_id, data in encoded_texts.items():
        mask = bytearray(len(data))
        for start, window_hash in enumerate(window_hashes[doc_id]):
            if hash_counts[window_hash] > 1:
                mask[start : start + width] = b"x" * width
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        results[doc_id] = [run.span() for run in re.finditer(b"x+", mask)], kept_bytes
    return results


@settings(deadline=None, max_examples=300, database=None)
@given(REPETITIVE_SEQUENCES, st.integers(1, 6))
def test_sorts_suffixes_and_detects_shared_prefixes(symbols, width):
    text = np.array(symbols, np.int64)
    order = suffix_array(text)
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    starts = order[order <= len(symbols) - width]
    prefixes = [symbols[start : start + width] for start in starts]
    expected = [
        previous == current for previous, current in zip([None, *prefixes], prefixes)
    ]
    assert shares_prefix_with_previous(text, starts, width).tolist() == expected


def test_sample_deduplication_matches_brute_force(spark, sample, sample_texts):
    expected = {}
    for doc_id, (spans, kept_bytes) in reference_suffix_dedup(
        sample_texts, 200
    ).items():
        n_bytes = len(sample_texts[doc_id].encode())
        expected[doc_id] = (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
    result = repeated_passages(spark, sample)
    assert (
        collect_by_id(result, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


@pytest.mark.parametrize(("width", "block_bytes"), [(200, 300), (13, 2**20), (24, 100)])
def test_spans_are_exact_across_widths_and_block_sizes(
    spark, monkeypatch, width, block_bytes
):
    monkeypatch.setattr(suffix_dedup, "PORTION_BYTES", 2 * block_bytes)
    monkeypatch.setattr(suffix_dedup, "FAN_IN", 16)
    rng = random.Random(width)
    passage = generate_sentence(60, "passage")
    texts = [
        f"{generate_sentence(9, n)}{passage[n % 7 :]}{generate_sentence(9, -n)}"
        for n in range(1, 60)
    ]
    texts += [
        "".join(rng.choices("ab\0", [20, 5, 1], k=rng.randint(0, 500)))
        for _ in range(60)
    ]
    texts += [
        "c" * width,
        "d" * (width + 1),
        "ef" * 3000 + "g",
        generate_sentence(900, 1),
        generate_sentence(950, 1),
        None,
    ]
    result = find_repeats(create_documents_df(spark, texts), width, block_bytes)
    expected = reference_suffix_dedup(dict(enumerate(texts)), width)
    assert collect_by_id(result, "removed_spans", "kept_bytes") == expected


def test_matches_require_full_width_and_never_cross_document_boundaries(spark):
    texts = ["<0123456789ab>", "[0123456789ab]", "(ABCDEFGHIJK)", "{ABCDEFGHIJK}"]
    texts += ["mnopqrs", "tuvwxyz", "mnopqrstuvwxyz"]
    spans = collect_by_id(
        find_repeats(create_documents_df(spark, texts, partitions=1), 12),
        "removed_spans",
    )
    assert spans == {0: [(1, 13)], 1: [(1, 13)], 2: [], 3: [], 4: [], 5: [], 6: []}


def test_remove_repeats_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    texts = [
        "A 0123456789abé one",
        "B:0123456789abè two",
        "a copy of a text",
        "a copy of a text",
    ]
    deduplicated_df = remove_repeats(
        create_documents_df(spark, texts).selectExpr("*", "0L AS n_chars"), 12
    )
    assert collect_by_id(deduplicated_df, "text", "n_chars") == {
        0: ("A  one", 6),
        1: ("B: two", 6),
    }
