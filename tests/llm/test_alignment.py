import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import collect_by_id, create_documents_df, edge_case_rows
from wikiops.llm.alignment import TokenAligner
from wikiops.llm.bpe import read_ranks
from wikiops.llm.diagonals import find_shared_ends
from wikiops.llm.jobs import PIECES_FILE, RANKS_FILE, TOKENIZER_FILE, token_alignments

TEXT_FRAGMENTS = [
    *(
        "the",
        "Über",
        "naïve",
        "12345",
        "'s",
        "don't",
        "...",
        "-",
        "東京",
        "😀",
        "\U0010ffff",
    ),
    *(" ", " ", " ", "  ", "\n", "\r\n", "\t", "\xa0", " ", "\x85", "\x1c", "\0", "﻿"),
    *("<s>", "<unk>", "<|endoftext|>", "<0x41>", "�", "é", "=" * 40),
]


@pytest.fixture(scope="module")
def plain_groups(tokenizers):
    """Return a reference aligner that encodes a full text with both libraries and splits at shared boundaries."""
    hf_tokenizer = Tokenizer.from_file(str(tokenizers / TOKENIZER_FILE))
    hf_tokenizer.encode_special_tokens = True
    sp_tokenizer = SentencePieceProcessor(model_file=str(tokenizers / PIECES_FILE))
    tokens_by_rank = {
        rank: token for token, rank in read_ranks(tokenizers / RANKS_FILE).items()
    }

    def decode_piece(token_id):
        piece = sp_tokenizer.id_to_piece(token_id).replace("▁", " ")
        return (
            bytes.fromhex(piece[3:5])
            if sp_tokenizer.is_byte(token_id)
            else piece.encode()
        )

    def align_tokens(text):
        if not text:
            return []
        ids_a = hf_tokenizer.encode(f" {text}", add_special_tokens=False).ids
        ids_b = sp_tokenizer.encode(text)
        token_bytes = [*map(tokens_by_rank.get, ids_a)], [*map(decode_piece, ids_b)]
        if any(b"".join(side) != f" {text}".encode() for side in token_bytes):
            return []
        end_offsets = (accumulate(map(len, side), initial=0) for side in token_bytes)
        index_a, index_b = (
            {end: count for count, end in enumerate(side)} for side in end_offsets
        )
        spans = pairwise(sorted(index_a.keys() & index_b.keys()))
        return [
            (ids_a[index_a[lo] : index_a[hi]], ids_b[index_b[lo] : index_b[hi]], hi - 1)
            for lo, hi in spans
        ]

    return align_tokens


@pytest.fixture(scope="module")
def aligner(spark, tokenizers):
    return TokenAligner(spark, tokenizers / TOKENIZER_FILE, tokenizers / PIECES_FILE)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "a b", "ab"]), st.integers(1, 300)))
)
def test_find_shared_ends_matches_numpy_intersection(runs):
    labels = [label for pattern, repeats in runs for label in pattern.split() * repeats]
    ends_a, ends_b = (
        np.flatnonzero([side in label for label in [*labels, "ab"]]) for side in "ab"
    )
    _, indices_a, indices_b = np.intersect1d(ends_a, ends_b, return_indices=True)
    assert [indices.tolist() for indices in find_shared_ends(ends_a, ends_b)] == [
        indices_a.tolist(),
        indices_b.tolist(),
    ]


def test_alignment_matches_reference_on_edge_cases(spark, aligner, plain_groups):
    rng = random.Random(2)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=i % 25)) for i in range(3000)]
    texts += ["a ▁ b", None, "a" * 30_000, "東京は大きい。" * 5000]
    expected = {doc_id: plain_groups(text) for doc_id, text in enumerate(texts)}
    assert (
        collect_by_id(aligner.align(create_documents_df(spark, texts)), "groups")
        == expected
    )


def test_job_matches_reference_corpus_statistics(
    spark, sample_texts, plain_groups, tmp_path
):
    rows = [*sample_texts.items(), *edge_case_rows(), (10**9, "▁")]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    aligned = [(doc_id, plain_groups(text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b, _ in groups)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)

    def build_expected_row(doc_id, groups):
        links = [(counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b, _ in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group[:2]) for group in groups
        )
        token_counts = (sum(len(group[side]) for group in groups) for side in (0, 1))
        link_stats = sum(count == max_count for count, max_count in links), sum(
            count for count, _ in links
        )
        digest = serialized and sha256(serialized.encode()).hexdigest()
        return doc_id, *token_counts, len(groups), len(links), *link_stats, digest

    result = Counter(map(tuple, token_alignments(spark, tmp_path).collect()))
    assert result == Counter(build_expected_row(*row) for row in aligned)


def test_links_missing_from_counts_have_zero_weight(spark, aligner):
    aligned_df = aligner.align(
        create_documents_df(spark, ["the the", "the house"]), ["packed_links"]
    )
    counts = aligner.link_counts(aligned_df.filter("doc_id = 0"))
    stats_df = aligner.with_link_statistics(aligned_df, counts)
    assert collect_by_id(stats_df, "n_links", "n_best", "count_sum") == {
        0: (2, 2, 4),
        1: (2, 1, 2),
    }


def test_rejects_non_byte_level_tokenizer(spark, tokenizers):
    with pytest.raises(ValueError, match="byte-level"):
        TokenAligner(spark, tokenizers / "word_bpe_49k.json", tokenizers / PIECES_FILE)
