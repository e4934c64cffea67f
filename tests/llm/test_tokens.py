"""Test encoding, decoding and token counting against the reference tokenizer libraries."""

import json
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import collect_by_id, create_documents_df, edge_case_rows
from wikiops.llm.bpe import BytePairTokenizer, Vocabulary, read_ranks
from wikiops.llm.jobs import token_counts, token_round_trips
from wikiops.llm.pretokenizer import split_pieces
from wikiops.llm.text import LETTER, NUMBER, WHITE, character_classes
from wikiops.llm.token_counts import count_tokens, load_counter

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    *"''stremvldS   \n\t\xa0\x1c1½!,é中。😀▁",
    "re",
    "ll",
    "<|endoftext|>",
    "<s>",
    "the" * 20,
]


def edge_case_texts():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, limit)))
        for limit in (6, 300) * 500
    ]
    return random_texts + [(text or "")[:40_000] for _, text in edge_case_rows()]


def build_tiktoken_encoding(ranks, pattern=PRETOKENIZER_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_split_pieces_matches_pretokenizer_regex(texts):
    pieces, offsets = split_pieces(pa.array(texts, pa.string()))
    actual = [
        pieces[start:end].cast(pa.string()).to_pylist()
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(PRETOKENIZER_PATTERN, text) for text in texts]


@pytest.mark.parametrize(
    "kind, pattern", [(LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (WHITE, r"\s")]
)
def test_character_classes_match_tiktoken_for_all_code_points(kind, pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    byte_encoding = build_tiktoken_encoding(
        {bytes([byte]): byte for byte in range(256)}, pattern
    )
    matched = bytes(byte_encoding.encode_ordinary(all_chars)).decode()
    assert np.flatnonzero(character_classes() == kind).tolist() == list(
        map(ord, matched)
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_with_cold_and_warm_cache(tokenizers, name):
    ranks = read_ranks(tokenizers / name)
    texts = edge_case_texts()
    vocabulary = Vocabulary(ranks)
    expected = build_tiktoken_encoding(ranks).encode_ordinary_batch(texts)
    for _ in range(2):
        ids = vocabulary.encode(pa.array(texts))
        assert ids.to_pylist() == expected
        assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_offsets_mark_token_starts_and_unknown_ids_decode_to_null(spark, tokenizers):
    tokenizer = BytePairTokenizer(spark, tokenizers / "byte_bpe_50k.tiktoken")
    encoded_df = tokenizer.encode(
        create_documents_df(spark, ["Hello world", "", "a café's tea"], partitions=1)
    )
    assert collect_by_id(encoded_df, "token_offsets") == {
        0: [0, 5],
        1: [],
        2: [0, 1, 7, 9],
    }
    ids_df = spark.sql(
        "VALUES (array(15496, 995)), (array(1, 60000)), (array(-1)), (NULL)"
    )
    decoded = ids_df.select(tokenizer.decode(col("col1"))).collect()
    assert [text for (text,) in decoded] == [b"Hello world", None, None, None]


def test_sample_round_trip_digests_match_reference(
    spark, sample, sample_texts, tokenizers
):
    encoding = build_tiktoken_encoding(read_ranks(tokenizers / "byte_bpe_50k.tiktoken"))
    expected = {}
    for doc_id, text in sample_texts.items():
        ids = np.array(encoding.encode_ordinary(text), "<u4")
        expected[doc_id] = (
            len(ids),
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
    result = token_round_trips(spark, sample)
    assert collect_by_id(result, "n_tokens", "ids_sha256", "decoded_sha256") == expected


def reference_token_counts(path, texts):
    if path.suffix == ".model":
        return list(
            map(len, SentencePieceProcessor(model_file=str(path)).encode(texts))
        )
    encoded = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    return list(map(len, encoded))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_piecewise_token_counts_match_full_text_reference(spark, tokenizers, name):
    path, texts = tokenizers / name, edge_case_texts()
    assert load_counter(path).splits
    actual = collect_by_id(
        count_tokens(create_documents_df(spark, texts), path), "n_tokens"
    )
    assert actual == dict(enumerate(reference_token_counts(path, texts)))


def test_splitting_is_disabled_when_tokens_can_cross_word_boundaries(
    tokenizers, tmp_path
):
    config = json.loads((tokenizers / "byte_bpe_50k.json").read_text())
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": " "},
        "content": "",
    }
    (path := tmp_path / "unspaced.json").write_text(json.dumps(config))
    counter = load_counter(path)
    texts = edge_case_texts()
    assert not counter.splits
    assert counter.count(pa.array(texts)).to_pylist() == reference_token_counts(
        path, texts
    )


def test_sample_token_counts_match_reference(spark, sample, sample_texts, tokenizers):
    counts = reference_token_counts(
        tokenizers / "byte_bpe_50k.json", list(sample_texts.values())
    )
    expected = {
        doc_id: (len(text.encode()), count, count > 1024)
        for (doc_id, text), count in zip(sample_texts.items(), counts)
    }
    assert (
        collect_by_id(token_counts(spark, sample), "n_bytes", "n_tokens", "over_limit")
        == expected
    )
