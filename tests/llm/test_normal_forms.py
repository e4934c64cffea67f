"""Test that vectorized normalization matches per-word normalization."""

import random

import pyarrow as pa

from wikiops.llm.passages import CLOSING_MARKS, OPENING_MARKS, normalize, normalize_all


def test_vectorized_matches_scalar_for_characters_alone_and_in_context():
    characters = list(map(chr, range(0x2200)))
    words = [
        template.format(c).encode()
        for c in characters
        for template in ("{}", "E{0}{0}", "«{}Σ.")
    ]
    assert normalize_all(pa.array(words)).to_pylist() == list(map(normalize, words))


def test_vectorized_matches_scalar_for_punctuation_whitespace_and_invalid_utf8():
    # The invalid UTF-8 bytes are synthetic test data.
    fragments = [
        *map(str.encode, f"{OPENING_MARKS}{CLOSING_MARKS}aÉßЖİ \t\v\x1c\0"),
        b"\xc3",
        b"\xff",
    ]
    rng = random.Random(1)
    words = [b"".join(rng.choices(fragments, k=i % 6)) for i in range(20_000)]
    for batch in (words, []):
        assert normalize_all(pa.array(batch, pa.binary())).to_pylist() == list(
            map(normalize, batch)
        )
