"""Helpers for building small document DataFrames in tests. All texts are synthetic."""

import random

import pyarrow as pa

SYLLABLES = "ba ke li mo nu pa re si tö vé wa xi yo zu".split()


def words(count: int, seed) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_sentence(word_count: int, seed) -> str:
    return " ".join(words(word_count, seed)).capitalize() + "."


def create_documents_df(spark, rows, partitions: int = 3):
    """Create a DataFrame from (ID, text) pairs, or from plain texts with their index as the ID."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    ids, texts = zip(*pairs) if pairs else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def collect_by_id(df, *columns) -> dict:
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def edge_case_rows() -> list[tuple]:
    """Return rows with null or duplicate IDs, a duplicate row, and null, empty, blank, long or unusual texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, "x"),
        (5, generate_sentence(60, "repeated")),
        (5, generate_sentence(60, "repeated")),
        (6, generate_sentence(60, "first")),
        (6, generate_sentence(60, "second")),
        (None, generate_sentence(60, "nameless")),
        (None, None),
        (-7, "\n".join(generate_sentence(50, seed) for seed in range(3000))),
        (8, "a" * 30_000),
        (9, "東京は大きい。\x00😀 don't\r\n" * 40),
    ]
