import math
import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.results import rows
from wikiops.llm.hard_negatives import MiningConfig, mine_hard_negatives
from wikiops.llm.jobs import hard_negative_triplets
from wikiops.specifications import build_specification_query

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)
INT64_MAX = 2**63 - 1


def create_vectors_df(spark, records):
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in records], SCHEMA
    )
    conflicting_columns = {
        name: lit("mine") for name in ("id", "score", "rank", "block", "vector")
    }
    return spark.createDataFrame(table).repartition(3).withColumns(conflicting_columns)


def reference_triplets(records, mining):
    """Compute triplets by brute force, using rows whose ID is a multiple of 10 as anchors."""
    valid_rows = {
        vec_id: (label, [min(math.floor(mining.scale * x), INT64_MAX) for x in vector])
        for vec_id, vector, label in records
        if None not in (vec_id, vector, label)
        and None not in vector
        and math.isfinite(sum(vector))
    }
    triplets = []
    for anchor in (vec_id for vec_id in valid_rows if vec_id % 10 == 0):
        label, anchor_vector = valid_rows[anchor]
        dot_products = (
            (vec_id, sum(map(int.__mul__, anchor_vector, valid_rows[vec_id][1])))
            for vec_id in valid_rows
        )
        scores = {
            vec_id: max(-INT64_MAX, min(score, INT64_MAX))
            for vec_id, score in dot_products
            if vec_id != anchor
        }
        ranked_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        for positive in [
            vec_id for vec_id in ranked_ids if valid_rows[vec_id][0] == label
        ][: mining.positives]:
            pos_score, negatives = scores[positive], (
                vec_id for vec_id in ranked_ids if valid_rows[vec_id][0] != label
            )
            hard_negatives = [
                n
                for n in negatives
                if mining.min_percent * pos_score <= 100 * scores[n] <= 100 * pos_score
            ]
            for rank, negative in enumerate(hard_negatives[: mining.negatives], 1):
                triplets.append(
                    (anchor, positive, rank, negative, pos_score, scores[negative])
                )
    return sorted(triplets)


def random_rows(values, width):
    rng = random.Random(width)
    return [
        (n, rng.choices(values, k=width), rng.choice([0, 0, 1, 2]))
        for n in range(-40, 200)
    ]


EDGE_CASE_ROWS = [
    (None, [1.0], 0),
    (300, None, 0),
    (310, [1.0], None),
    *((320 + n, [1.0, value], 1) for n, value in enumerate([None, math.nan, math.inf])),
    (330, [], 1),
    (340, [0.0] * 4, 2),
    (350, [2.0] * 9, 7),
    (351, [-1.0] * 9, 7),
    (360, [1.0], 8),
    *[(370, [1.0, 1.0, 1.0], 0)] * 2,
]


@pytest.mark.parametrize(
    ("listed", "mining", "block_values"),
    [
        pytest.param(
            random_rows([-0.3, 0, 0.7, 1], 4) + EDGE_CASE_ROWS,
            MiningConfig(),
            2**22,
            id="odd rows",
        ),
        pytest.param(
            random_rows([-1, 1], 3),
            MiningConfig(3, 7, 30),
            8 * 16,
            id="ties in small blocks",
        ),
        pytest.param(
            random_rows([0.1, 0.5, 999.9, 1e6 + 0.7] * 40 + [1e8, 1e30], 5),
            MiningConfig(min_percent=1),
            8 * 30,
            id="huge components",
        ),
    ],
)
def test_triplets_match_brute_force_reference(spark, listed, mining, block_values):
    is_anchor = col("vec_id") % 10 == 0
    triplets = rows(
        mine_hard_negatives(
            create_vectors_df(spark, listed), is_anchor, mining, block_values
        )
    )
    assert triplets and triplets == reference_triplets(listed, mining)


def test_hot_vector_emits_bounded_keys_per_anchor_and_block(spark, saved_tables):
    identical_df = spark.range(20_000).selectExpr(
        "id AS vec_id", "array(1.0F) embedding", "id % 2 label"
    )
    triplets_df = mine_hard_negatives(identical_df, col("vec_id") == 0)
    assert set(rows(triplets_df, "rank", "negative_id")) == {
        (n, 2 * n - 1) for n in range(1, 6)
    }
    keys_df, num_blocks = next(
        (df, count) for df, count in saved_tables if "keys" in df.columns
    )
    assert keys_df.selectExpr("sum(length(keys)) / 25").first()[0] == 5 + 5 * num_blocks


def test_empty_input_returns_no_triplets(spark):
    triplets_df = mine_hard_negatives(create_vectors_df(spark, []), lit(True))
    assert triplets_df.isEmpty() and triplets_df.dtypes[2] == ("rank", "int")


def test_job_matches_sql_specification(spark, data_folder):
    sf_dir = data_folder / "sf0.1"
    with duckdb.connect() as conn:
        conn.read_parquet(str(sf_dir / "embeddings.parquet")).create_view("embeddings")
        expected = sorted(
            conn.sql(build_specification_query("hard_negative_triplets")).fetchall()
        )
    assert expected and rows(hard_negative_triplets(spark, sf_dir)) == expected
