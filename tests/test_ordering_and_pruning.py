import random

import pytest
from pyspark.sql.functions import col, desc

from tests.results import rows, values
from wikiops.operators import pruning
from wikiops.operators.lookups import flag_listed, shared_items
from wikiops.operators.ordering import latest_per_key, number_rows, with_preceding
from wikiops.operators.pruning import (
    near_ids,
    bloom_filter,
    prefilter_by_ids,
    within_range,
)


def test_row_numbers_are_consecutive_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5000).selectExpr("if(id % 3 = 0, 7, id % 11) AS score", "id")

    numbered_df = number_rows(df, [desc("score"), "id"])

    sorted_rows = sorted(rows(df), key=lambda row: (-row[0], row[1]))
    assert rows(numbered_df) == [
        (pos, *row) for pos, row in enumerate(sorted_rows, start=1)
    ]
    assert len(numbered_df.inputFiles()) == 8


@pytest.mark.parametrize("block_rows", [1, 7, 10_000])
def test_preceding_values_propagate_across_blocks(spark, block_rows):
    rng = random.Random(block_rows)
    serials = sorted(rng.sample(range(-300, 300), 250))
    data = [(rng.choice("aaab"), n, n if rng.random() < 0.2 else None) for n in serials]
    expected, last_value_by_key = [], {}
    for key, serial, value in data:
        expected.append((serial, last_value_by_key.get(key)))
        if value is not None:
            last_value_by_key[key] = value

    df = spark.createDataFrame(data, "key string, serial long, value long")
    result_df = with_preceding(
        df, ["key"], col("serial"), col("value"), "before", block_rows
    )

    assert rows(result_df, "serial", "before") == expected


def test_latest_per_key_preserves_nulls(spark):
    df = spark.sql(
        "VALUES (1, 1, 9, 'old'), (1, 2, 0, 'tie'), (1, 2, 1, NULL) AS t(k, a, b, v)"
    )
    assert rows(latest_per_key(df, ["k"], ["a", "b"])) == [(1, 2, 1, None)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(-50_000, 50_000, 10)
    matches = values(
        bloom_filter(spark.range(-50_000, 50_000), "id", ids_df.union(ids_df)), "id"
    )
    assert set(matches) >= set(range(-50_000, 50_000, 10))
    assert len(matches) < 10_010


def test_pruning_with_empty_id_set_returns_no_rows(spark):
    assert bloom_filter(spark.range(9), "id", spark.range(0)).isEmpty()
    assert near_ids(spark.range(9), "id", spark.range(0)).isEmpty()
    assert within_range(spark.range(9), "id", spark.range(0)).isEmpty()
    assert values(within_range(spark.range(9), "id", spark.range(3, 6, 2)), "id") == [
        3,
        4,
        5,
    ]


def test_distant_ids_use_separate_ranges(spark):
    df = spark.range(-1_000_000, 3_000_000)
    few_ids = spark.sql("VALUES (-999999), (NULL), (2999990), (2999992)")
    assert values(near_ids(df, "id", few_ids), "id") == [
        -999_999,
        2_999_990,
        2_999_991,
        2_999_992,
    ]

    many_ids = spark.range(-1_000_000, 3_000_000, 20_000)
    assert many_ids.join(near_ids(df, "id", many_ids), "id", "left_anti").isEmpty()


def test_flag_listed_does_not_duplicate_rows(spark):
    users_df = spark.sql("VALUES ('Ada'), ('ada'), (NULL) AS t(name)")
    lookup_df = spark.sql("VALUES ('Ada'), ('Ada'), (NULL)")
    flagged_df = flag_listed(users_df, "name", lookup_df, "listed")
    assert rows(flagged_df) == [(None, False), ("Ada", True), ("ada", False)]


def test_shared_items_returns_intersection_regardless_of_smaller_side(spark):
    rng = random.Random(9)
    left = {owner: set(rng.sample(range(12), owner)) for owner in range(12)}
    right = {owner: set(rng.sample(range(12), 6)) for owner in "abc"}
    pairs = rng.sample(
        [(left_key, right_key) for left_key in left for right_key in right], 25
    )

    def to_df(sets):
        return spark.createDataFrame(
            [(owner, item) for owner in sets for item in sets[owner]]
        )

    shared_df = shared_items(spark.createDataFrame(pairs), to_df(left), to_df(right))

    assert rows(shared_df) == sorted(
        (a, b, item) for a, b in pairs for item in left[a] & right[b]
    )


def test_prefilter_splits_ids_by_range_to_avoid_bloom_filter_saturation(
    spark, monkeypatch
):
    monkeypatch.setattr(pruning, "SIEVE_ADDRESS_BITS", 3)
    df = spark.range(100_000)
    ids_df = spark.range(0, 100_000, 100)

    assert bloom_filter(df, "id", ids_df).count() > 40_000
    matches = values(prefilter_by_ids(df, "id", ids_df), "id")
    assert set(range(0, 100_000, 100)) <= set(matches)
    assert len(set(matches)) == len(matches) < 2500
