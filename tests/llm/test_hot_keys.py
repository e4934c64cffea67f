"""Test that salting distributes a hot key's rows across tasks without changing results."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from wikiops.llm import hot_keys
from wikiops.llm.hot_keys import HotKeys
from wikiops.llm.line_dedup import deduplicate_units
from wikiops.llm.sharding import assign_shards
from wikiops.llm.suffix_dedup import find_repeats

ROWS = 900


@pytest.fixture
def small_salts(monkeypatch):
    monkeypatch.setattr(hot_keys, "MIN_ROWS_PER_SALT", 5)
    monkeypatch.setattr(hot_keys, "MAX_BROADCAST_ENTRIES", 0)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where two thirds of the keys are 0, some are 1 or null, and the rest are unique."""
    key_expr = "CASE WHEN id % 3 > 0 THEN 0 WHEN id < 90 THEN 1 WHEN id > 150 THEN id END AS key"
    return spark.range(ROWS).selectExpr("id", key_expr)


@pytest.fixture
def lookup(spark):
    return spark.range(0, ROWS, 2).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(small_salts, skewed, lookup, how):
    joined_df = HotKeys(skewed.groupBy("key").count(), ROWS).join(
        skewed, lookup, col("id"), how
    )
    expected_df = skewed.join(lookup, "key", how)

    assert joined_df.columns == expected_df.columns
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())


def test_hot_key_is_split_without_adaptive_execution(
    small_salts, settings, skewed, lookup
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    joined_df = HotKeys(skewed.groupBy("key").count(), ROWS).join(
        skewed, lookup, col("id"), "left"
    )
    rows_per_task = Counter(
        row.task for row in joined_df.withColumn("task", spark_partition_id()).collect()
    )

    assert rows_per_task.total() == ROWS
    assert max(rows_per_task.values()) < ROWS / 4


def test_broadcast_key_count_stays_within_limit(
    small_salts, monkeypatch, saved_tables, spark
):
    monkeypatch.setattr(hot_keys, "MAX_BROADCAST_KEYS", 10)
    HotKeys(
        spark.range(101).selectExpr("id AS key", "if(id = 0, 5000, 100) AS rows"),
        15_000,
    )

    assert [count for _, count in saved_tables] == [1]


@pytest.fixture
def footed(spark):
    """Return 40 synthetic documents, each with a unique first line and a shared footer."""
    footer = "".join(Random(1).choices("abcdefgh", k=300))
    rows = [(doc_id, f"{chr(0x4E00 + doc_id)}\n{footer}") for doc_id in range(40)]
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def collect_spans_by_id(df):
    return {row.doc_id: list(map(tuple, row.removed_spans)) for row in df.collect()}


def test_hot_line_is_kept_only_in_first_document(small_salts, footed):
    expected = {0: []} | dict.fromkeys(range(1, 40), [(4, 304)])

    assert collect_spans_by_id(deduplicate_units(footed)) == expected


def test_hot_passage_is_removed_from_every_document(small_salts, footed):
    assert collect_spans_by_id(find_repeats(footed)) == dict.fromkeys(
        range(40), [(3, 304)]
    )


def test_small_group_stays_in_one_shard_when_salted(small_salts, skewed):
    size = when(col("key") == 1, 1).otherwise(100)
    docs = skewed.toDF("doc_id", "key")
    sharded_rows = assign_shards(docs, size, ["doc_id"], col("key"), 2).collect()

    assert sorted(row.doc_id for row in sharded_rows) == list(range(ROWS))
    assert len({row.shard for row in sharded_rows if row.key == 1}) == 1
    assert {row.shard for row in sharded_rows if row.key == 0} == {0, 1}
