"""Membership lookups where both sides of the join may be large and have hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, isnotnull, lit

from wikiops.operators.tuning import prepare_for_skew_join


def keep_listed(rows: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """Keep the rows whose `key` occurs in the single column of `listed`."""
    lookup = prepare_for_skew_join(listed.toDF(key).distinct())
    return rows.join(lookup, key, "left_semi").select(*rows.columns)


def flag_listed(rows: DataFrame, key: str, listed: DataFrame, name: str) -> DataFrame:
    """Add a boolean column `name` indicating whether `key` is in the single column of `listed`.

    Duplicates in `listed` don't multiply rows, and null keys are flagged false.
    """
    lookup = prepare_for_skew_join(listed.toDF(key).distinct()).withColumn(
        name, lit(True)
    )
    return rows.join(lookup, key, "left").select(
        *rows.columns, isnotnull(name).alias(name)
    )


def shared_items(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row per pair of owners in `pairs` and ``item`` that they have in common.

    `left` and `right` contain distinct (owner, item) rows for the first and second of the two
    columns in `pairs`. Each pair is joined to the side with fewer items and then semi-joined to the
    other, which avoids fanning out a large item set for every pair that its owner is in.
    """
    owner_cols = ["left_owner", "right_owner"]
    item_dfs = [
        prepare_for_skew_join(df.toDF(owner_col, "item"))
        for df, owner_col in zip((left, right), owner_cols)
    ]
    pair_counts = pairs.toDF(*owner_cols)
    for item_df, owner_col in zip(item_dfs, owner_cols):
        counts = item_df.groupBy(owner_col).agg(count("*").alias(f"{owner_col}_items"))
        pair_counts = prepare_for_skew_join(
            pair_counts.join(prepare_for_skew_join(counts), owner_col)
        )
    smaller_side = expr("if(left_owner_items <= right_owner_items, 0, 1)")

    def intersect_from(side: int) -> DataFrame:
        candidates = pair_counts.filter(smaller_side == side).join(
            item_dfs[side], owner_cols[side]
        )
        matched = candidates.join(
            item_dfs[1 - side], [owner_cols[1 - side], "item"], "left_semi"
        )
        return matched.select(*owner_cols, "item")

    return intersect_from(0).union(intersect_from(1)).toDF(*pairs.columns, "item")
