"""Salted joins for heavily skewed join keys, such as the digest of a common footer."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, explode, lit, pmod, sequence

from wikiops.llm.tables import temp_column_name
from wikiops.operators.tuning import MAX_BROADCAST_KEYS, prepare_for_skew_join
from wikiops.scratch import MaterializedTable

# Keys with at most this many rows are never worth salting.
MIN_ROWS_PER_SALT = 10_000

# Maximum number of rows that `look_up` broadcasts, assuming up to a few hundred bytes per row.
MAX_BROADCAST_ENTRIES = 200_000


class HotKeys:
    """Join keys with too many rows for one task, and the number of salt buckets for each.

    `counts_df` holds the key columns followed by a row count; the counts sum to at most `total`.
    A hot key accounts for more than 1 / `MAX_BROADCAST_KEYS` of those rows, so there are fewer than
    `MAX_BROADCAST_KEYS` hot keys regardless of table size.
    """

    def __init__(self, counts_df: DataFrame, total: int | None):
        *self.key, count_col = counts_df.columns
        self._salts = temp_column_name()
        rows_per_salt = max(MIN_ROWS_PER_SALT, ceil((total or 0) / MAX_BROADCAST_KEYS))
        n_salts = F.ceil(col(count_col) / rows_per_salt).cast("int").alias(self._salts)
        self._hot = MaterializedTable(
            counts_df.filter(col(count_col) > rows_per_salt).select(*self.key, n_salts)
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, salt_by: Column, how: str
    ) -> DataFrame:
        """Join `df` to `lookup_df` on the join key; `how` is inner, left or left_semi.

        Rows with a hot key are salted by hashing `salt_by`, a column that distinguishes them. The
        matching rows of `lookup_df` are replicated per salt, so the result equals an unsalted join.
        """
        if not self._hot.count:
            return df.join(prepare_for_skew_join(lookup_df), self.key, how)
        salt_col = temp_column_name()
        n_salts = coalesce(self._salts, lit(1))

        def add_salt(input_df: DataFrame, salt_expr: Column) -> DataFrame:
            joined_df = input_df.join(broadcast(self._hot.rows), self.key, "left")
            return joined_df.withColumn(salt_col, salt_expr).drop(self._salts)

        salted_df = add_salt(df, pmod(F.hash(salt_by), n_salts))
        replicated_df = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
        return salted_df.join(replicated_df, [*self.key, salt_col], how).drop(salt_col)


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    entries: int,
    key: Sequence[str],
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df`, which is known to have at most `entries` rows.

    Small lookup tables are broadcast. Otherwise, `df` is counted by `key` and salted via `HotKeys`.
    """
    if entries <= MAX_BROADCAST_ENTRIES:
        return df.join(broadcast(lookup_df), list(key), how)
    frequent_keys_df = df.groupBy(*key).count().filter(col("count") > MIN_ROWS_PER_SALT)
    counts = MaterializedTable(frequent_keys_df, total=F.sum("count"))
    return HotKeys(counts.rows, counts.measures["total"]).join(
        df, lookup_df, salt_by, how
    )
