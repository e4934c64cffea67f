"""Performance tuning helpers that change the execution plan without affecting results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, explode

# Maximum number of keys to broadcast to avoid shuffling a wide table.
MAX_BROADCAST_KEYS = 1_000_000

_MAX_COALESCE_PARTITIONS = 2**30


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is computed once per row, even if it is then filtered on.

    With `withColumn`, predicate pushdown would evaluate the expensive expression again in the
    filter. The optimizer cannot push that filter below a generator.
    """
    return df.select("*", explode(array(expr)).alias(name))


def prepare_for_skew_join(lookup: DataFrame) -> DataFrame:
    """Prepare the result of an aggregation or join for a join with potentially skewed data.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, which isn't the case for a side already partitioned by the join key. This `coalesce`
    merges no partitions, but makes Spark ignore the existing partitioning. By default, Spark also
    skips skew handling if the next step relies on the join's output partitioning; in that case,
    apply this function to the join result.
    """
    return lookup.coalesce(_MAX_COALESCE_PARTITIONS)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count `keys` and add a broadcast hint unless the count exceeds `MAX_BROADCAST_KEYS`."""
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys
