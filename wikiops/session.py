"""Helpers for creating a Spark session and running independent tasks on it concurrently."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results; the jobs return the same rows in any session.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows that share a hot key compress well, so partition sizes in bytes understate the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Avoid recompiling the many stages shared between jobs or repeated by graph traversals.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

CONCURRENT_TASKS = 6


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with `SESSION_SETTINGS` and `settings`; spark-submit supplies the rest."""
    builder = SparkSession.builder.appName("wikiops")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to each item in a thread pool, so the resulting Spark jobs run concurrently.

    Results preserve the order of `items`. The threads inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(CONCURRENT_TASKS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent `steps` concurrently, such as writes to different tables."""
    return map_concurrently(spark, lambda step: step(), steps)


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of job metrics from literals, without starting Python workers."""
    records = array(*(struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows))
    typed_records = records.cast(f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(typed_records))
