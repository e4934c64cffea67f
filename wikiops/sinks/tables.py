"""Parquet tables that support overwrites, appends and upserts.

Every write is safe to retry, and multiple jobs can append or upsert to a table concurrently.
"""

from collections.abc import Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, max_by, struct
from pyspark.sql.types import StructType

from wikiops.operators.ordering import latest_per_key
from wikiops.operators.pruning import bloom_filter, within_range
from wikiops.operators.tuning import broadcast_if_small
from wikiops.sinks.commits import (
    CommitLog,
    Overtaken,
    repeated_if_overtaken,
    create_writer_without_marker,
)

# Number of commits at which a table is compacted into one, to keep reads cheap.
COMPACT_AFTER = 256

# Tombstone column that marks a key as deleted in a keyed table.
REMOVED = "removed"
# Column metadata that identifies the key columns in a keyed table's files.
KEY_METADATA = {"wikiops.key": True}


def _commit() -> Column:
    """Return a column that sorts scanned rows in commit order."""
    return col("_metadata.file_path").alias("_commit")


class Table:
    """A table that supports full overwrites and appends.

    If `schema` is given, reading before the first write returns an empty DataFrame.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.log = CommitLog(spark, path)
        self._schema = schema

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return bool(self.log.live())

    def read(self) -> DataFrame:
        """Return the table's current contents; later writes don't affect the returned DataFrame."""
        return self._current()

    def replace(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Overwrite the table with `df` and return the written data."""
        return self._scan([self._write(df, full=True, partition_by=partition_by)])

    @repeated_if_overtaken
    def append(self, df: DataFrame) -> None:
        """Append `df` without deduplication. The caller must ensure that the rows are new."""
        self._append(df, self.log.newest())

    @repeated_if_overtaken
    def append_new(
        self, df: DataFrame, key: Sequence[str], span: DataFrame | None = None
    ) -> None:
        """Append the rows of `df` whose `key` is not in the table yet. `df` must be unique on `key`.

        Only stored rows within the range of the first key column are read, so that column should
        increase over time. If `df` is expensive to compute, pass a single-column DataFrame that
        covers the range as `span`.
        """
        if latest_commit := self.log.newest():
            span = df.select(key[0]) if span is None else span
            existing_df = within_range(self.read(), key[0], span)
            df = df.join(existing_df, list(key), "left_anti").select(*df.columns)
        self._append(df, latest_commit, ordered_by=key[0])

    def append_events(self, events: DataFrame, key: Sequence[str] = ("rc_id",)) -> None:
        """Drop exact duplicates from `events`, then append them with `append_new`."""
        self.append_new(events.distinct(), key)

    def _append(self, df: DataFrame, after: int, ordered_by: str | None = None) -> None:
        self._write(df, full=False, after=after)
        if len(self.log.live()) >= COMPACT_AFTER:
            current_df = (
                self._current().orderBy(ordered_by) if ordered_by else self._current()
            )
            # On a conflict, the concurrent writer compacts the table instead.
            with suppress(Overtaken):
                self._write(current_df, full=True, after=after + 1)

    def _current(self) -> DataFrame:
        return self._scan(self.log.live())

    def _write(
        self,
        df: DataFrame,
        full: bool,
        partition_by: str | None = None,
        after: int | None = None,
    ) -> str:
        self._schema = self._schema or df.schema
        write_commit = partial(
            create_writer_without_marker(df).parquet, partitionBy=partition_by
        )
        return self.log.commit(write_commit, full, after)

    def _scan(self, paths: list[str]) -> DataFrame:
        if self._schema:
            return self.spark.read.schema(self._schema).parquet(*paths)
        if not paths:
            raise FileNotFoundError(f"No table has been written to {self.log.path}")
        return self.spark.read.parquet(*paths)


class KeyedTable(Table):
    """A merge-on-read table with one row per `key`.

    An upsert writes only the changed rows; reads return the latest committed row for each key. If the
    table has a `REMOVED` column, a row where it is true is a tombstone that deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)

    def read(self, wanted: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key that has not been deleted.

        `wanted` is an optional single-column DataFrame of values for the first key column. It is
        applied as a Bloom filter, so some other keys may still be returned.
        """
        df = self._current(wanted)
        return df.filter(~col(REMOVED)).drop(REMOVED) if REMOVED in df.columns else df

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace the rows of `df`, which must have at most one row per key."""
        self.append(df)

    @repeated_if_overtaken
    def upsert_newer(self, df: DataFrame, version: Sequence[str]) -> None:
        """Upsert the rows whose `version` columns sort after those stored for their key.

        Late-arriving and duplicate rows are therefore ignored and cannot restore a deleted key. A
        null version is older than any other.
        """
        if latest_commit := self.log.newest():
            version_history = self._scan(self.log.live()).select(
                *self.key, *version, _commit()
            )
            candidates = bloom_filter(
                version_history, self.key[0], df.select(self.key[0])
            )
            latest_version = max_by(struct(*version), "_commit").alias("_stored")
            stored_versions = candidates.groupBy(*self.key).agg(latest_version)
            df = (
                df.join(stored_versions, self.key, "left")
                .filter(isnull("_stored") | (struct(*version) > col("_stored")))
                .select(*df.columns)
            )
        self._append(df, latest_commit)

    def _current(self, wanted: DataFrame | None = None) -> DataFrame:
        def prefilter_keys(df: DataFrame) -> DataFrame:
            return df if wanted is None else bloom_filter(df, self.key[0], wanted)

        paths = self.log.live()
        base_df = prefilter_keys(self._scan(paths[:1]))
        if len(paths) <= 1:
            return base_df
        changes = prefilter_keys(self._scan(paths[1:]).select("*", _commit()))
        latest_changes = latest_per_key(changes, self.key, ["_commit"]).drop("_commit")
        unchanged_df = base_df.join(
            broadcast_if_small(changes.select(*self.key)), self.key, "left_anti"
        )
        return unchanged_df.unionByName(latest_changes).select(*base_df.columns)

    def _write(
        self,
        df: DataFrame,
        full: bool,
        partition_by: str | None = None,
        after: int | None = None,
    ) -> str:
        for column in self.key:
            df = df.withMetadata(column, KEY_METADATA)
        return super()._write(df, full, partition_by, after)
