"""Access to a job's output folder."""

import logging
import os
import re
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wikiops import scratch
from wikiops.session import run_concurrently
from wikiops.sinks.documents import Document
from wikiops.sinks.tables import KEY_METADATA, KeyedTable, Table

logger = logging.getLogger(__name__)

Destination = str | os.PathLike | None


class Output:
    """A job's output tables and documents, accessed by name.

    Without a `path`, the job performs a dry run: it executes in full, but writes to scratch space
    that exists only for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, path: Destination = None):
        if path is None:
            path = scratch.new_scratch_path(spark, "output")
            logger.info("No output folder was given; writing to %s", path)
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def folder(self, name: str) -> str:
        """Return the path of a subfolder."""
        return f"{self.path}/{name}"

    def table(self, name: str, schema: StructType | str | None = None) -> Table:
        """Return a table that supports overwrites and appends."""
        return Table(self.spark, self.folder(name), schema)

    def keyed_table(
        self,
        name: str,
        key_columns: Sequence[str],
        schema: StructType | str | None = None,
    ) -> KeyedTable:
        """Return a table that supports upserts on `key_columns`."""
        return KeyedTable(self.spark, self.folder(name), key_columns, schema)

    def read(self, name: str) -> DataFrame:
        """Return the current rows of an output table, detecting whether it is keyed."""
        df = self.table(name).read()
        key_columns = [
            column.name for column in df.schema if column.metadata == KEY_METADATA
        ]
        return (
            self.keyed_table(name, key_columns, df.schema.toDDL()).read()
            if key_columns
            else df
        )

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return the written data by table name."""
        write_tasks = [
            partial(self.table(name).replace, df) for name, df in tables.items()
        ]
        written_dfs = run_concurrently(self.spark, *write_tasks)
        return dict(zip(tables, written_dfs))

    def document(self, name: str) -> Document:
        """Return a text document."""
        return Document(self.spark, self.folder(name))

    def page(self, title: str) -> Document:
        """Return the document that represents the wiki page `title`."""
        escaped_title = re.sub(
            r"[^A-Za-z0-9. ]", lambda match: f"-{ord(match[0]):x}-", title
        )
        return self.document(f"pages/{escaped_title.replace(' ', '_')}")
