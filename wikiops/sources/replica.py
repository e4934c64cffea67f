"""Read wiki tables from database replicas over JDBC, in balanced partitions by id range."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, make_valid_utf8, try_to_timestamp
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from wikiops.sources.schemas import REPLICA_SCHEMAS, validate_schema

SETTING_PREFIX = "spark.wikiops.replica"
READ_OPTIONS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}

# An id range with too many rows is recursively split into this many buckets.
BUCKETS_PER_RANGE = 64


@dataclass(frozen=True)
class Database:
    """JDBC settings for one database, including its connection limit and table name overrides."""

    url: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    table_names: dict[str, str] = field(default_factory=dict)

    @classmethod
    def configured(cls, spark: SparkSession, name: str) -> "Database":
        """Build a `Database` from the ``spark.wikiops.replica.<name>.*`` settings.

        ``url`` is required. ``user``, ``password``, ``driver``, ``connections`` and
        ``table.<table>`` (which overrides a table's name in the database) are optional.
        """

        def read_settings(keys: Iterable[str], group: str = "") -> dict[str, str]:
            prefix = f"{SETTING_PREFIX}.{name}.{group}"
            values = {key: spark.conf.get(prefix + key, None) for key in keys}
            return {key: value for key, value in values.items() if value is not None}

        settings = read_settings(["url", "user", "password", "driver", "connections"])
        if "url" not in settings:
            raise ValueError(
                f"Set {SETTING_PREFIX}.{name}.url to the {name} database's JDBC URL"
            )
        url = settings.pop("url")
        connections = int(settings.pop("connections", cls.connections))
        return cls(url, settings, connections, read_settings(REPLICA_SCHEMAS, "table."))

    def read(
        self, spark: SparkSession, relation: str, predicates: list[str] | None = None
    ) -> DataFrame:
        """Read a table or an aliased subquery, with one partition per predicate."""
        properties = {**READ_OPTIONS, **self.properties}
        return spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=properties
        )


class IdRange(NamedTuple):
    """An inclusive id range and its row count. Both `first` and `last` exist in the table."""

    first: int
    last: int
    rows: int


def scan_table(spark: SparkSession, database: Database, table: str) -> DataFrame:
    """Read a replica table and convert it to its declared schema.

    Replicas store names as bytes, which are decoded as UTF-8 with U+FFFD replacing invalid sequences.
    Timestamps are stored in UTC, usually in the 14-digit ``yyyyMMddHHmmss`` format.
    """
    schema = REPLICA_SCHEMAS[table]
    relation = database.table_names.get(table, table)
    key = schema.names[0]
    unpartitioned_df = database.read(spark, relation)
    db_fields = {column.name.lower(): column for column in unpartitioned_df.schema}
    decoded_columns = [
        _decode_column(db_fields[column.name], column)
        for column in schema
        if column.name in db_fields
    ]
    validate_schema(table, unpartitioned_df.select(decoded_columns).schema, schema)
    bounds = _compute_partition_bounds(spark, database, relation, key)
    return database.read(
        spark, relation, _build_partition_predicates(key, bounds)
    ).select(decoded_columns)


def _decode_column(db_field: StructField, target_field: StructField) -> Column:
    """Convert a database column to its declared type if compatible; otherwise keep its source type."""
    column = col(db_field.name)
    source_type = db_field.dataType
    target_type = target_field.dataType
    is_integral = isinstance(source_type, IntegralType | BooleanType) or (
        isinstance(source_type, DecimalType) and source_type.scale == 0
    )
    if isinstance(target_type, StringType) and isinstance(source_type, BinaryType):
        column = make_valid_utf8(column.cast(target_type))
    elif isinstance(target_type, TimestampType) and isinstance(source_type, BinaryType):
        utc_string = concat(column.cast("string"), lit("Z"))
        column = try_to_timestamp(utc_string, lit("yyyyMMddHHmmssX"))
    elif isinstance(target_type, TimestampType) and isinstance(
        source_type, TimestampNTZType
    ):
        column = concat(column.cast("string"), lit("Z")).cast(target_type)
    elif isinstance(target_type, IntegralType) and is_integral:
        column = column.cast(target_type)
    return column.alias(target_field.name, metadata={})


def _compute_partition_bounds(
    spark: SparkSession, database: Database, relation: str, key: str
) -> list[int]:
    """Return partition boundary ids that give each connection roughly the same number of rows.

    Ids are too sparse and skewed for equal-width ranges. Instead, the database counts rows per range,
    which it can do from the index, and ranges with too many rows are split recursively.
    """

    def count_by_bucket(
        bucket_expr: str = "0", condition: str = "1 = 1"
    ) -> list[IdRange]:
        subquery = f"SELECT {key} AS id, {bucket_expr} AS cell FROM {relation} WHERE {condition}"
        query = f"SELECT MIN(id) AS lo, MAX(id) AS hi, COUNT(id) AS n FROM ({subquery}) i GROUP BY cell"
        buckets = database.read(spark, f"({query}) cells").collect()
        return sorted(
            IdRange(*map(int, bucket)) for bucket in buckets if bucket[0] is not None
        )

    def split_range(id_range: IdRange) -> Iterator[IdRange]:
        if id_range.rows <= rows_per_partition / 2 or id_range.first == id_range.last:
            yield id_range
            return
        width = (id_range.last - id_range.first) // BUCKETS_PER_RANGE + 1
        bucket_bounds = enumerate(
            range(id_range.first + width, id_range.last + 1, width)
        )
        cases = " ".join(
            f"WHEN {key} < {bound} THEN {index}" for index, bound in bucket_bounds
        )
        for bucket in count_by_bucket(
            f"CASE {cases} ELSE -1 END",
            f"{key} BETWEEN {id_range.first} AND {id_range.last}",
        ):
            yield from split_range(bucket)

    if database.connections == 1 or not (table_stats := count_by_bucket()):
        return []
    rows_per_partition = table_stats[0].rows / database.connections
    bounds, cumulative_rows = [], 0
    for id_range in split_range(table_stats[0]):
        if cumulative_rows >= rows_per_partition * (len(bounds) + 1):
            bounds.append(id_range.first)
        cumulative_rows += id_range.rows
    return bounds


def _build_partition_predicates(key: str, bounds: list[int]) -> list[str] | None:
    """Build disjoint predicates that cover every row, even those added after `bounds` was computed."""
    if not bounds:
        return None
    range_predicates = [
        f"{key} >= {start} AND {key} < {end}" for start, end in pairwise(bounds)
    ]
    return [
        f"{key} < {bounds[0]} OR {key} IS NULL",
        *range_predicates,
        f"{key} >= {bounds[-1]}",
    ]
