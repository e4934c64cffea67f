"""Test replica reads against in-memory Derby databases embedded in the Spark JVM."""

from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.results import rows, values
from tests.wiki_builder import at
from wikiops.plans.review.new_pages import patrol_redirects
from wikiops.sources.replica import SETTING_PREFIX, Database, scan_table
from wikiops.sources.schemas import REPLICA_SCHEMAS, SchemaError

BINARY_SQL_TYPE = "VARCHAR(255) FOR BIT DATA"
COLUMN_TYPES = {
    "bigint": "BIGINT",
    "int": "SMALLINT",
    "string": BINARY_SQL_TYPE,
    "timestamp": BINARY_SQL_TYPE,
}


def literal(value):
    if isinstance(value, str | bytes):
        return f"X'{(value.encode() if isinstance(value, str) else value).hex()}'"
    return "NULL" if value is None else str(value)


class Replica:
    def __init__(self, spark):
        java = spark.sparkContext._jvm.java
        null_stream_method = "java.io.OutputStream.nullOutputStream"
        java.lang.System.setProperty("derby.stream.error.method", null_stream_method)
        self.url = f"jdbc:derby:memory:{uuid4().hex}"
        connection = java.sql.DriverManager.getConnection(f"{self.url};create=true")
        self.execute = connection.createStatement().execute

    def create(self, table, data, name=None):
        fields = REPLICA_SCHEMAS[table]
        columns = ", ".join(
            f"{f.name} {COLUMN_TYPES[f.dataType.simpleString()]}" for f in fields
        )
        self.execute(f"CREATE TABLE {name or table} ({columns})")
        if data:
            values_sql = ", ".join(f"({', '.join(map(literal, row))})" for row in data)
            self.execute(f"INSERT INTO {name or table} VALUES {values_sql}")


@pytest.mark.parametrize("connections", [1, 4])
def test_sparse_ids_are_read_once_into_balanced_partitions(spark, connections):
    ids = [-(2**63) + 1, *range(150), *range(10**12, 10**12 + 490, 10), 2**63 - 1]
    replica = Replica(spark)
    replica.create("actor", [(actor_id, None, "x") for actor_id in [None, *ids]])

    actors_df = scan_table(
        spark, Database(replica.url, connections=connections), "actor"
    )

    assert values(actors_df, "actor_id") == [None, *ids]
    partition_sizes = values(actors_df.groupBy(spark_partition_id()).count(), "count")
    assert (
        len(partition_sizes) == connections
        and max(partition_sizes) <= 1.5 * len(ids) / connections
    )


def test_columns_are_validated_against_declared_schema(spark):
    replica = Replica(spark)
    replica.execute("CREATE TABLE actor (actor_id BIGINT, actor_name DOUBLE)")
    with pytest.raises(
        SchemaError, match="actor_user is missing; column actor_name is double"
    ):
        scan_table(spark, Database(replica.url), "actor")


def test_missing_setting_error_includes_config_key(spark):
    with pytest.raises(ValueError, match=f"{SETTING_PREFIX}.local.url"):
        Database.configured(spark, "local")
