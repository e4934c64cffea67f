"""Intermediate tables materialized in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of an iterative job and gives
the planner an accurate size for choosing join strategies. Each application uses a new subdirectory
of ``spark.checkpoint.dir``, which is deleted when the application exits.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from wikiops import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}


def _make_application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        app_dir = f"{checkpoint_dir.rstrip('/')}/wikiops-{uuid4().hex}"
    elif sc.master.partition("[")[0] == "local":
        app_dir = tempfile.mkdtemp(prefix="wikiops-")
    else:
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    fs, hadoop_path = filesystem.get_fs_and_path(spark, app_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return app_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is accessible to all executors until the application exits."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = _make_application_folder(spark)
    return f"{_application_folders[app_id]}/{prefix}-{uuid4().hex}"


class MaterializedTable:
    """A DataFrame written to scratch space, with aggregate metrics observed during the write.

    ``MaterializedTable(links, max_weight=F.max("weight"))`` provides the written `rows`, their
    `count` and ``measures["max_weight"]`` in a single pass.
    """

    def __init__(self, df: DataFrame, **measures: Column):
        spark = df.sparkSession
        observation = Observation()
        measure_cols = [measure.alias(name) for name, measure in measures.items()]
        self.path = new_scratch_path(spark, "table")
        df.observe(observation, count("*").alias("count"), *measure_cols).write.parquet(
            self.path
        )
        self.rows = spark.read.schema(df.schema).parquet(self.path)
        self.measures = observation.get
        self.count = self.measures["count"]

    def discard(self) -> None:
        """Delete this table's files; `rows` cannot be used afterwards."""
        fs, hadoop_path = filesystem.get_fs_and_path(self.rows.sparkSession, self.path)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch space and read it back, so it can be reused without recomputation."""
    return MaterializedTable(df).rows


def read_materialized_tables(tables: list[MaterializedTable]) -> DataFrame:
    """Read materialized tables that share a schema in a single scan, keeping query plans small."""
    first_df = tables[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(table.path for table in tables)
    )
