"""Helpers for collecting and normalizing job results for test assertions."""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wikiops.sinks.documents import Document
from wikiops.sinks.output import Output
from wikiops.sources.schemas import SCHEMAS
from wikiops.specifications import build_specification_query


def count_rows(table: pa.Table) -> Counter:
    """Count the occurrences of each distinct row, rounding floats to nine decimal places."""
    columns = [
        [
            round(value, 9) if isinstance(value, float) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]
    return Counter(zip(*columns))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first, optionally selecting only `columns`."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        count_rows(table).elements(), key=lambda row: [(v is not None, v) for v in row]
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def apply_to_texts(
    spark: SparkSession, transform: Callable[[Column], Column], texts: Sequence
) -> list:
    """Apply a column function to each of `texts`."""
    texts_df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return texts_df.select(transform(col("text"))).toArrow().column(0).to_pylist()


def run_reference_sql(source_dir: Path, name: str) -> pa.Table:
    """Run the reference query `name` in DuckDB against the wiki tables in `source_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            conn.read_parquet(str(source_dir / f"{table}.parquet")).create_view(table)
        return conn.sql(build_specification_query(name)).to_arrow_table()


@contextmanager
def started_early(
    request, work: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit `work` to a thread pool for the ``name`` of each selected test in the module.

    Jobs run concurrently because a single job on a small wiki leaves most cores idle.
    """
    module_tests = [item for item in request.session.items if item.path == request.path]
    names = [
        item.callspec.params["name"]
        for item in module_tests
        if "name" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {name: pool.submit(work, name) for name in dict.fromkeys(names)}
    finally:
        pool.shutdown(cancel_futures=True)


def read_output(spark: SparkSession, output: Path, name: str) -> DataFrame:
    return Output(spark, output).read(name)


def read_written_text(doc: Document) -> str:
    files = (Path(unquote(urlparse(part).path)) for part in doc.parts())
    return b"".join(file.read_bytes() for file in files).decode()


def document(spark: SparkSession, output: Path, name: str) -> str:
    return read_written_text(Output(spark, output).document(name))
