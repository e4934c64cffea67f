from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.results import document, rows, read_output
from wikiops import filesystem, scratch
from wikiops.sinks import tables
from wikiops.sinks.documents import PageEdit, Text
from wikiops.sinks.output import Output


def create_key_value_df(spark, values_sql):
    return spark.sql(f"SELECT k, string(v) AS v FROM VALUES {values_sql} AS t(k, v)")


def test_failed_write_preserves_existing_data(spark, output):
    table = Output(spark, output).table("t")
    table.replace(create_key_value_df(spark, "(1, 'old')"))

    with pytest.raises(PySparkException):
        table.replace(table.read().selectExpr("k", "string(raise_error(v)) AS v"))
    assert rows(table.read()) == [(1, "old")]

    table.replace(table.read().selectExpr("k", "'new' AS v"))
    assert rows(Output(spark, output).table("t").read()) == [(1, "new")]


def test_unwritten_table_reads_as_empty_only_with_a_schema(spark, output):
    assert rows(Output(spark, output).keyed_table("t", ["k"], "k int").read()) == []
    with pytest.raises(FileNotFoundError):
        Output(spark, output).table("t").read()


def test_append_deduplicates_by_key(spark, output):
    table = Output(spark, output).table("t")
    table.append_events(
        create_key_value_df(spark, "(1, 'a'), (1, 'a'), (5, 'b')"), ["k"]
    )
    table.append_new(create_key_value_df(spark, "(5, 'again'), (3, 'c')"), ["k"])
    assert rows(table.read()) == [(1, "a"), (3, "c"), (5, "b")]


def test_upserts_survive_compaction_and_ignore_older_versions(
    spark, output, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 4)
    table = Output(spark, output).keyed_table("t", ["k"])
    table.replace(create_key_value_df(spark, "(1, NULL), (2, 'm'), (3, 'm')"))
    table.upsert(create_key_value_df(spark, "(3, 'b'), (4, 'z')"))
    table.upsert(create_key_value_df(spark, "(3, 'a')"))
    assert rows(table.read()) == [(1, None), (2, "m"), (3, "a"), (4, "z")]

    table.upsert_newer(
        create_key_value_df(spark, "(1, 'a'), (2, 'a'), (3, 'c'), (5, 'a')"), ["v"]
    )

    assert rows(table.read()) == [(1, "a"), (2, "m"), (3, "c"), (4, "z"), (5, "a")]
    assert len(table.log.live()) == 1


def test_deleted_key_stays_deleted_after_compaction(spark, output, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 3)
    table = Output(spark, output).keyed_table("t", ["k"])
    for batch in (
        "(1, 'a'), (2, 'a')",
        "(1, 'gone')",
        "(3, 'a')",
        "(1, 'b'), (2, 'b')",
    ):
        table.upsert_newer(
            create_key_value_df(spark, batch).selectExpr("*", "v = 'gone' AS removed"),
            ["v"],
        )

    assert rows(read_output(spark, output, "t")) == [(2, "b"), (3, "a")]


def test_document_preserves_line_order_across_part_files(spark, output, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    page = Output(spark, output).document("page")

    lines_df = spark.range(999, -1, -1).selectExpr(
        "id AS line_no", "concat('é', id) AS line"
    )
    page.replace(Text(lines_df), PageEdit("Numbers", "Count"))

    assert len(page.parts()) > 1
    assert document(spark, output, "page") == "\n".join(f"é{n}" for n in range(1000))


def test_scratch_tables_use_checkpoint_dir_and_are_discarded_independently(spark):
    first = scratch.MaterializedTable(spark.range(3))
    second = scratch.MaterializedTable(spark.range(0))

    second.discard()

    checkpoint_dir = spark.conf.get(
        scratch.CHECKPOINT_SETTING, spark.sparkContext.getCheckpointDir()
    )
    assert first.path.startswith(checkpoint_dir)
    assert not filesystem.exists(spark, second.path)
    assert (first.count, second.count, first.rows.count()) == (3, 0, 3)


def test_scratch_path_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(
        applicationId="other", master="yarn", getCheckpointDir=lambda: None
    )
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_scratch_path(cluster_session, "table")
