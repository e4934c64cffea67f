"""Test that executor loss and plan choice don't affect results, and row-wise jobs don't shuffle."""

import pytest

from tests.results import rows
from tests.test_lost_outputs import run_with_shuffle_loss
from wikiops.llm import jobs, tables


@pytest.mark.parametrize("job", [jobs.near_duplicate_classes, jobs.repeated_passages])
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_folder, job):
    def run_job():
        return rows(job(spark, data_folder / "sf0.001"))

    assert run_with_shuffle_loss(spark, run_job) == run_job()


def test_join_annotations_returns_same_rows_above_prefilter_limit(spark, monkeypatch):
    docs = spark.range(100).selectExpr(
        "nullif(id % 50, 7) AS doc_id", "string(id % 75) AS text"
    )
    annotations = docs.filter("text LIKE '%7'").select(
        tables.document_key(), docs.text.alias("note")
    )
    expected = rows(docs.selectExpr("*", "if(text LIKE '%7', text, NULL)"))

    assert rows(tables.join_annotations(docs, annotations)) == expected
    monkeypatch.setattr(tables, "MAX_SIEVED_NOTES", 0)
    assert rows(tables.join_annotations(docs, annotations)) == expected


@pytest.mark.parametrize(
    "job", [jobs.quality_verdicts, jobs.token_round_trips, jobs.token_counts]
)
def test_row_wise_job_uses_single_python_pass_without_shuffle(
    spark, sample, job, capsys
):
    job(spark, sample).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
