import pytest

from tests.results import rows, read_written_text, values
from wikiops.conventions import DRAFT
from wikiops.plans.maintenance import JobsFailed
from wikiops.plans.publishing import publish_reports_and_logs
from wikiops.plans.reports.ranked import linked_orphans
from wikiops.sinks.documents import PageEdit
from wikiops.sinks.output import Output


def test_pages_are_saved_with_exact_content_and_summary(spark, wiki, output):
    ada, _ = wiki.editor("Zoë")
    first_id = wiki.redirect("As", "A", ada)
    second_id = wiki.redirect("B", "b", ada)
    wiki.page("Oak", namespace=DRAFT, categories=["Trees"])

    published_df = publish_reports_and_logs(spark, wiki.write(), output)

    job_output = Output(spark, output)
    assert read_written_text(
        job_output.page("User:Maintenance bot/Redirects.json")
    ) == (
        f'[{{"pageid":{first_id},"title":"As","target":"A","user":"Zoë","reason":"Rule C"}},'
        f'{{"pageid":{second_id},"title":"B","target":"b","user":"Zoë","reason":"Rule B"}}]'
    )
    assert (
        read_written_text(job_output.page("User:Maintenance bot/Unreviewed.json"))
        == "[]"
    )
    report = job_output.page("Project:Database reports/Polluted categories (2)")
    assert read_written_text(report).endswith("|-\n| [[:Category:Trees]] || 1\n|}")
    assert report.edit().summary == "Task 28: Update database report"
    assert values(published_df, "entries") == [0, 0, 0, 0, 1, 2]
    for title, summary, size in rows(
        published_df, "target_page", "summary", "text_bytes"
    ):
        assert job_output.page(title).edit() == PageEdit(title, summary, minor=False)
        assert len(read_written_text(job_output.page(title)).encode()) == size


def test_failed_document_does_not_block_other_documents(spark, wiki, output):
    del wiki.tables["pagelinks"]

    with pytest.raises(JobsFailed, match="linked_orphans failed") as exc_info:
        publish_reports_and_logs(spark, wiki.write(), output, log_pages="Logs/")

    assert exc_info.value.summary.count() == 5
    assert read_written_text(Output(spark, output).page("Logs/Redirects.json")) == "[]"


def test_standalone_report_records_target_page(spark, empty, output):
    linked_orphans(spark, empty, output, target_page="Project:Orphans")
    page_edit = Output(spark, output).document("linked_orphans").edit()
    assert page_edit == PageEdit("Project:Orphans", "Task 55: Update database report")
