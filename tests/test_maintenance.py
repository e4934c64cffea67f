import inspect
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.results import rows, read_output, values
from tests.wiki_builder import write_table
from wikiops import cli
from wikiops.catalog import JOBS
from wikiops.conventions import PROJECT, SANDBOX
from wikiops.plans.maintenance import JobsFailed, run_maintenance_jobs
from wikiops.session import map_concurrently
from wikiops.sources.schemas import SchemaError


def test_unknown_job_is_rejected_before_any_job_runs(spark, awkward, output):
    with pytest.raises(ValueError, match="Unknown job tidy_up"):
        run_maintenance_jobs(spark, awkward, output, jobs=["linked_orphans", "tidy_up"])
    assert not output.exists()


def test_restart_reruns_failed_job_and_skips_completed_job(spark, wiki, output):
    wiki.page(SANDBOX, "scribbles", PROJECT)
    wiki.subscribe("Ada", '[["2024-01-15", "hi"]]')
    opt_ins = wiki.tables.pop("templatelinks")
    jobs = ["send_due_reminders", "reset_sandbox_pages"]

    with pytest.raises(
        JobsFailed, match="reminders failed: Table templatelinks"
    ) as exc_info:
        run_maintenance_jobs(spark, wiki.write(), output, jobs=jobs)
    assert rows(exc_info.value.summary) == [("reset_sandbox_pages", "edits", 1, 1)]
    completed_job_paths = sorted((output / "reset_sandbox_pages").rglob("*"))

    write_table(wiki.folder / "templatelinks.parquet", "templatelinks", opt_ins)
    assert rows(run_maintenance_jobs(spark, wiki.folder, output, jobs=jobs)) == [
        ("reset_sandbox_pages", "edits", 1, 1),
        ("send_due_reminders", "messages", 1, 1),
    ]
    assert sorted((output / "reset_sandbox_pages").rglob("*")) == completed_job_paths
    assert values(
        read_output(spark, output / "send_due_reminders", "messages"), "reminder"
    ) == ["hi"]


def test_dry_runs_write_no_output(spark, awkward, output):
    jobs = [
        job for job in JOBS.values() if "dry_run" in inspect.signature(job).parameters
    ]

    def count_dry_run_rows(job):
        return job(spark, awkward, output, dry_run=True).count()

    counts = map_concurrently(spark, count_dry_run_rows, jobs)
    assert all(counts)
    assert not output.exists()


def test_cli_default_dates_are_relative_to_today():
    parse = cli.build_parser(today=date(2030, 6, 10)).parse_args
    assert parse(["send_due_reminders", "--source", "x"]).run_date == date(2030, 6, 10)
    options = parse(
        ["backfill_missed_reminders", "--source", "x", "--first-run", "2030-06-01"]
    )
    assert (options.first_run, options.last_run) == (date(2030, 6, 1), date(2030, 6, 9))


def test_cli_saves_results_and_exits_nonzero_on_failure(
    spark, wiki, output, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    wiki.page("Oak", categories=["Trees"])
    del wiki.tables["pagelinks"]
    path_args = ["--source", str(wiki.write()), "--output", str(output)]

    assert cli.main(["category_sizes", *path_args]) == 0
    assert "Trees" in capsys.readouterr().out
    assert values(read_output(spark, output, "category_sizes"), "members") == [1]
    assert (
        cli.main(["run_maintenance_jobs", *path_args, "--jobs", "linked_orphans"]) == 1
    )


def test_cli_rejects_table_with_missing_column(spark, wiki, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    source = wiki.write()
    pq.write_table(pa.table({"ug_user": [1]}), source / "user_groups.parquet")

    with pytest.raises(SchemaError, match="ug_group is missing"):
        cli.main(
            [
                "unreview_unearned_autopatrols",
                f"--source={source}",
                f"--output={output}",
            ]
        )
    assert not output.exists()


def test_dry_run_prints_all_rows_or_reports_omitted_count(
    spark, wiki, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    for i in range(30):
        wiki.page(f"{SANDBOX}/{i}", "scribbles", PROJECT)
    command = ["reset_sandbox_pages", "--source", str(wiki.write()), "--dry-run"]

    cli.main(command)
    assert capsys.readouterr().out.count("old_text: scribbles") == 30
    cli.main([*command, "--show", "4"])
    stdout = capsys.readouterr().out
    assert stdout.count("old_text: scribbles") == 4 and "26 more, not shown" in stdout
