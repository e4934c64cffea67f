"""Tests that final streaming results are independent of input batching, ordering and replay."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_wiki import build_edge_case_wiki
from tests.results import (
    rows,
    run_reference_sql,
    started_early,
    read_output,
    count_rows,
)
from tests.wiki_builder import at, write_table
from wikiops.catalog import JOBS
from wikiops.conventions import PROJECT, SANDBOX
from wikiops.sinks.tables import KeyedTable
from wikiops.streaming.edits import stream_sandbox_resets
from wikiops.streaming.pending import stream_pending_accepts, stream_pending_spells
from wikiops.streaming.reverts import stream_quick_reverts

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
LOG_TABLES = ("pending_changes", "recentchanges")


def write_input_file(input_dir, table, records):
    """Add a file to a table atomically by writing to a hidden path and then renaming it."""
    temp_path = input_dir / f"{table}.parquet" / "_unfinished"
    write_table(temp_path, table, records)
    temp_path.rename(temp_path.with_name(f"{time.monotonic_ns()}.parquet"))


def remove_last_commit(output):
    """Delete the last checkpoint commit to simulate a crash between a batch's writes and commit."""
    commits_dir = output / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def shuffled(tmp_path_factory):
    wiki = build_edge_case_wiki(tmp_path_factory.mktemp("shuffled"), seed=2)
    wiki.write()
    return wiki


@pytest.fixture(scope="module")
def final_results(request, spark, shuffled, tmp_path_factory):
    def run_in_batches(name, job_dir):
        input_dir = job_dir / "inbox"
        output = job_dir / "output"
        for batch_index in range(3):
            for table in LOG_TABLES:
                write_input_file(
                    input_dir, table, shuffled.tables[table][batch_index::3]
                )
            if batch_index == 2:
                remove_last_commit(output)
            result_df = JOBS[name](spark, [input_dir, shuffled.folder], output)
        return result_df.toArrow()

    job_dirs = {name: tmp_path_factory.mktemp(name) for name in STREAMING_JOBS}
    with started_early(
        request, lambda name: run_in_batches(name, job_dirs[name])
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_late_duplicate_and_replayed_events_do_not_change_results(
    final_results, shuffled, name
):
    result = final_results[name].result()
    assert count_rows(result) == count_rows(run_reference_sql(shuffled.folder, name))
    assert result.num_rows


def test_late_poll_merges_two_pending_intervals(spark, output, tmp_path):
    def process_polls(*minutes):
        polls = [(1, 2, 3 + minute // 60, 0, at(minutes=minute)) for minute in minutes]
        write_input_file(tmp_path, "pending_changes", polls)
        return rows(stream_pending_spells(spark, tmp_path, output))

    assert len(process_polls(0, 60, 75, 106)) == 3
    assert process_polls(30, 30, 60) == [
        (1, at(), at(minutes=75), 4, 2, 4),
        (1, at(minutes=106), at(minutes=106), 1, 1, 1),
    ]


def test_revert_is_detected_when_restored_revision_arrives_last(
    spark, wiki, output, tmp_path
):
    page_id = wiki.page("Oak")
    original_rev_id = wiki.event(page_id, "good", at(days=1))
    reverted_rev_id = wiki.event(page_id, "bad", at(days=2), parent=original_rev_id)
    wiki.event(page_id, "good", at(days=2, minutes=15), parent=reverted_rev_id)
    first_event, *later_events = wiki.tables.pop("recentchanges")
    source = [tmp_path, wiki.write()]

    write_input_file(tmp_path, "recentchanges", later_events)
    assert stream_quick_reverts(spark, source, output).isEmpty()
    write_input_file(tmp_path, "recentchanges", [first_event])
    assert rows(stream_quick_reverts(spark, source, output), "restored_rev_id") == [
        (original_rev_id,)
    ]


def test_partially_written_batch_recovers_without_data_loss(
    spark, wiki, output, monkeypatch
):
    wiki.event(wiki.page(SANDBOX, namespace=PROJECT), "scribble")
    source = wiki.write()

    def fail_write(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(KeyedTable, "upsert", fail_write)
        stream_sandbox_resets(spark, source, output)

    assert read_output(spark, output, "saves").count() == 1
    resets_df = stream_sandbox_resets(spark, source, output)
    assert rows(resets_df, "reset_at", "saves") == [(at(hours=1), 1)]


def test_running_stream_reads_revisions_written_after_startup(spark, output, tmp_path):
    write_input_file(tmp_path, "revision", [(10, 1, None, None, at(), "same")])
    write_input_file(tmp_path, "pending_changes", [(1, 10, 11, 0, at())])

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_pending_accepts, spark, tmp_path, output, every="1 second"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            assert read_output(spark, output, "actions").isEmpty()
            write_input_file(tmp_path, "revision", [(11, 1, 10, None, at(), "same")])
            write_input_file(
                tmp_path, "pending_changes", [(1, 10, 11, 0, at(minutes=15))]
            )
            query.processAllAvailable()
        finally:
            query.stop()

    assert rows(future.result()) == [(1, 10, 11)]
