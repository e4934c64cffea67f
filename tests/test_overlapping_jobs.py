"""Concurrent jobs writing to the same output directory neither lose nor duplicate data."""

from threading import Barrier

import pytest

from tests.results import rows, read_output, values
from tests.test_successive_runs import (
    BOTH_REMINDERS,
    FIRST,
    FIRST_REMINDER,
    SCHEDULE,
    SECOND,
)
from wikiops import filesystem
from wikiops.conventions import PROJECT, SANDBOX, SANDBOX_BASELINE, USER_TALK
from wikiops.operators.texts import with_text
from wikiops.plans.daily_runs import DEFAULT_RUN_TIMES, run_jobs_on_changing_wiki
from wikiops.plans.reminders.delivery import append_talk_messages
from wikiops.plans.rewrites.scheduled import apply_page_edits
from wikiops.session import CONCURRENT_TASKS, map_concurrently
from wikiops.sinks import commits, tables
from wikiops.sinks.commits import CommitLog, Overtaken, repeated_if_overtaken
from wikiops.sinks.journal import SAVED_REVISIONS
from wikiops.sinks.output import Output
from wikiops.sources.snapshot import Snapshot


@pytest.fixture
def overtake(monkeypatch):
    """Yield a function that schedules a competing write just before the next commit claim of `kind`."""
    original_claim = CommitLog._claim
    pending_writes = []

    def claim_after_competing_write(log, number, name):
        if pending_writes and pending_writes[0][1] in name:
            pending_writes.pop()[0]()
        return original_claim(log, number, name)

    monkeypatch.setattr(CommitLog, "_claim", claim_after_competing_write)
    yield lambda competing_write, kind="delta": pending_writes.append(
        (competing_write, kind)
    )
    assert not pending_writes


def current_texts(spark, output, source):
    snapshot = Snapshot(spark, output, source)
    for df, key in ((snapshot.revision, "rev_id"), (snapshot.page, "page_id")):
        assert df.groupBy(key).count().filter("count > 1").isEmpty()
    edited_pages_df = snapshot.page.filter(
        f"page_namespace IN ({PROJECT}, {USER_TALK})"
    )
    return rows(
        with_text(edited_pages_df, snapshot.revision), "page_title", "page_text"
    )


def test_concurrent_write_if_absent_calls_return_same_value(spark, tmp_path):
    barrier = Barrier(CONCURRENT_TASKS, timeout=60)

    def write_files(writer_id):
        stored_values = []
        for file_index in range(20):
            barrier.wait()
            stored_values.append(
                filesystem.write_if_absent(
                    spark, f"{tmp_path}/{file_index}", bytes([writer_id])
                )
            )
        return tuple(stored_values)

    assert len(set(map_concurrently(spark, write_files, range(CONCURRENT_TASKS)))) == 1


def test_concurrent_appends_write_each_key_once(spark, output, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 3)

    def append(start_id):
        Output(spark, output).table("edits").append_new(
            spark.range(start_id, start_id + 3), ["id"]
        )

    map_concurrently(spark, append, range(5))
    assert values(read_output(spark, output, "edits"), "id") == list(range(7))


def test_compaction_preserves_concurrently_appended_rows(
    spark, output, overtake, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    table = Output(spark, output).table("edits")
    table.append(spark.range(1))
    overtake(lambda: table.append(spark.range(2, 3)), "full")

    table.append(spark.range(1, 2))

    assert values(table.read(), "id") == [0, 1, 2]
    assert len(table.log.live()) == 1


def test_stale_upsert_does_not_overwrite_newer_version(spark, output, overtake):
    table = Output(spark, output).keyed_table("pages", ["id"])

    def merge(num_keys, version):
        table.upsert_newer(
            spark.range(num_keys).selectExpr("id", f"{version} AS version"), ["version"]
        )

    overtake(lambda: merge(1, version=2))
    merge(2, version=1)
    assert rows(table.read()) == [(0, 2), (1, 1)]


def test_next_write_completes_commit_interrupted_after_claim(
    spark, output, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("stopped")

    table = Output(spark, output).table("edits")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "touch", raise_os_error)
        table.append_new(spark.range(2), ["id"])
    assert not table.exists()

    table.append_new(spark.range(1, 3), ["id"])
    assert values(table.read(), "id") == [0, 1, 2]


def test_persistent_commit_conflict_raises_after_max_attempts():
    attempts = []

    @repeated_if_overtaken
    def raise_conflict():
        attempts.append(1)
        raise Overtaken

    with pytest.raises(Overtaken):
        raise_conflict()
    assert len(attempts) == commits.MAX_ATTEMPTS


def test_concurrent_saves_to_different_pages_do_not_rerun_job(
    spark, wiki, output, overtake, caplog
):
    wiki.page(SANDBOX, "scribbles", PROJECT)
    wiki.subscribe("Ada", SCHEDULE)
    source = wiki.write()
    overtake(lambda: apply_page_edits(spark, source, output))

    with caplog.at_level("INFO", commits.logger.name):
        append_talk_messages(spark, source, output)

    assert current_texts(spark, output, source) == [
        ("Ada", FIRST_REMINDER),
        (SANDBOX, SANDBOX_BASELINE),
    ]
    assert "append_talk_messages again" not in caplog.text


@pytest.mark.parametrize(
    ("before", "day", "text", "saves"),
    [
        (None, SECOND, BOTH_REMINDERS, 2),
        ("Hello", SECOND, f"Hello\n\n{BOTH_REMINDERS}", 2),
        (None, FIRST, FIRST_REMINDER, 1),
    ],
    ids=["both create the page", "both extend the page", "both post the same date"],
)
def test_concurrent_posts_write_each_section_once(
    spark, wiki, output, overtake, before, day, text, saves
):
    wiki.subscribe("Ada", SCHEDULE)
    if before:
        wiki.page("Ada", before, USER_TALK)
    source = wiki.write()
    overtake(lambda: append_talk_messages(spark, source, output, run_date=FIRST))

    append_talk_messages(spark, source, output, run_date=day)

    assert current_texts(spark, output, source) == [("Ada", text)]
    assert read_output(spark, output, SAVED_REVISIONS).count() == saves


def test_edit_does_not_restore_concurrently_deleted_page(spark, wiki, output, overtake):
    sandbox_id = wiki.page(SANDBOX, "scribbles", PROJECT)
    source = wiki.write()

    def merge_deletion():
        wiki.event(sandbox_id, kind="delete")
        wiki.write("recentchanges")
        run_jobs_on_changing_wiki(
            spark, source, output, run_times=DEFAULT_RUN_TIMES[:1]
        )

    overtake(merge_deletion)
    apply_page_edits(spark, source, output)

    assert current_texts(spark, output, source) == []
    assert values(read_output(spark, output, "conflicts"), "page_id") == [sandbox_id]
