"""Tests that each run reads the state persisted by the previous run."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.results import rows, run_reference_sql, read_output, count_rows, values
from tests.wiki_builder import WikiBuilder
from wikiops import filesystem
from wikiops.conventions import (
    CATEGORIZED_DRAFTS,
    DRAFT,
    PROJECT,
    SANDBOX,
    SANDBOX_BASELINE,
    USER_TALK,
)
from wikiops.operators.pages import filter_pages
from wikiops.operators.reminders import CLOSING, GREETING
from wikiops.operators.texts import with_text
from wikiops.plans.daily_runs import carry_edits_between_runs
from wikiops.plans.maintenance import run_maintenance_jobs
from wikiops.plans.reminders.delivery import POST_SUMMARY, append_talk_messages
from wikiops.plans.rewrites.scheduled import (
    apply_page_edits,
    preview_edits,
    reset_sandbox_pages,
)
from wikiops.plans.snapshots.indexing import index_current_texts
from wikiops.sinks import revisions
from wikiops.sinks.journal import SAVED_PAGES, SAVED_REVISIONS, Journal
from wikiops.sinks.output import Output
from wikiops.sources.snapshot import Snapshot
from wikiops.streaming.pending import stream_pending_spells

FIRST = date(2024, 1, 15)
SECOND = date(2024, 1, 16)
SCHEDULE = '[["2024-01-15", "one"], ["2024-01-16", "two"]]'
FIRST_REMINDER = f"== Automatic reminder: 2024-01-15 ==\n\n{GREETING}one{CLOSING}"
BOTH_REMINDERS = f"{FIRST_REMINDER}\n\n== Automatic reminder: 2024-01-16 ==\n\n{GREETING}two{CLOSING}"


def test_new_snapshot_for_same_date_is_processed_but_rerun_is_skipped(
    spark, tmp_path, output
):
    def run_patrol(source):
        summary_df = run_maintenance_jobs(
            spark, source, output, jobs=["patrol_redirects"]
        )
        return values(summary_df, "effects")

    for num_redirects in (1, 3):
        wiki = WikiBuilder(tmp_path / "wiki")
        ada, _ = wiki.editor("Ada")
        for i in range(num_redirects):
            wiki.redirect(f"Oak{i}s", f"Oak{i}", ada)
        assert run_patrol(wiki.write()) == [num_redirects]

    files_before = sorted(output.rglob("*"))
    assert run_patrol(wiki.folder) == [3]
    assert sorted(output.rglob("*")) == files_before


def test_reminders_accumulate_across_dates_and_reruns_are_idempotent(
    spark, wiki, output
):
    wiki.subscribe("Ada", SCHEDULE)
    wiki.subscribe("Bo", '[["2024-01-15", "one"]]')

    for run_date in (FIRST, SECOND, FIRST):
        posts_df = append_talk_messages(spark, wiki.write(), output, run_date=run_date)

    assert rows(posts_df, "created", "new_text") == [
        (True, FIRST_REMINDER),
        (True, FIRST_REMINDER),
    ]
    talk_pages = rows(
        read_output(spark, output, "talk_pages"), "talk_page", "page_text"
    )
    assert talk_pages == [
        ("User talk:Ada", BOTH_REMINDERS),
        ("User talk:Bo", FIRST_REMINDER),
    ]
    assert read_output(spark, output, SAVED_REVISIONS).count() == 3


def test_applied_edits_are_not_replanned_until_a_newer_snapshot(spark, wiki, output):
    wiki.page(SANDBOX, "scribbles", PROJECT)
    source = wiki.write()
    index_current_texts(spark, source, output)

    for _ in range(2):
        apply_page_edits(spark, source, output)

    assert preview_edits(spark, [output, source]).isEmpty()
    assert values(reset_sandbox_pages(spark, [output, source]), "old_text") == [
        SANDBOX_BASELINE
    ]
    assert Snapshot(spark, output, source, verify=True).revision.count() == 2
    assert preview_edits(spark, [source, output]).count() == 1

    wiki.page(f"{SANDBOX}/2", "more", PROJECT)
    apply_page_edits(spark, wiki.write(), output)
    revision_ids = values(Snapshot(spark, output, source).revision, "rev_id")
    assert len(set(revision_ids)) == len(revision_ids) == 4
    assert preview_edits(spark, [output, source]).isEmpty()


def test_daily_runs_build_on_previous_edits_after_a_partial_write(
    spark, wiki, output, monkeypatch
):
    sandbox = wiki.page(SANDBOX, None, PROJECT)
    conflicting = wiki.page(
        "Oak", "[[Category:A]]", DRAFT, categories=[CATEGORIZED_DRAFTS]
    )
    wiki.subscribe("Ada", SCHEDULE)
    max_id = wiki.event(conflicting, "newer")
    source = wiki.write()

    def fail_write(*_):
        raise OSError("stopped between the two writes")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "write_bytes", fail_write)
        carry_edits_between_runs(spark, source, output, last_run=SECOND)

    for _ in range(2):
        assert rows(
            carry_edits_between_runs(spark, source, output, last_run=SECOND)
        ) == [
            (
                FIRST,
                f"Project:{SANDBOX}",
                sandbox,
                "reset_sandbox_pages",
                None,
                SANDBOX_BASELINE,
            ),
            (FIRST, "User talk:Ada", None, "send_due_reminders", None, FIRST_REMINDER),
            (
                SECOND,
                "User talk:Ada",
                None,
                "send_due_reminders",
                FIRST_REMINDER,
                BOTH_REMINDERS,
            ),
        ]
    posts_df = read_output(spark, output, SAVED_REVISIONS).filter(
        "job = 'send_due_reminders'"
    )
    first_rev, second_rev = rows(
        posts_df, "rev_id", "rev_page", "rev_parent_id", "summary", "minor"
    )
    assert first_rev[0] > max_id and first_rev[1] not in wiki.latest
    assert second_rev[1:] == (first_rev[1], first_rev[0], POST_SUMMARY, False)


def test_first_daily_run_matches_standalone_jobs(spark, sample):
    saved_edits_df = carry_edits_between_runs(spark, sample, last_run=FIRST)

    merged = run_reference_sql(sample, "apply_page_edits").select(
        ["status", "page_id", "page_text"]
    )
    applied = [
        (page_id, text)
        for status, page_id, text in count_rows(merged)
        if status == "applied"
    ]
    expected = count_rows(
        run_reference_sql(sample, "append_talk_messages").select(
            ["page_id", "new_text"]
        )
    )
    expected.update(applied)
    assert (
        count_rows(saved_edits_df.select("page_id", "new_text").toArrow()) == expected
    )


def test_long_running_stream_rejects_table_whose_commits_it_would_miss(
    spark, wiki, output
):
    wiki.poll(1, 2, 3)
    upstream_output = Output(spark, wiki.write() / "written")
    upstream_output.table("pending_changes").replace(
        Snapshot(spark, wiki.folder).pending_changes
    )

    with pytest.raises(ValueError, match="would miss later writes to pending_changes"):
        stream_pending_spells(spark, upstream_output.path, output, every="1 second")
    assert stream_pending_spells(spark, upstream_output.path, output).count() == 1


def on_date(job):
    def run(spark, source, output, run_date):
        date_params = (
            ("first_run", "last_run")
            if job is carry_edits_between_runs
            else ("run_date",)
        )
        return job(spark, source, output, **dict.fromkeys(date_params, run_date))

    return pytest.param(run, id=job.__name__)


@pytest.mark.parametrize(
    "run",
    [*map(on_date, [append_talk_messages, apply_page_edits, carry_edits_between_runs])],
)
def test_saved_revisions_persist_when_change_feed_grows_between_runs(
    spark, wiki, output, run
):
    wiki.page(SANDBOX, "scribbles", PROJECT)
    wiki.subscribe("Ada", SCHEDULE)
    article, source = wiki.page("Oak"), wiki.write()
    run(spark, source, output, FIRST)
    initial_revisions = rows(read_output(spark, output, SAVED_REVISIONS))

    feed_rev_ids = [wiki.event(article, "unrelated") for _ in range(3)]
    wiki.write("recentchanges")
    run(spark, source, output, SECOND)
    files_before = sorted((output / SAVED_REVISIONS).rglob("*"))
    run(spark, source, output, SECOND)

    snapshot = Snapshot(spark, output, source)
    assert initial_revisions and set(initial_revisions) <= set(
        rows(read_output(spark, output, SAVED_REVISIONS))
    )
    assert not set(values(snapshot.revision, "rev_id")) & set(feed_rev_ids)
    current_texts = set(
        values(with_text(snapshot.page, snapshot.revision), "page_text")
    )
    assert FIRST_REMINDER not in current_texts and current_texts & {
        BOTH_REMINDERS,
        SANDBOX_BASELINE,
    }
    assert sorted((output / SAVED_REVISIONS).rglob("*")) == files_before


def test_incremental_run_writes_only_changed_pages_without_reading_pagelinks(
    spark, wiki, output
):
    for i in range(20):
        wiki.page(f"Editor_{i}", "Hello", USER_TALK)
    wiki.subscribe("Ada", SCHEDULE)
    source = wiki.write()
    append_talk_messages(spark, source, output, run_date=FIRST)
    files_before = set(output.rglob("*.parquet"))
    (source / "pagelinks.parquet").write_text("This file is deliberately corrupt.")

    carry_edits_between_runs(spark, source, output, first_run=SECOND, last_run=SECOND)
    append_talk_messages(spark, source, output, run_date=SECOND)

    rows_written = Counter()
    for file in set(output.rglob("*.parquet")) - files_before:
        rows_written[file.parents[1].name] += pq.read_metadata(file).num_rows
    assert rows_written == {SAVED_REVISIONS: 1, SAVED_PAGES: 1, "talk_pages": 1}
    assert values(read_output(spark, output, "talk_pages"), "page_text") == [
        BOTH_REMINDERS,
        *["Hello"] * 20,
    ]


def test_newer_snapshot_overrides_only_pages_changed_upstream(
    spark, wiki, output, caplog
):
    for user in ("Ada", "Bo", "Cy", "Di", "Ed"):
        wiki.subscribe(user, '[["2024-01-15", "one"]]')
    _, edited, deleted = (
        wiki.page(user, "", USER_TALK) for user in ("Ada", "Bo", "Cy")
    )
    append_talk_messages(spark, wiki.write(), output, run_date=FIRST)

    pages = wiki.tables["wiki_page"]
    pages[:] = [row for row in pages if row[0] not in (edited, deleted)]
    wiki.add("wiki_page", edited, USER_TALK, "Bo", 0, wiki.revision(edited, "archived"))
    wiki.page("Di", "welcome", USER_TALK)
    source = wiki.write()

    def read_talk_pages():
        snapshot = Snapshot(spark, output, source)
        texts_df = with_text(
            filter_pages(snapshot.page, [USER_TALK]), snapshot.revision
        )
        return rows(texts_df, "page_title", "page_text")

    expected = [
        ("Ada", FIRST_REMINDER),
        ("Bo", "archived"),
        ("Di", "welcome"),
        ("Ed", FIRST_REMINDER),
    ]
    assert read_talk_pages() == expected
    assert append_talk_messages(spark, source, output, run_date=FIRST).count() == 5
    assert read_talk_pages() == expected and "newer versions of 3 pages" in caplog.text
    exported = values(read_output(spark, output, "talk_pages"), "page_text")
    assert exported == sorted(text for _, text in expected)


def test_user_edit_after_saved_revision_is_not_overwritten(spark, wiki, output):
    # A link with braces is wrapped again on every run.
    page_id = wiki.page(
        "Oak", "[[Category:{x}]]", DRAFT, categories=[CATEGORIZED_DRAFTS]
    )
    source = wiki.write()
    assert carry_edits_between_runs(spark, source, output, last_run=SECOND).count() == 2

    wiki.event(page_id, "newer")
    wiki.write("recentchanges")
    assert values(carry_edits_between_runs(spark, source, output), "run_date") == [
        FIRST,
        SECOND,
    ]


def test_generated_ids_exceed_ids_in_all_tables_and_upstream_journal(
    spark, wiki, output
):
    wiki.subscribe("Ada", SCHEDULE)
    wiki.add("pagelinks", 2**62 + 5, 0, 1)
    source = wiki.write()
    lower_layer = output / "lower"
    upper_layer = output / "upper"

    carry_edits_between_runs(spark, source, lower_layer, last_run=FIRST)
    append_talk_messages(spark, [lower_layer, source], upper_layer, run_date=SECOND)

    snapshot = Snapshot(spark, upper_layer, lower_layer, source)
    *_, first_rev, second_rev = rows(
        snapshot.revision, "rev_id", "rev_page", "rev_parent_id", "rev_text"
    )
    assert min(first_rev[:2]) > 2**62 + 5 and second_rev[1:] == (
        first_rev[1],
        first_rev[0],
        BOTH_REMINDERS,
    )
    assert values(filter_pages(snapshot.page, [USER_TALK]), "page_latest") == [
        second_rev[0]
    ]


def test_journal_steps_are_compacted_into_one(spark, wiki, output, monkeypatch):
    monkeypatch.setattr(revisions, "COMPACT_AFTER", 2)
    wiki.subscribe("Ada", SCHEDULE)
    source = wiki.write()

    for _ in range(2):
        saved_edits_df = carry_edits_between_runs(
            spark, source, output, last_run=SECOND
        )

    assert values(saved_edits_df, "new_text") == [FIRST_REMINDER, BOTH_REMINDERS]
    assert len(Journal(spark, str(output)).steps) == 1
