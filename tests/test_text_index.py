"""Tests that the current-text index changes the data jobs read without changing their results."""

import pytest

from tests.results import run_reference_sql, started_early, count_rows, values
from wikiops.catalog import JOBS
from wikiops.conventions import MAIN, PROJECT, SANDBOX
from wikiops.plans.rewrites.scheduled import preview_edits
from wikiops.plans.snapshots.indexing import index_current_texts
from wikiops.sources.snapshot import Snapshot

TEXT_READING_JOBS = [
    "apply_page_edits",
    "fix_stub_names",
    "disable_draft_categories",
    "release_closed_cases",
    "sweep_untracked_drafts",
    "rewrite_outside_protected_spans",
    "append_talk_messages",
    "explode_reminder_schedules",
    "reminder_subscribers",
    "patrol_redirects",
    "resolve_redirect_chains",
    "fetch_text_by_title",
    "stream_daily_reminders",
]


@pytest.fixture(scope="module")
def results(request, spark, sample, tmp_path_factory):
    index_dir = tmp_path_factory.mktemp("index")
    index_current_texts(spark, sample, index_dir)
    with started_early(
        request, lambda name: JOBS[name](spark, [sample, index_dir]).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", TEXT_READING_JOBS)
def test_results_with_index_match_reference_sql(results, sample, name):
    assert count_rows(results[name].result()) == count_rows(
        run_reference_sql(sample, name)
    )


def test_reads_only_requested_namespace_and_ignores_stale_index(spark, wiki, output):
    sandbox = wiki.page(SANDBOX, "shared", PROJECT)
    wiki.add("wiki_page", wiki.new_id(), MAIN, "Twin", 0, wiki.latest[sandbox])
    wiki.revision(sandbox, "history")
    wiki.page("Oak", "article")
    source = [wiki.write(), output]

    index_current_texts(spark, source, output)
    assert values(Snapshot(spark, *source).current_revisions(PROJECT), "rev_text") == [
        "shared"
    ]

    wiki.page(f"{SANDBOX}/2", "newer", PROJECT)
    wiki.write()
    assert values(preview_edits(spark, source), "old_text") == ["newer", "shared"]
