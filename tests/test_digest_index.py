"""Tests that the digest index updates incrementally and lets pending-change jobs skip text scans."""

from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tests.awkward_wiki import build_edge_case_wiki
from tests.results import rows, run_reference_sql, count_rows, values
from tests.test_query_plans import find_text_scans, count_scanned_texts
from tests.wiki_builder import OLD_TIMESTAMP, write_table
from wikiops.plans.maintenance import run_maintenance_jobs
from wikiops.plans.review.pending import (
    accept_unchanged_pending,
    clear_accepted_pending,
)
from wikiops.plans.snapshots.indexing import index_revision_digests
from wikiops.plans.snapshots.loading import load_wiki_snapshot


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_index_is_independent_of_feed_order_and_batching(spark, tmp_path, output):
    wiki = build_edge_case_wiki(tmp_path / "wiki", seed=2)
    source = wiki.write()
    feed = wiki.tables["recentchanges"]
    expected = count_rows(run_reference_sql(source, "index_revision_digests"))

    for batch in (feed[2::3], feed[::3], feed[1::3]):
        wiki.tables["recentchanges"] = batch
        digests_df = index_revision_digests(spark, wiki.write("recentchanges"), output)
    assert count_rows(digests_df.toArrow()) == expected

    existing_paths = sorted(output.rglob("*"))
    wiki.tables["recentchanges"] = feed
    index_revision_digests(spark, wiki.write("recentchanges"), output)
    assert sorted(output.rglob("*")) == existing_paths


def test_incremental_run_writes_only_new_revisions(spark, wiki, output):
    page_id = wiki.page("Oak")
    for i in range(9):
        wiki.event(page_id, f"version {i}")
    index_revision_digests(spark, wiki.write(), output)
    existing_files = set(output.rglob("*.parquet"))
    new_rev_id = wiki.event(page_id, "newest")

    index_revision_digests(spark, wiki.write("recentchanges"), output)

    appended_rows = pq.read_table(list(set(output.rglob("*.parquet")) - existing_files))
    assert appended_rows["rev_id"].to_pylist() == [new_rev_id]


@pytest.mark.parametrize("kind", ["sample", "awkward"])
def test_indexed_jobs_match_reference_sql_without_text_scans(
    request, spark, output, kind
):
    source_dir = request.getfixturevalue(kind)
    index_revision_digests(spark, source_dir, output)
    for job in (accept_unchanged_pending, clear_accepted_pending):
        result_df = job(spark, [source_dir, output], dry_run=True)
        assert not find_text_scans(get_executed_plan(result_df))
        assert count_rows(result_df.toArrow()) == count_rows(
            run_reference_sql(source_dir, job.__name__)
        )


def test_only_prefiltered_texts_are_hashed_without_index(spark, sample):
    plan = get_executed_plan(accept_unchanged_pending(spark, sample, dry_run=True))
    plan_above_scan = plan.partition(find_text_scans(plan)[0])[0]
    assert "_address" in plan_above_scan.rpartition("sha2")[2]


def test_loaded_snapshot_includes_digest_index(spark, awkward, output, saved_tables):
    load_wiki_snapshot(spark, awkward, output)
    saved_tables.clear()
    run_maintenance_jobs(spark, output, jobs=["accept_unchanged_pending"])
    assert saved_tables and not any(
        find_text_scans(get_executed_plan(df)) for df, _ in saved_tables
    )


def test_feed_revisions_are_included_only_when_requested(spark, wiki, output):
    page_id = wiki.page("Oak", "text")
    feed_rev_id = wiki.event(page_id, "text")
    wiki.poll(page_id, wiki.latest[page_id], feed_rev_id)
    source = [wiki.write(), output]
    with pytest.raises(FileNotFoundError, match="index_revision_digests"):
        accept_unchanged_pending(spark, source, with_feed=True)

    index_revision_digests(spark, source, output)

    assert values(clear_accepted_pending(spark, source), "held_because") == [
        "unreadable"
    ]
    assert values(accept_unchanged_pending(spark, source, with_feed=True), "revid") == [
        feed_rev_id
    ]


def test_stale_index_is_ignored(spark, wiki, output):
    page_id = wiki.page("Oak", "text")
    wiki.poll(page_id, wiki.latest[page_id], wiki.revision(page_id, "text"))
    source = [wiki.write(), output]
    index_revision_digests(spark, source, output)

    wiki.tables["revision"][-1] = (*wiki.tables["revision"][-1][:-1], None)
    wiki.write("revision")

    assert accept_unchanged_pending(spark, source, dry_run=True).isEmpty()
    assert rows(index_revision_digests(spark, source, output), "text_bytes") == [
        (None,),
        (4,),
    ]


def write_history(wiki, file_stem, texts):
    revisions = [
        (rev_id, 1, None, None, OLD_TIMESTAMP, text) for rev_id, text in texts.items()
    ]
    write_table(
        wiki.folder / "revision.parquet" / f"{file_stem}.parquet", "revision", revisions
    )


def entries(origin, texts):
    return {
        (rev_id, origin, sha256(text.encode()).hexdigest())
        for rev_id, text in texts.items()
    }


def read_index_entries(spark, wiki, output):
    digests_df = index_revision_digests(spark, wiki.folder, output)
    return sorted(map(tuple, digests_df.select("rev_id", "origin", "digest").collect()))


def test_incremental_run_scans_only_new_history_files(
    spark, wiki, output, saved_tables, settings
):
    page_id = wiki.page("Oak")
    old_texts = {i: f"version {i}" for i in range(50)}
    overlapping_rev_id = wiki.event(page_id, "as fed")
    feed_only_rev_id = wiki.event(page_id, "ahead")
    wiki.write("recentchanges")
    write_history(wiki, "monday", old_texts)
    index_revision_digests(spark, wiki.folder, output)

    new_texts = {overlapping_rev_id: "as stored", 50: "fifty"}
    write_history(wiki, "tuesday", new_texts)
    saved_tables.clear()
    actual = read_index_entries(spark, wiki, output)

    assert actual == sorted(
        entries("snapshot", old_texts | new_texts)
        | entries("feed", {feed_only_rev_id: "ahead"})
    )
    (hashed_df, _), _, (_, events_to_hash) = saved_tables
    settings({"spark.sql.adaptive.enabled": "false"})
    assert (count_scanned_texts(hashed_df), events_to_hash) == (2, 0)


def test_overwriting_history_file_invalidates_its_digests(spark, wiki, output):
    feed_rev_id = wiki.event(wiki.page("Oak"), "as fed")
    wiki.write("recentchanges")
    write_history(wiki, "monday", {1: "kept"})
    write_history(wiki, "tuesday", {2: "wrong", 3: "purged", feed_rev_id: "as stored"})
    index_revision_digests(spark, wiki.folder, output)

    write_history(wiki, "tuesday", {2: "mended"})

    expected = entries("snapshot", {1: "kept", 2: "mended"}) | entries(
        "feed", {feed_rev_id: "as fed"}
    )
    assert read_index_entries(spark, wiki, output) == sorted(expected)
