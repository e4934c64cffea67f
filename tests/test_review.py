import json

from tests.results import (
    document,
    rows,
    run_reference_sql,
    read_output,
    count_rows,
    values,
)
from tests.wiki_builder import at, write_table
from wikiops.conventions import AUTOPATROLLED, GLOBAL_ROLLBACKERS
from wikiops.plans.review.new_pages import (
    apply_triage_actions,
    patrol_redirects,
    unreview_unearned_autopatrols,
    write_audit_logs,
)
from wikiops.plans.review.pending import (
    ACCEPT_REASON,
    accept_unchanged_pending,
    clear_accepted_pending,
)
from wikiops.sources.snapshot import Snapshot


def test_patrol_logs_applied_reviews_and_skips_them_on_rerun(spark, wiki, output):
    (ada, _), (bo, _) = wiki.editor('Ada "A" \\'), wiki.editor("Bo")
    wiki.trust('Ada "A" \\', 'Ada "A" \\', "bo")
    trusted_id = wiki.redirect("Apple", "Orange\té", ada)
    plural_id = wiki.redirect("Big_cats", "Big cat", bo)
    rejected_id = wiki.redirect("Pear", "Plum", bo)
    source = wiki.write()

    patrolled_df = patrol_redirects(spark, source, output, log_refused=True)

    assert values(patrolled_df, "page_id") == [trusted_id, plural_id]
    log = json.loads(document(spark, output, "Redirects.json"))
    assert [list(entry.values()) for entry in log] == [
        [trusted_id, "Apple", "Orange\té", 'Ada "A" \\', "Autopatrol redirect"],
        [plural_id, "Big cats", "Big cat", "Bo", "Rule C"],
    ]
    assert (rejected_id, None) in rows(
        read_output(spark, output, "decisions"), "page_id", "reason"
    )
    statuses = rows(
        read_output(spark, output, "pagetriage_page"), "ptrp_page_id", "ptrp_reviewed"
    )
    assert statuses == [(trusted_id, 1), (plural_id, 1), (rejected_id, 0)]

    assert patrol_redirects(spark, [output, source], output).isEmpty()
    assert document(spark, output, "Redirects.json") == "[]"


def test_unreview_reads_central_accounts_from_separate_directory(
    spark, wiki, output, tmp_path
):
    pages = {}
    for name, groups in {"Ada": ["patroller"], "Bo": ["sysop"]}.items():
        _, user = wiki.editor(name, groups, [GLOBAL_ROLLBACKERS] * 2)
        pages[name] = wiki.page(f"By_{name}")
        wiki.triage(pages[name], AUTOPATROLLED, user)
    central_dir = tmp_path / "central"
    write_table(
        central_dir / "globaluser.parquet", "globaluser", wiki.tables.pop("globaluser")
    )
    source = [wiki.write(), central_dir]

    unreviewed_df = unreview_unearned_autopatrols(spark, source, output)

    assert rows(unreviewed_df) == [(pages["Ada"], "By Ada", "Ada")]
    log = json.loads(document(spark, output, "Unreviewed.json"))
    assert log == [{"pageid": pages["Ada"], "title": "By Ada", "user": "Ada"}]
    assert values(read_output(spark, output, "pagetriage_page"), "ptrp_reviewed") == [
        0,
        AUTOPATROLLED,
    ]
    assert unreview_unearned_autopatrols(
        spark, [output, *source], dry_run=True
    ).isEmpty()


def test_multi_partition_audit_log_round_trips_decisions(
    spark, sample, output, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_audit_logs(spark, sample, output)

    text = document(spark, output, "Redirects.json")
    log = json.loads(text)
    assert text == json.dumps(log, separators=(",", ":"), ensure_ascii=False)
    decisions = sorted(count_rows(run_reference_sql(sample, "patrol_redirects")))
    assert [tuple(entry.values()) for entry in log] == decisions


def test_triage_actions_update_only_review_status(spark, awkward, output):
    result_df = apply_triage_actions(spark, awkward, output)

    before_df = Snapshot(spark, awkward).triage
    after_df = Snapshot(spark, output, verify=True).triage
    assert (
        after_df.drop("ptrp_reviewed")
        .exceptAll(before_df.drop("ptrp_reviewed"))
        .isEmpty()
    )
    assert rows(after_df, "ptrp_page_id", "ptrp_reviewed") == rows(
        result_df, "page_id", "reviewed_after"
    )
    actions = rows(
        result_df.filter("action_taken IS NOT NULL"),
        "page_id",
        "action_taken",
        "reason",
    )
    assert (
        rows(read_output(spark, output, "actions"), "page_id", "action", "reason")
        == actions
    )


def test_only_readable_identical_texts_are_accepted_exactly_once(spark, wiki, output):
    texts = {1: ("", ""), 2: (None, None), 3: ("ab", "ba"), 4: ("same", "same")}
    rev_ids = {
        page: [wiki.revision(page, text) for text in pair]
        for page, pair in texts.items()
    }
    for page, (stable_rev, pending_rev) in rev_ids.items():
        for minutes in (-15, 0, 0):
            wiki.poll(
                page,
                stable_rev,
                pending_rev,
                None if page == 4 else 0,
                at(minutes=minutes),
            )
    source = wiki.write()

    for _ in range(2):
        accepted_df = accept_unchanged_pending(spark, source, output)
        assert rows(accepted_df) == [(1, *rev_ids[1], ACCEPT_REASON)]

    assert rows(read_output(spark, output, "actions")) == [
        (1, rev_ids[1][1], "accept", ACCEPT_REASON)
    ]
    assert set(values(read_output(spark, output, "pending_changes"), "page_id")) == {
        2,
        3,
        4,
    }
    assert accept_unchanged_pending(spark, [output, source], dry_run=True).isEmpty()
    clear_accepted_pending(spark, source, output)
    queue = rows(read_output(spark, output, "pending_queue"), "page_id", "held_because")
    assert queue == [(2, "unreadable"), (3, "text"), (4, "size")]
