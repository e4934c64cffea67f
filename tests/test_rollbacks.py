"""Tests for rolling back faulty bot runs."""

import random

import pytest

from tests.results import rows, run_reference_sql, read_output, count_rows, values
from tests.wiki_builder import at
from wikiops.conventions import DEFAULT_RUN_DATE, MAIN, PROJECT, SANDBOX
from wikiops.operators.texts import with_text
from wikiops.plans.daily_runs import carry_edits_between_runs
from wikiops.plans.rewrites.rollbacks import roll_back_faulty_edits
from wikiops.sinks.journal import SAVED_REVISIONS
from wikiops.sources.snapshot import Snapshot

MISSING_REVISION = "a revision that is missing"


@pytest.fixture
def history(wiki):
    """Return a factory that adds a page with (editor, text) revisions one minute apart."""
    actor_ids = {
        "bot": wiki.editor("Tidy", ["bot"])[0],
        "ada": wiki.editor("Ada")[0],
        None: None,
    }

    def add_page(title, *revisions, start=at(days=-3)):
        page_id, rev_ids = wiki.new_id(), [None]
        for minute, revision in enumerate(revisions):
            if revision == MISSING_REVISION:
                rev_ids.append(wiki.new_id())
            else:
                timestamp = start + (at(minutes=minute) - at())
                rev_ids.append(
                    wiki.revision(
                        page_id,
                        revision[1],
                        timestamp,
                        actor_ids[revision[0]],
                        rev_ids[-1],
                    )
                )
        wiki.add("wiki_page", page_id, MAIN, title, 0, rev_ids[-1])
        return page_id, rev_ids[1:]

    return add_page


def test_each_page_is_restored_or_flagged_for_manual_review_once(
    spark, wiki, history, output
):
    page_id, rev_ids = history(
        "A", ("bot", "0"), (None, "good"), ("bot", "bad"), ("bot", None)
    )
    history("B", ("ada", "good"), ("bot", "bad"), ("ada", "mended"))
    history("C", ("bot", "created"))
    history("D", ("ada", None), ("bot", "bad"))
    history("E", ("ada", "good"), ("bot", "bad"), MISSING_REVISION, ("bot", "worse"))
    history("F", ("ada", "good"), ("bot", "bad"), ("bot", "good"))
    history(
        "G", ("ada", "good"), ("bot", "just after the period"), start=at(minutes=-1)
    )
    source = wiki.write()

    preview = rows(roll_back_faulty_edits(spark, source, output, dry_run=True))
    assert not output.exists()
    for _ in range(2):
        assert rows(roll_back_faulty_edits(spark, source, output)) == preview

    assert (
        preview[0] == (page_id, 3, rev_ids[3], "restore", rev_ids[1], "good")
        and len(preview) == 6
    )
    summary = f"Undo faulty bot edits, restoring revision {rev_ids[1]}"
    edits = rows(
        read_output(spark, output, "edits"),
        "title",
        "base_rev_id",
        "new_text",
        "summary",
    )
    assert edits == [("A", rev_ids[3], "good", summary)]
    assert values(read_output(spark, output, SAVED_REVISIONS), "rev_parent_id") == [
        rev_ids[3]
    ]
    assert rows(read_output(spark, output, "unrestored"), "title", "status") == [
        ("B", "overtaken"),
        ("C", "no_earlier"),
        ("D", "unreadable"),
        ("E", "unreadable"),
    ]


def test_rollback_of_inconsistent_histories_matches_reference_sql(spark, wiki):
    rng, (bot, _), (ada, _) = (
        random.Random(4),
        wiki.editor("Tidy", ["bot"]),
        wiki.editor("Ada"),
    )
    for page_index in range(600):
        page_id = wiki.new_id()
        rev_ids = [wiki.new_id() for _ in range(rng.randint(1, 6))]
        for rev_index, rev_id in enumerate(rev_ids):
            parent_id = rng.choice([rev_ids[rev_index - 1]] * 12 + [*rev_ids, None])
            timestamp = at(days=-7, microseconds=rng.choice([rev_index] * 9 + [-1, 2]))
            actor_id = rng.choice([bot, bot, ada])
            text = rng.choice([*"abcde", None])
            wiki.add("revision", rev_id, page_id, parent_id, actor_id, timestamp, text)
        wiki.add(
            "wiki_page",
            page_id,
            MAIN,
            f"P{page_index}",
            0,
            rng.choice([rev_ids[-1]] * 9 + rev_ids),
        )
    source = wiki.write()

    result = roll_back_faulty_edits(spark, source, dry_run=True).toArrow()

    assert count_rows(result) == count_rows(
        run_reference_sql(source, "roll_back_faulty_edits")
    )
    assert len(set(result["status"].to_pylist())) == 5


def test_daily_run_can_be_rolled_back_by_account(spark, wiki, output):
    actor_id, _ = wiki.editor("Tidy")
    wiki.page(SANDBOX, "scribbles", PROJECT)
    source = [output, wiki.write()]
    run_date = DEFAULT_RUN_DATE
    carry_edits_between_runs(
        spark, source, output, last_run=run_date, actor_id=actor_id
    )

    roll_back_faulty_edits(
        spark, source, output, accounts=["Tidy"], first_day=run_date, last_day=run_date
    )

    snapshot = Snapshot(spark, *source)
    assert values(with_text(snapshot.page, snapshot.revision), "page_text") == [
        "scribbles"
    ]
    assert snapshot.revision.count() == 3
