"""Tests for daily runs on a wiki that receives external edits through the change feed."""

from collections import Counter
from itertools import count
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.results import rows, count_rows, values
from tests.test_successive_runs import BOTH_REMINDERS, FIRST_REMINDER, SCHEDULE
from tests.wiki_builder import at
from wikiops import cli
from wikiops.conventions import PROJECT, SANDBOX, SANDBOX_BASELINE, USER_TALK
from wikiops.operators.texts import with_text
from wikiops.plans.daily_runs import DEFAULT_RUN_TIMES, run_jobs_on_changing_wiki
from wikiops.plans.rewrites.rollbacks import roll_back_faulty_edits
from wikiops.plans.snapshots.indexing import index_current_texts
from wikiops.sinks.revisions import RevisionLog
from wikiops.sources.snapshot import Snapshot
from wikiops.specifications import build_specification_query

NOON, NEXT_NOON, _ = DEFAULT_RUN_TIMES
SECOND_REMINDER = BOTH_REMINDERS.removeprefix(f"{FIRST_REMINDER}\n\n")
FIRST_GENERATED_ID = 2**60


class Page(NamedTuple):
    page_namespace: int
    page_title: str
    page_is_redirect: int
    rev_text: str | None
    origin: str


def reference_planned_edits(source_dir, pages, run_date):
    """Yield the edits from the reference rewrite and message queries for `pages` on `run_date`."""
    with duckdb.connect() as conn:
        for table in ("categorylinks", "templatelinks", "recentchanges"):
            conn.read_parquet(str(source_dir / f"{table}.parquet")).create_view(table)
        page_records = [
            {"page_id": page_id, **page._asdict()} for page_id, page in pages.items()
        ]
        table = conn.from_arrow(pa.Table.from_pylist(page_records))
        table.select("* EXCLUDE rev_text, page_id AS page_latest").create("wiki_page")
        table.select("page_id AS rev_id, rev_text").create("revision")
        rewrites_sql = build_specification_query("preview_edits")
        for page_id, job, title, _, text, _ in conn.sql(rewrites_sql).fetchall():
            yield page_id, job, title, text
        messages_sql = build_specification_query("append_talk_messages").replace(
            "2024-01-15", str(run_date)
        )
        for title, page_id, _, _, text in conn.sql(messages_sql).fetchall():
            yield page_id, "send_due_reminders", title, text


def replay_events(source_dir):
    """Replay events sequentially against an in-memory wiki and return the expected saved edits."""

    def read_rows(table):
        return count_rows(pq.read_table(source_dir / f"{table}.parquet"))

    texts = {row[0]: row[-1] for row in read_rows("revision")}
    latest_rev_ids = {row[0]: row[-1] for row in read_rows("wiki_page")}
    pages = {
        row[0]: Page(*row[1:4], texts.get(row[4]), "snapshot")
        for row in read_rows("wiki_page")
    }
    events = sorted(
        read_rows("recentchanges"), key=lambda row: (row[1], row[0]), reverse=True
    )
    saved_edits = Counter()
    new_ids = count(FIRST_GENERATED_ID)
    for run_time in DEFAULT_RUN_TIMES:
        while events and events[-1][1] <= run_time:
            _, _, event_type, page_id, namespace, title, rev_id, _, _, snippet, text = (
                events.pop()
            )
            if event_type == "delete":
                pages.pop(page_id, None)
            elif (
                event_type in ("new", "edit")
                and rev_id
                and rev_id > latest_rev_ids.get(page_id, 0)
            ):
                pages[page_id] = Page(
                    namespace, title, int(snippet is not None), text, "feed"
                )
        feed_page_keys = {page[:2] for page in pages.values() if page.origin == "feed"}
        pages = {
            i: page
            for i, page in pages.items()
            if i < FIRST_GENERATED_ID or page[:2] not in feed_page_keys
        }
        for page_id, job, title, text in list(
            reference_planned_edits(source_dir, pages, run_time.date())
        ):
            base_page = pages.get(
                page_id, Page(USER_TALK, title.partition(":")[2], 0, None, None)
            )
            page_id = page_id or next(new_ids)
            reported_id = page_id if page_id < FIRST_GENERATED_ID else None
            saved_edits[
                run_time.date(),
                title,
                reported_id,
                job,
                base_page.origin,
                base_page.rev_text,
                text,
            ] += 1
            pages[page_id] = base_page._replace(rev_text=text, origin="bot")
    return saved_edits


@pytest.mark.parametrize(
    ("kind", "indexed"), [("sample", False), ("awkward", False), ("awkward", True)]
)
def test_saved_edits_match_reference_replay(request, spark, output, kind, indexed):
    source_dir = request.getfixturevalue(kind)
    if indexed:
        index_current_texts(spark, source_dir, output)

    saved_edits_df = run_jobs_on_changing_wiki(spark, [output, source_dir], output)

    assert count_rows(saved_edits_df.toArrow()) == replay_events(source_dir)
    assert set(values(saved_edits_df, "base_origin")) == {
        None,
        "snapshot",
        "feed",
        "bot",
    }
    snapshot = Snapshot(spark, output, source_dir)
    for df, key in ((snapshot.revision, "rev_id"), (snapshot.page, "page_id")):
        assert df.groupBy(key).count().filter("count > 1").isEmpty()


def test_successive_runs_merge_new_events_into_single_history(spark, wiki, output):
    sandbox_id = wiki.page(SANDBOX, "old", PROJECT)
    deleted_page_id = wiki.page(f"{SANDBOX}/2", SANDBOX_BASELINE, PROJECT)
    wiki.subscribe("Ada", SCHEDULE)
    wiki.event(sandbox_id, "morning", at(hours=8))
    wiki.event(deleted_page_id, kind="delete", time=at(hours=9))
    source = wiki.write()
    run_jobs_on_changing_wiki(spark, source, output, run_times=[NOON])

    wiki.event(deleted_page_id, "late and outdated", at(hours=7))
    wiki.event(sandbox_id, "late but newer", at(hours=11))
    talk_page_id = wiki.page("Ada", namespace=USER_TALK)
    wiki.event(talk_page_id, "Welcome", at(hours=15), kind="new")
    wiki.event(sandbox_id, "still to come", NEXT_NOON.replace(microsecond=1))
    wiki.write("recentchanges")
    saved_edits_df = run_jobs_on_changing_wiki(
        spark, source, output, run_times=[NOON, NEXT_NOON]
    )

    assert rows(
        saved_edits_df, "run_date", "page_id", "base_origin", "old_text", "new_text"
    ) == [
        (NOON.date(), None, None, None, FIRST_REMINDER),
        (NOON.date(), sandbox_id, "feed", "morning", SANDBOX_BASELINE),
        (NEXT_NOON.date(), sandbox_id, "feed", "late but newer", SANDBOX_BASELINE),
        (
            NEXT_NOON.date(),
            talk_page_id,
            "feed",
            "Welcome",
            f"Welcome\n\n{SECOND_REMINDER}",
        ),
    ]
    snapshot = Snapshot(spark, output, source)
    assert values(snapshot.page.filter("page_namespace > 2"), "page_id") == [
        sandbox_id,
        talk_page_id,
    ]
    revision_texts = set(values(snapshot.revision, "rev_text"))
    assert revision_texts >= {
        "old",
        "morning",
        "late and outdated",
        "late but newer",
        "Welcome",
        FIRST_REMINDER,
    }
    assert "still to come" not in revision_texts


def test_failure_after_merge_does_not_lose_or_duplicate_revisions(
    spark, wiki, output, monkeypatch
):
    wiki.event(wiki.page(SANDBOX, "old", PROJECT), "newer")
    source = wiki.write()

    def fail_save(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(RevisionLog, "save", fail_save)
        run_jobs_on_changing_wiki(spark, source, output, run_times=[NOON])
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    path_args = ["--source", str(source), "--output", str(output)]
    for run_time in ("2024-01-15T12:00", "2024-01-15T13:00+01:00"):
        cli.main(
            [
                "run_jobs_on_changing_wiki",
                *path_args,
                "--actor-id",
                "7",
                "--run-times",
                run_time,
            ]
        )

    history = rows(Snapshot(spark, output, source).revision, "rev_text", "rev_actor")
    assert history == [("newer", None), ("old", None), (SANDBOX_BASELINE, 7)]


def test_event_rev_id_is_reassigned_on_collision_with_saved_edit(spark, wiki, output):
    sandbox_id = wiki.page(SANDBOX, "old", PROJECT)
    article_id = wiki.page("Oak")
    source = wiki.write()
    run_jobs_on_changing_wiki(spark, source, output, run_times=[NOON])
    existing_rev_id = max(values(Snapshot(spark, output, source).revision, "rev_id"))

    wiki.add(
        "recentchanges",
        1,
        NEXT_NOON,
        "edit",
        article_id,
        0,
        "Oak",
        existing_rev_id,
        None,
        None,
        None,
        "tree",
    )
    wiki.write("recentchanges")
    run_jobs_on_changing_wiki(spark, source, output, run_times=[NEXT_NOON])

    snapshot = Snapshot(spark, output, source)
    current_texts = rows(
        with_text(snapshot.page, snapshot.revision), "page_id", "page_text"
    )
    assert current_texts == [(sandbox_id, SANDBOX_BASELINE), (article_id, "tree")]


def test_merged_revisions_are_attributed_to_their_editors(spark, wiki, output):
    ada_id, _ = wiki.editor("Ada")
    page_id = wiki.page("Oak", "first")
    for hour, user in enumerate(["Ada", "ada", "Newcomer", None]):
        wiki.event(page_id, f"by {user}", at(hours=hour), user=user)
    run_jobs_on_changing_wiki(spark, wiki.write(), output, run_times=[NOON])

    def get_attributed_revisions():
        revisions_df = Snapshot(spark, output, wiki.folder).revision
        assert revisions_df.count() == 5
        assert not any(
            "actor" in file for file in revisions_df.drop("rev_actor").inputFiles()
        )
        return rows(
            revisions_df.filter("rev_actor IS NOT NULL"), "rev_text", "rev_actor"
        )

    assert get_attributed_revisions() == [("by Ada", ada_id)]
    newcomer_id, _ = wiki.editor("Newcomer")
    wiki.write("actor")
    assert get_attributed_revisions() == [
        ("by Ada", ada_id),
        ("by Newcomer", newcomer_id),
    ]


def test_faulty_edit_from_feed_can_be_rolled_back(spark, wiki, output):
    wiki.editor("Robot", groups=["bot"])
    page_id = wiki.page("Oak", "sound")
    wiki.event(
        page_id, "garbled", at(hours=1), parent=wiki.latest[page_id], user="Robot"
    )
    source = [output, wiki.write()]
    run_jobs_on_changing_wiki(spark, source, output, run_times=[NOON])

    rollbacks_df = roll_back_faulty_edits(spark, source, output, last_day=NOON.date())

    assert rows(rollbacks_df, "page_id", "status") == [(page_id, "restore")]
    snapshot = Snapshot(spark, *source)
    assert values(with_text(snapshot.page, snapshot.revision), "page_text") == ["sound"]


def test_later_runs_do_not_refetch_revision_text(spark, wiki, saved_tables):
    wiki.subscribe("Ada", SCHEDULE)
    run_jobs_on_changing_wiki(spark, wiki.write(), run_times=[NOON, NEXT_NOON])
    text_fetches = [
        df for df, _ in saved_tables if df.columns == ["rev_id", "rev_text"]
    ]
    assert len(text_fetches) == 1
