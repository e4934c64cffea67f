"""Persist edits as new revisions so that they are visible to later runs.

The wiki assigns auto-incrementing ids from 1 and keeps doing so while jobs run. To avoid collisions,
saved revisions and new pages use a separate local id range, far above any id the wiki will reach.
"""

import logging
from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from wikiops.functions.expressions import text_digest
from wikiops.functions.times import instant, utc_date
from wikiops.operators.feed import (
    EVENT_ORDER,
    changes_since,
    check_revision_id_conflicts,
)
from wikiops.operators.ordering import latest_per_key, number_rows
from wikiops.operators.pages import PAGE_NAME_KEY
from wikiops.operators.pruning import bloom_filter, prefilter_by_ids
from wikiops.scratch import MaterializedTable, materialize
from wikiops.sinks.commits import Overtaken
from wikiops.sinks.journal import BOT, DETAIL_COLUMNS, FEED, Journal, JournalState
from wikiops.sinks.output import Output
from wikiops.sinks.tables import COMPACT_AFTER
from wikiops.sources.snapshot import Snapshot

logger = logging.getLogger(__name__)

# Start of the local id range, and the gap to leave above any existing id in or near that range.
FIRST_LOCAL_ID = 2**62
ID_MARGIN = 2**40

# The columns in each table that hold page or revision ids.
ID_COLUMNS = {
    "wiki_page": ["page_id", "page_latest"],
    "revision": ["rev_id", "rev_page", "rev_parent_id"],
    "recentchanges": ["rc_cur_id", "rc_this_oldid", "rc_last_oldid"],
    "pending_changes": ["page_id", "revid", "stable_revid"],
    "categorylinks": ["cl_from"],
    "templatelinks": ["tl_from"],
    "pagelinks": ["pl_from"],
    "pagetriage_page": ["ptrp_page_id"],
}


class RevisionLog:
    """Log of saved edits and merged feed events, stored in `output` on top of `snapshot`.

    Local ids stay above all ids in `tables`; this is checked once per snapshot. When opened with a
    newer snapshot, the log is rebased onto it and retains every saved edit; see `Journal.pages_on`.

    Multiple jobs can use the log concurrently. A conflicting commit raises `Overtaken` and
    leaves the history unchanged; the job must then reopen the log and recompute its changes.
    """

    def __init__(
        self,
        snapshot: Snapshot,
        output: Output,
        tables: Iterable[str] = ("wiki_page", "revision"),
    ):
        self._base = snapshot.before_saves(output.path)
        self._journal = Journal(snapshot.spark, output.path)
        self._state = self._journal.state
        if self._state is None:
            first_id = (
                self._free_id(tables, FIRST_LOCAL_ID - ID_MARGIN) or FIRST_LOCAL_ID
            )
            self._state = JournalState(self._base.version(), first_id, first_id)
        elif self._state.snapshot != self._base.version():
            self._rewrite(
                self._free_id(tables, self._state.next_id) or self._state.next_id
            )
        elif len(self._journal.steps) >= COMPACT_AFTER:
            self._rewrite(self._state.next_id)

    def has(self, mark: str) -> bool:
        """Return whether the run marker `mark` has been committed."""
        return mark in self._state.marks

    def saves(self) -> DataFrame:
        """Return the revisions saved by jobs. ``page_id`` is null for pages created by this log."""
        upstream_page_id = when(col("rev_page") < self._state.first_id, col("rev_page"))
        return (
            self._journal.revisions()
            .filter(col("origin") == BOT)
            .withColumn("page_id", upstream_page_id)
        )

    def snapshot(self) -> Snapshot:
        """Return the snapshot with all commits so far applied and the feed in its current state."""
        return self._base.after_saves(self._journal.folder)

    def save(
        self,
        edits: DataFrame,
        run: str,
        time: datetime,
        marks: Iterable[str] = (),
        actor_id: int | None = None,
    ) -> None:
        """Atomically commit `edits` (at most one per page) and the markers `marks` for job `run`.

        `edits` has ``page_id``, ``base_rev_id``, ``new_text`` and any of the `DETAIL_COLUMNS`. An
        edit that creates a page has a null id, plus ``page_namespace`` and ``page_title``. Edits with
        a stale base revision are skipped, so nothing is saved twice. `edits` is read more than once.

        If other jobs have committed since this log was opened, the write is retried on top of their
        commits, unless they changed any of the same pages or recorded any of the same markers.
        """
        numbered_edits = number_rows(
            self._on_current_pages(edits), ["page_id", *PAGE_NAME_KEY]
        )
        count, marks = numbered_edits.count(), [
            mark for mark in marks if not self.has(mark)
        ]
        if not count and not marks:
            return
        new_revisions = numbered_edits.withColumns(
            {
                "removed": lit(False),
                "rev_actor": lit(actor_id),
                "rev_timestamp": instant(time),
                "digest": text_digest("rev_text"),
                "known": lit(False),
                **_build_audit_columns(BOT, run, time),
            }
        )
        while True:
            try:
                return self._add_saves(new_revisions, count, marks)
            except Overtaken:
                journal = Journal(self._journal.spark, self._journal.folder)
                if self._clashes(journal, new_revisions, marks):
                    raise
                self._journal, self._state = journal, journal.state

    def merge(self, events: DataFrame, run: str, time: datetime) -> None:
        """Merge the unprocessed feed `events` up to `time` in a single commit.

        Every revision is added to the history, under a new id if its own already exists with different
        text. The latest event for a page replaces or deletes it, overriding any job's edits, unless a
        later event was already merged. A feed page replaces a job-created page with the same name.
        """
        eligible_events = events.filter(col("rc_timestamp") <= instant(time))
        new_events = MaterializedTable(
            self._unmerged(eligible_events), top=F.max(greatest("page_id", "rev_id"))
        )
        if not new_events.count:
            return
        candidates = prefilter_by_ids(
            eligible_events, "rc_id", new_events.rows.select("rc_id")
        )
        distinct_texts = (
            candidates.selectExpr("rc_id", "rc_text AS rev_text")
            .distinct()
            .hint("merge")
        )
        enriched_df = new_events.rows.join(distinct_texts, "rc_id").withColumn(
            "digest", text_digest("rev_text")
        )
        checked_events = MaterializedTable(
            check_revision_id_conflicts(
                materialize(enriched_df), self.snapshot().revision
            ),
            known=count_if("known"),
            clashes=count_if("clashes"),
        )
        max_id = new_events.measures["top"]
        next_id = self._state.next_id
        next_id = _add_id_margin(max_id) if max_id >= next_id else next_id
        merged_events = checked_events.rows.filter("NOT clashes")
        if checked_events.measures["clashes"]:
            numbered_conflicts = number_rows(
                checked_events.rows.filter("clashes"), ["rc_id"]
            )
            reassigned_df = numbered_conflicts.withColumn(
                "rev_id", col("pos") + (next_id - 1)
            )
            merged_events = merged_events.unionByName(reassigned_df.drop("pos"))
        merged_events = merged_events.withColumns(_build_audit_columns(FEED, run, time))
        column_mapping = {"page_id": "rev_page", "rc_timestamp": "rev_timestamp"}
        self._add_step(
            merged_events.filter("NOT removed").withColumnsRenamed(column_mapping),
            self._pages_after(merged_events),
            next_id=next_id + checked_events.measures["clashes"],
            pages=self._state.pages + new_events.count,
            known=self._state.known + checked_events.measures["known"],
        )

    def _add_saves(
        self, new_revisions: DataFrame, count: int, marks: list[str]
    ) -> None:
        """Assign the next available ids to `new_revisions` in ``pos`` order and commit them."""
        local_id = col("pos") + (self._state.next_id - 1)
        page_id = coalesce("page_id", local_id)
        id_columns = {
            "page_id": page_id,
            "page_latest": local_id,
            "rev_id": local_id,
            "rev_page": page_id,
        }
        revisions_with_ids = new_revisions.withColumns(id_columns)
        self._add_step(
            revisions_with_ids.drop("rc_id"),
            revisions_with_ids,
            next_id=self._state.next_id + count,
            pages=self._state.pages + count,
            marks=self._state.marks + marks,
        )

    def _clashes(
        self, journal: Journal, new_revisions: DataFrame, marks: list[str]
    ) -> bool:
        """Return whether `new_revisions` or `marks` conflict with the commits in `journal`."""
        state = journal.state
        if (state.snapshot, state.first_id) != (
            self._state.snapshot,
            self._state.first_id,
        ):
            return True
        if not set(marks).isdisjoint(state.marks):
            return True
        pages = journal.pages()
        base_versions = new_revisions.selectExpr(
            "page_id", "rev_parent_id", "rc_id AS base_event"
        )
        is_stale = "removed OR page_latest != rev_parent_id OR rc_id IS DISTINCT FROM base_event"
        edit_conflicts = pages.join(base_versions, "page_id").filter(is_stale)
        name_conflicts = pages.filter("NOT removed").join(
            new_revisions.filter("page_id IS NULL"), PAGE_NAME_KEY, "semi"
        )
        return (
            not edit_conflicts.select("page_id")
            .union(name_conflicts.select("page_id"))
            .isEmpty()
        )

    def _on_current_pages(self, edits: DataFrame) -> DataFrame:
        """Join `edits` to their pages, dropping edits whose base revision is stale."""
        pages = bloom_filter(
            self.snapshot().page_states(), "page_id", edits.select("page_id")
        )
        current_pages = pages.select("page_id", struct("*").alias("page"))
        edit_columns = set(edits.columns)
        name_exprs = (
            f"coalesce(page.{c}, {c if c in edit_columns else 'NULL'}) AS {c}"
            for c in PAGE_NAME_KEY
        )
        return (
            edits.join(current_pages, "page_id", "left")
            .filter("page_id IS NULL OR base_rev_id = page.page_latest")
            .selectExpr(
                "page_id",
                *name_exprs,
                "coalesce(page.page_is_redirect, 0) AS page_is_redirect",
                "page.origin AS base_origin",
                *(f"page.{column}" for column in ("wiki_latest", *EVENT_ORDER)),
                "base_rev_id AS rev_parent_id",
                "new_text AS rev_text",
                *(column for column in DETAIL_COLUMNS if column in edit_columns),
            )
        )

    def _unmerged(self, events: DataFrame) -> DataFrame:
        """Return the events left to merge, without text. ``decides`` flags those that update a page."""
        last_applied = self._journal.pages().select(
            "page_id", struct(*EVENT_ORDER).alias("last")
        )
        is_newer = isnull("last") | (struct(*EVENT_ORDER) > col("last"))
        merged_ids = (
            self._journal.revisions().filter(col("origin") == FEED).select("rc_id")
        )
        return (
            changes_since(
                events, self._base.page_states().select("page_id", "wiki_latest")
            )
            .join(merged_ids, "rc_id", "left_anti")
            .join(last_applied, "page_id", "left")
            .withColumn("decides", is_newer)
            .filter("decides OR NOT removed")
            .drop("last")
        )

    def _pages_after(self, merged_events: DataFrame) -> DataFrame:
        newer_events = merged_events.filter("decides").drop("rev_text", "digest")
        latest_events = latest_per_key(newer_events, ["page_id"], EVENT_ORDER)
        pages = latest_events.withColumnRenamed("rev_id", "page_latest")
        superseded_pages = (
            self._journal.pages()
            .filter(f"page_id >= {self._state.first_id} AND NOT removed")
            .join(pages.filter("NOT removed"), PAGE_NAME_KEY, "left_semi")
            .join(pages, "page_id", "left_anti")
            .withColumn("removed", lit(True))
        )
        return pages.unionByName(superseded_pages, allowMissingColumns=True)

    def _add_step(
        self, revisions: DataFrame, pages: DataFrame, full=False, /, **state_updates
    ) -> None:
        self._journal.add_step(
            revisions, pages, replace(self._state, **state_updates), full
        )
        self._state = self._journal.state

    def _free_id(self, tables: Iterable[str], min_id: int) -> int | None:
        """Return an id safely above all ids in `tables`, or None if they are all below `min_id`.

        The predicate is pushed down to the Parquet reader, which usually needs only footer statistics.
        """
        id_dfs = [
            self._base.table(name)
            .filter(" OR ".join(f"{column} >= {min_id}" for column in ID_COLUMNS[name]))
            .selectExpr(f"greatest({min_id}, {', '.join(ID_COLUMNS[name])})")
            for name in tables
            if self._base.has(name)
        ]
        [max_id] = (
            reduce(DataFrame.union, id_dfs).toDF("id").select(F.max("id")).first()
        )
        return max_id and _add_id_margin(max_id)

    def _rewrite(self, next_id: int) -> None:
        """Compact the journal into a single commit, rebased onto the current snapshot."""
        journal = self._journal
        version = self._base.version()
        pages = MaterializedTable(journal.pages_on(self._base.page_states(), version))
        bot_edited_pages = journal.pages().filter(col("origin") == BOT)
        if superseded_count := bot_edited_pages.join(
            pages.rows, "page_id", "left_anti"
        ).count():
            logger.warning(
                "The snapshot has newer versions of %d pages that jobs saved",
                superseded_count,
            )
        revisions = journal.revisions_on(self._base.revision, version)
        is_duplicate = col("known") & (col("origin") == FEED)
        current_rev_ids = pages.rows.selectExpr("page_latest AS rev_id")
        referenced_duplicates = revisions.filter(is_duplicate).join(
            current_rev_ids, "rev_id", "left_semi"
        )
        retained_df = revisions.filter(~is_duplicate).unionByName(referenced_duplicates)
        counts = {"pages": pages.count, "known": retained_df.filter("known").count()}
        self._add_step(
            retained_df, pages.rows, True, snapshot=version, next_id=next_id, **counts
        )


def _add_id_margin(used_id: int) -> int:
    return used_id + min(ID_MARGIN, (2**63 - used_id) // 2)


def _build_audit_columns(origin: str, run: str, time: datetime) -> dict[str, Column]:
    return {"origin": lit(origin), "run": lit(run), "run_date": utc_date(instant(time))}
