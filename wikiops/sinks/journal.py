"""Journal of the changes that jobs have applied on top of a snapshot, stored in their output folder.

Each commit (a "step") contains the new revisions, the changed page rows and a small `JournalState`.
The revisions are written last, to the ``saved_revisions`` table, and the commit becomes visible only
after that write. Commits are therefore atomic even if the job is interrupted.

The snapshot's tables are never rewritten: changed pages are merged on read.
"""

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from wikiops import filesystem
from wikiops.operators.ordering import latest_per_key
from wikiops.operators.pages import PAGE_NAME_KEY
from wikiops.operators.pruning import bloom_filter
from wikiops.operators.tuning import MAX_BROADCAST_KEYS
from wikiops.sinks.commits import (
    CommitLog,
    get_commit_number,
    create_writer_without_marker,
)
from wikiops.sources.schemas import SCHEMAS

SAVED_REVISIONS = "saved_revisions"
SAVED_PAGES = "saved_pages"

# Possible origins of a revision.
SNAPSHOT, FEED, BOT = "snapshot", "feed", "bot"

# Optional metadata that a job can record with a saved revision.
DETAIL_COLUMNS = {
    "title": "string",
    "job": "string",
    "summary": "string",
    "minor": "boolean",
    "old_text": "string",
    "sections": "int",
}


def _build_column_types(table: str, **extra_columns: str) -> dict[str, str]:
    dtypes = {
        column.name: column.dataType.simpleString() for column in SCHEMAS[table]
    } | extra_columns
    return {
        name: dtype.replace("timestamp", "timestamp_ltz")
        for name, dtype in dtypes.items()
    }


# ``wiki_latest`` is the latest upstream wiki revision that a row is based on. A revision is
# ``known`` if it already existed in the history with the same id and text.
REVISION_COLUMNS = _build_column_types(
    "revision",
    origin="string",
    base_origin="string",
    wiki_latest="bigint",
    known="boolean",
    digest="binary",
    rc_id="bigint",
    user_name="string",
    run="string",
    run_date="date",
    **DETAIL_COLUMNS,
)
# ``rc_timestamp`` and ``rc_id`` identify the last feed event applied to a page.
PAGE_COLUMNS = _build_column_types(
    "wiki_page",
    origin="string",
    wiki_latest="bigint",
    removed="boolean",
    rc_timestamp="timestamp",
    rc_id="bigint",
)

_STATE_FILE = "_state.json"


@dataclass(frozen=True)
class JournalState:
    """Metadata that lets a writer resume without scanning a table.

    `snapshot` is the snapshot version that the journal is based on. Locally assigned ids range from
    `first_id` (inclusive) to `next_id` (exclusive). `pages` and `known` are upper bounds on the
    number of changed pages and known revisions. `marks` holds the markers of completed runs.
    """

    snapshot: str
    first_id: int
    next_id: int
    pages: int = 0
    known: int = 0
    marks: list[str] = field(default_factory=list)


def conform_to_schema(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Select and cast exactly `columns` from `df`, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    source_exprs = (name if name in existing_columns else "NULL" for name in columns)
    return df.selectExpr(
        *map("CAST({} AS {}) AS {}".format, source_exprs, columns.values(), columns)
    )


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


class Journal:
    """The completed commits in `folder` at the time of opening. `state` is None if there are none."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._log = CommitLog(spark, f"{folder}/{SAVED_REVISIONS}")
        self.steps = self._log.live()
        self.state: JournalState | None = None
        if self.steps:
            state_path = f"{self._pages_of(self.steps[-1])}/{_STATE_FILE}"
            self.state = JournalState(
                **json.loads(filesystem.read_bytes(spark, state_path))
            )

    def revisions(self) -> DataFrame:
        """Return the revisions from all commits, with the `REVISION_COLUMNS` schema."""
        return self.spark.read.schema(_to_ddl(REVISION_COLUMNS)).parquet(*self.steps)

    def pages(self) -> DataFrame:
        """Return the latest row for each changed page, with the `PAGE_COLUMNS` schema."""
        df = self.spark.read.schema(_to_ddl(PAGE_COLUMNS)).parquet(
            *map(self._pages_of, self.steps)
        )
        if len(self.steps) <= 1:
            return df
        versioned_df = df.withColumn("step", col("_metadata.file_path"))
        return latest_per_key(versioned_df, ["page_id"], ["step"]).drop("step")

    def add_step(
        self,
        revisions: DataFrame,
        pages: DataFrame,
        state: JournalState,
        full: bool = False,
    ) -> None:
        """Write a commit. If `full` is true, it replaces all earlier commits.

        Raises `Overtaken` if another job has committed since this journal was opened.
        """

        def write_commit(path: str) -> None:
            conform_to_schema(pages, PAGE_COLUMNS).write.parquet(self._pages_of(path))
            state_json = json.dumps(asdict(state)).encode()
            filesystem.write_bytes(
                self.spark, f"{self._pages_of(path)}/{_STATE_FILE}", state_json
            )
            create_writer_without_marker(
                conform_to_schema(revisions, REVISION_COLUMNS)
            ).parquet(path)

        commit_path = self._log.commit(
            write_commit, full, get_commit_number(self.steps[-1]) if self.steps else 0
        )
        self.steps, self.state = (
            [commit_path] if full else [*self.steps, commit_path]
        ), state

    def revisions_on(self, history: DataFrame, version: str) -> DataFrame:
        """Return `revisions`, flagging those in a newer snapshot's `history` as ``known``."""
        revisions = self.revisions()
        if version == self.state.snapshot:
            return revisions
        candidates = bloom_filter(history, "rev_id", revisions.select("rev_id"))
        flagged_df = revisions.join(
            candidates.selectExpr("rev_id", "true AS listed"), "rev_id", "left"
        )
        return flagged_df.withColumn("known", expr("known OR listed IS TRUE")).drop(
            "listed"
        )

    def pages_on(self, base_pages: DataFrame, version: str) -> DataFrame:
        """Return the page changes that still apply to `base_pages` from snapshot `version`.

        A newer snapshot takes precedence for pages that have since been edited or deleted upstream,
        and in name conflicts with pages that a job created. All other changes are retained.
        """
        changes = self.pages()
        first_id = self.state.first_id
        if version == self.state.snapshot:
            return changes
        id_candidates = bloom_filter(base_pages, "page_id", changes.select("page_id"))
        title_candidates = bloom_filter(
            base_pages, "page_title", changes.select("page_title")
        )
        existing_names = title_candidates.selectExpr(
            *PAGE_NAME_KEY, "true AS name_taken"
        ).distinct()
        still_applies = f"""
            CASE WHEN listed BETWEEN {first_id} AND page_latest THEN true
                 WHEN listed IS NOT NULL THEN listed <= wiki_latest
                 WHEN page_id >= {first_id} THEN name_taken IS NULL
                 ELSE rc_id IS NOT NULL END
        """
        return (
            changes.join(
                id_candidates.selectExpr("page_id", "wiki_latest AS listed"),
                "page_id",
                "left",
            )
            .join(existing_names, PAGE_NAME_KEY, "left")
            .filter(still_applies)
            .select(*PAGE_COLUMNS)
        )

    def laid_over(self, base_pages: DataFrame, version: str) -> DataFrame:
        """Return `base_pages` from snapshot `version` with the journal's changes applied."""
        changes = self.pages_on(base_pages, version)
        changed_ids = changes.select("page_id")
        hinted_ids = (
            broadcast(changed_ids)
            if self.state.pages <= MAX_BROADCAST_KEYS
            else changed_ids
        )
        return base_pages.join(hinted_ids, "page_id", "left_anti").unionByName(
            changes.filter("NOT removed")
        )

    def _pages_of(self, commit_path: str) -> str:
        return f"{self.folder}/{SAVED_PAGES}/{commit_path.rpartition('/')[2]}"
