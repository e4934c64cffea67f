"""Read a wiki snapshot's Parquet tables using the declared schemas."""

import os
from collections.abc import Sequence
from copy import copy
from functools import cached_property, reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from wikiops import filesystem
from wikiops.operators.pruning import prefilter_by_ids
from wikiops.operators.texts import revision_digests
from wikiops.operators.tuning import prepare_for_skew_join
from wikiops.scratch import MaterializedTable, read_materialized_tables
from wikiops.sinks.commits import CommitLog
from wikiops.sinks.journal import (
    PAGE_COLUMNS,
    SAVED_REVISIONS,
    SNAPSHOT,
    Journal,
    conform_to_schema,
)
from wikiops.sinks.tables import KeyedTable
from wikiops.sources.schemas import SCHEMAS, validate_schema

# A larger backlog is split into multiple micro-batches, each committed separately.
MICRO_BATCH_BYTES = 256 * 2**30

# Current-text indexes: subfolder, schema, and the partition value for revisions referenced by
# pages in more than one namespace.
TEXT_INDEXES = "current_texts"
TEXT_INDEX_SCHEMA = "rev_id bigint, rev_text string, namespace int"
MULTIPLE_NAMESPACES = -1

# Digest indexes: subfolder and schema. Each row comes from either the event ``rc_id`` or the
# revision history file whose fingerprint is ``file``.
DIGEST_INDEXES = "revision_digests"
DIGEST_INDEX_SCHEMA = (
    "rev_id bigint, page_id bigint, origin string, text_bytes bigint, digest binary, "
    "rc_id bigint, file bigint"
)

Folder = str | os.PathLike


def _table_property(name: str) -> property:
    return property(lambda snapshot: snapshot.table(name), doc=f"The ``{name}`` table.")


class Snapshot:
    """Wiki tables in one or more folders, each read from the first folder that contains it.

    A table is stored either as a file or folder named ``<name>.parquet``, or as a job's output
    table. Use multiple folders to separate central tables from local ones, or to overlay a job's
    output on its input snapshot. Edits saved in a folder are applied unless that folder is listed
    after the one containing the revision table.

    If `verify` is set, each table's files are validated against its schema on first access.
    """

    page = _table_property("wiki_page")
    revision = _table_property("revision")
    categorylinks = _table_property("categorylinks")
    linktarget = _table_property("linktarget")
    pagelinks = _table_property("pagelinks")
    templatelinks = _table_property("templatelinks")
    actor = _table_property("actor")
    user_groups = _table_property("user_groups")
    globaluser = _table_property("globaluser")
    triage = _table_property("pagetriage_page")
    pending_changes = _table_property("pending_changes")
    recentchanges = _table_property("recentchanges")

    def __init__(self, spark: SparkSession, *folders: Folder, verify: bool = False):
        self.spark = spark
        self.folders = [os.fspath(folder).rstrip("/") for folder in folders]
        self._verify = verify
        self._tables: dict[str, DataFrame] = {}
        self._fetched_ids: list[MaterializedTable] = []
        self._fetched_texts: list[MaterializedTable] = []
        self._chosen_saves: list[str] | None = None

    def has(self, name: str) -> bool:
        """Return whether the table exists in any of the folders."""
        return bool(self._find(name))

    def table(self, name: str) -> DataFrame:
        """Return a table with exactly its declared columns."""
        if name == "wiki_page" and self._journals:
            return self.page_states().select(SCHEMAS[name].names)
        df = self._unedited(name)
        if name == "revision" and self._journals:
            return df.union(
                self._credited(self._saved.filter("NOT known")).select(df.columns)
            )
        return df

    def page_states(self) -> DataFrame:
        """Return the pages with `PAGE_COLUMNS`, which record the provenance of each page's state."""
        return self._page_states

    def saved_bases(self) -> DataFrame | None:
        """Return each saved ``rev_id`` with ``wiki_latest``, the upstream revision it is based on."""
        if not self._journals:
            return None
        return self._saved.filter("rev_id != wiki_latest").select(
            "rev_id", "wiki_latest"
        )

    def texts(self) -> DataFrame:
        """Return ``rev_id`` and ``rev_text`` from the prefetched texts, if any, or all revisions."""
        if self._fetched_texts:
            return self._and_saved(read_materialized_tables(self._fetched_texts))
        return self.revision.select("rev_id", "rev_text")

    def current_revisions(self, *namespaces: int) -> DataFrame:
        """Return ``rev_id`` and ``rev_text`` for at least the current revisions in `namespaces`.

        Defaults to all namespaces. Reads the current-text index plus any edits saved since, and
        falls back to `texts` if this snapshot has no index.
        """
        if not (paths := self._text_index()):
            return self.texts()
        texts = self.spark.read.schema(TEXT_INDEX_SCHEMA).parquet(*paths)
        if namespaces:
            texts = texts.filter(
                col("namespace").isin(*namespaces, MULTIPLE_NAMESPACES)
            )
        texts = self._and_saved(texts.drop("namespace"))
        states = [journal.state for journal in self._journals]
        if not any(state.known or state.snapshot != self.version() for state in states):
            return texts
        # A feed event pointed a page at a historical revision, which may be missing from the index.
        known_revisions = (
            self._saved.filter("known").select(texts.columns).dropDuplicates(["rev_id"])
        )
        return texts.join(known_revisions, "rev_id", "left_anti").union(known_revisions)

    def digests(self, revision_ids: DataFrame, with_feed: bool = False) -> DataFrame:
        """Return ``rev_id`` and ``digest`` for at least the readable revisions in `revision_ids`.

        No text is read if this snapshot has a digest index. Set `with_feed` to include revisions
        received from the feed since the snapshot; this requires the index.
        """
        if not (paths := self._digest_index()):
            if with_feed:
                raise FileNotFoundError(
                    "Add the output of index_revision_digests to the source"
                )
            return revision_digests(
                prefilter_by_ids(self.texts(), "rev_id", revision_ids)
            )
        if with_feed:
            folder = paths[0].rpartition("/")[0]
            indexed = KeyedTable(
                self.spark, folder, ["rev_id"], DIGEST_INDEX_SCHEMA
            ).read()
            if self._journals:
                indexed = indexed.join(
                    self._saved.filter("NOT known"), "rev_id", "left_anti"
                )
        else:
            base_index = self.spark.read.schema(DIGEST_INDEX_SCHEMA).parquet(paths[0])
            indexed = base_index.filter(col("origin") == SNAPSHOT)
        digests = self._and_saved(indexed.select("rev_id", "digest")).filter(
            "digest IS NOT NULL"
        )
        return prefilter_by_ids(digests, "rev_id", revision_ids)

    def has_digests(self) -> bool:
        """Return whether this snapshot has a digest index."""
        return bool(self._digest_index())

    def with_texts_fetched(
        self, *revision_ids: DataFrame, earlier: "Snapshot | None" = None
    ) -> "Snapshot":
        """Return a view with the texts of `revision_ids` prefetched, for steps that need only those.

        Eagerly scans the revision history once for all steps. Skips the scan if a text index
        exists, and reuses texts already fetched by an `earlier` view of the same snapshot.
        """
        if self._text_index() or not revision_ids:
            return self
        view, earlier = copy(self), earlier or self
        view._fetched_ids, view._fetched_texts = (
            earlier._fetched_ids,
            earlier._fetched_texts,
        )
        requested_ids = reduce(DataFrame.union, revision_ids).toDF("rev_id")
        fetched_ids = (
            read_materialized_tables(view._fetched_ids)
            if view._fetched_ids
            else requested_ids.limit(0)
        )
        missing_ids = MaterializedTable(
            requested_ids.join(self._and_saved(fetched_ids), "rev_id", "left_anti")
        )
        if missing_ids.count or not view._fetched_ids:
            history = self._unedited("revision").select("rev_id", "rev_text")
            texts = prefilter_by_ids(history, "rev_id", missing_ids.rows).join(
                missing_ids.rows, "rev_id", "semi"
            )
            view._fetched_ids = [*view._fetched_ids, missing_ids]
            view._fetched_texts = [*view._fetched_texts, MaterializedTable(texts)]
        return view

    def version(self) -> str:
        """Return a fingerprint of the page and revision files. Saved edits do not affect it."""
        return self._version

    def text_index_name(self) -> str:
        """Return the name of the current-text index, versioned by its source tables."""
        return f"{TEXT_INDEXES}/{self.version()}"

    def digest_index_name(self) -> str:
        """Return the name of the digest index, versioned by the revision table."""
        return f"{DIGEST_INDEXES}/{self._digest(self._find('revision'))}"

    def versions(self) -> list[str]:
        """Return one version string per existing table, which changes whenever its files do."""
        table_paths = {name: self._find(name) for name in SCHEMAS}
        table_paths["wiki_page"] += [journal.steps[-1] for journal in self._journals]
        return [
            f"{name} {self._digest(paths)}"
            for name, paths in table_paths.items()
            if paths
        ]

    def stream(self, name: str, every: str | None = None) -> DataFrame:
        """Read a table as a stream that also picks up new files in its folder.

        A job's output table is updated through commits, which may overwrite it entirely. Its
        current contents can be streamed once, but setting a trigger interval with `every` raises
        `ValueError`.
        """
        paths = self._require(name)
        if every and not paths[0].endswith(".parquet"):
            raise ValueError(
                f"A running stream would miss later writes to {name}, which a job wrote. "
                f"Follow a folder {name}.parquet instead, or start the stream anew for each write"
            )
        parent = paths[0].rpartition("/")[0]
        # The file source requires a directory or a glob; a glob can also match a single file.
        pattern = "{" + ",".join(path.rpartition("/")[2] for path in paths) + "}"
        reader = self.spark.readStream.option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
        return reader.schema(self.table(name).schema).parquet(f"{parent}/{pattern}")

    def reopened(self, verify: bool = False) -> "Snapshot":
        """Return a refreshed view of the same folders that includes newly written files."""
        view = Snapshot(self.spark, *self.folders, verify=verify)
        view._chosen_saves = self._chosen_saves
        return view

    def before_saves(self, *folders: str) -> "Snapshot":
        """Return a view that excludes the edits saved in `folders`."""
        excluded_paths = {
            filesystem.qualify_path(self.spark, folder) for folder in folders
        }
        qualified_paths = (
            filesystem.qualify_path(self.spark, f) for f in self._folders_with_saves()
        )
        return self._with_saves(
            [path for path in qualified_paths if path not in excluded_paths]
        )

    def after_saves(self, folder: str) -> "Snapshot":
        """Return a view that applies the edits saved in `folder` after all others."""
        return self._with_saves([folder, *self._folders_with_saves()])

    def _with_saves(self, folders: list[str]) -> "Snapshot":
        view = self.reopened(self._verify)
        view._chosen_saves = folders
        return view

    def _folders_with_saves(self) -> list[str]:
        if self._chosen_saves is not None:
            return self._chosen_saves
        candidates = []
        for folder in self.folders:
            candidates.append(folder)
            if len(candidates) == len(self.folders) or self._find_in(
                folder, "revision"
            ):
                break
        return [
            f
            for f in candidates
            if filesystem.exists(self.spark, f"{f}/{SAVED_REVISIONS}")
        ]

    @cached_property
    def _journals(self) -> list[Journal]:
        """The journals overlaid on the snapshot, lowest precedence first."""
        journals = (
            Journal(self.spark, folder)
            for folder in reversed(self._folders_with_saves())
        )
        return [journal for journal in journals if journal.steps]

    @cached_property
    def _version(self) -> str:
        return self._digest(self._find("wiki_page") + self._find("revision"))

    @cached_property
    def _page_states(self) -> DataFrame:
        defaults = (
            f"'{SNAPSHOT}' AS origin",
            "page_latest AS wiki_latest",
            "false AS removed",
        )
        pages = conform_to_schema(
            self._unedited("wiki_page").selectExpr("*", *defaults), PAGE_COLUMNS
        )
        for journal in self._journals:
            pages = journal.laid_over(pages, self.version())
        return pages

    @cached_property
    def _saved(self) -> DataFrame:
        history = self._unedited("revision")
        revisions = (
            journal.revisions_on(history, self.version()) for journal in self._journals
        )
        return reduce(DataFrame.unionByName, revisions)

    def _and_saved(self, revisions: DataFrame) -> DataFrame:
        """Union the snapshot's `revisions` with the same columns of the revisions saved since."""
        if not self._journals:
            return revisions
        return revisions.union(
            self._saved.filter("NOT known").select(revisions.columns)
        )

    def _credited(self, saved_revisions: DataFrame) -> DataFrame:
        """Populate ``rev_actor`` for feed revisions, which only carry a user name.

        The lookup runs at read time, so a new editor resolves as soon as a snapshot includes them.
        Spark prunes the join from plans that don't use the column.
        """
        if not self.has("actor"):
            return saved_revisions
        actors_by_name = self.actor.groupBy(col("actor_name").alias("user_name"))
        actor_lookup = prepare_for_skew_join(
            actors_by_name.agg(F.min("actor_id").alias("actor_id"))
        )
        joined = saved_revisions.join(actor_lookup, "user_name", "left")
        return joined.withColumn("rev_actor", coalesce("rev_actor", "actor_id"))

    def _unedited(self, name: str) -> DataFrame:
        if name not in self._tables:
            paths = self._require(name)
            if self._verify:
                validate_schema(
                    name, self.spark.read.parquet(*paths).schema, SCHEMAS[name]
                )
            self._tables[name] = self.spark.read.schema(SCHEMAS[name]).parquet(*paths)
        return self._tables[name]

    def _text_index(self) -> list[str]:
        return self._find(self.text_index_name()) if self._holds(TEXT_INDEXES) else []

    def _digest_index(self) -> list[str]:
        return (
            self._find(self.digest_index_name()) if self._holds(DIGEST_INDEXES) else []
        )

    def _holds(self, subfolder: str) -> bool:
        return any(
            filesystem.exists(self.spark, f"{f}/{subfolder}") for f in self.folders
        )

    def _digest(self, paths: list[str]) -> str:
        fingerprints = "\n".join(
            filesystem.get_path_fingerprint(self.spark, path) for path in paths
        )
        return sha256(fingerprints.encode()).hexdigest()[:16]

    def _find(self, name: str) -> list[str]:
        return next(
            filter(None, (self._find_in(folder, name) for folder in self.folders)), []
        )

    def _find_in(self, folder: str, name: str) -> list[str]:
        parquet_path = f"{folder}/{name}.parquet"
        if filesystem.exists(self.spark, parquet_path):
            return [parquet_path]
        return CommitLog(self.spark, f"{folder}/{name}").live()

    def _require(self, name: str) -> list[str]:
        if paths := self._find(name):
            return paths
        raise FileNotFoundError(f"Table {name} is not in {' or '.join(self.folders)}")


Source = Folder | Sequence[Folder] | Snapshot


def open_snapshot(spark: SparkSession, source: Source) -> Snapshot:
    """Resolve a job's `source` (a folder, a sequence of folders or a `Snapshot`) to a snapshot."""
    if isinstance(source, Snapshot):
        return source
    return (
        Snapshot(spark, source)
        if isinstance(source, Folder)
        else Snapshot(spark, *source)
    )
