"""Build text and digest indexes for jobs that read the same snapshot repeatedly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, lower, octet_length, when

from wikiops import filesystem
from wikiops.functions.expressions import text_digest
from wikiops.operators.feed import saves
from wikiops.operators.pruning import prefilter_by_ids
from wikiops.operators.texts import with_text
from wikiops.scratch import MaterializedTable, materialize
from wikiops.sinks.commits import CommitLog
from wikiops.sinks.journal import FEED, SNAPSHOT
from wikiops.sinks.output import Destination, Output
from wikiops.sinks.tables import KeyedTable
from wikiops.sources.snapshot import (
    DIGEST_INDEX_SCHEMA,
    DIGEST_INDEXES,
    MULTIPLE_NAMESPACES,
    Source,
    open_snapshot,
)

# Identifies a row's source file, distinguishing it even from an earlier file at the same path.
# Spark uses filters on this expression for file pruning, so only matching files are opened.
_FILE_FINGERPRINT_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def index_current_texts(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Write the current page texts to a separate index table, partitioned by namespace.

    Most jobs need only the current texts of one or two namespaces, a small fraction of the revision
    table. Jobs that include `output` in their `source` read just those partitions and produce the
    same results. The index is used only with the exact page and revision tables it was built from,
    and stays valid when edits are saved on top of them.

    Returns ``namespace``, ``texts`` (row count) and ``bytes`` (total text size).
    """
    snapshot = open_snapshot(spark, source)
    wiki = snapshot.before_saves(*snapshot.folders)
    min_ns = F.min("page_namespace")
    max_ns = F.max("page_namespace")
    namespace = (
        when(min_ns == max_ns, min_ns).otherwise(MULTIPLE_NAMESPACES).alias("namespace")
    )
    latest_revisions = wiki.page.groupBy("page_latest").agg(namespace)
    texts = (
        with_text(latest_revisions, wiki.revision, wanted=wiki.page)
        .filter("page_text IS NOT NULL")
        .selectExpr("page_latest AS rev_id", "page_text AS rev_text", "namespace")
        .orderBy("namespace", "rev_id")
    )
    index = Output(spark, output).table(wiki.text_index_name())
    return (
        index.replace(texts, partition_by="namespace")
        .groupBy("namespace")
        .agg(count("*").alias("texts"), F.sum(octet_length("rev_text")).alias("bytes"))
    )


def index_revision_digests(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Maintain an index of text digests, so revisions can be compared without reading their text.

    The first run hashes the full history. Later runs are incremental and read text only from new
    or replaced history files and from new revisions in the change feed. The pending-changes jobs
    use the index if their `source` includes `output`, but only with the exact history it was last
    updated from.

    Returns ``rev_id``, ``page_id``, ``origin`` ('snapshot' or 'feed'), ``text_bytes`` and the
    SHA-256 ``digest``; the last two are null if the text is hidden.
    """
    snapshot = open_snapshot(spark, source)
    wiki = snapshot.before_saves(*snapshot.folders)
    out = Output(spark, output)
    name = wiki.digest_index_name()
    index = _get_digest_table(out, name)
    if not index.exists():
        _initialize_index(out, name, wiki.revision)
    if wiki.has("recentchanges"):
        _add_saves(index, saves(wiki.recentchanges).filter("rc_this_oldid IS NOT NULL"))
    return (
        index.read().withColumn("digest", lower(F.hex("digest"))).drop("rc_id", "file")
    )


def _get_digest_table(out: Output, name: str) -> KeyedTable:
    return out.keyed_table(name, ["rev_id"], DIGEST_INDEX_SCHEMA)


def _initialize_index(out: Output, name: str, revisions: DataFrame) -> None:
    """Write the digests of `revisions` to table `name`, reusing the previous index if possible."""
    latest_index_log = CommitLog(out.spark, out.folder(f"{DIGEST_INDEXES}/latest"))
    entries = _hash_revisions(revisions)
    for path in latest_index_log.live():
        previous_index = _get_digest_table(
            out, filesystem.read_bytes(out.spark, f"{path}/name").decode()
        )
        if previous_index.exists():
            entries = _build_incremental_entries(previous_index.read(), revisions)
    _get_digest_table(out, name).replace(entries.sortWithinPartitions("rev_id"))
    latest_index_log.commit(
        lambda path: filesystem.write_bytes(out.spark, f"{path}/name", name.encode())
    )


def _build_incremental_entries(
    previous_index: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Build index entries for `revisions`, reusing `previous_index` rows for unchanged files.

    Feed entries are carried over unless their revision is now in `revisions`. If the two inputs
    share no files, they may belong to different wikis, so nothing is reused.
    """
    previous_files = _collect_file_fingerprints(previous_index, "file")
    current_files = _collect_file_fingerprints(revisions, _FILE_FINGERPRINT_EXPR)
    if previous_files.isdisjoint(current_files):
        return _hash_revisions(revisions)
    new_entries = materialize(
        _hash_revisions(
            revisions.filter(
                _is_in_files(_FILE_FINGERPRINT_EXPR, current_files - previous_files)
            )
        )
    )
    unchanged_entries = previous_index.filter(
        (col("origin") == SNAPSHOT)
        & ~_is_in_files("file", previous_files - current_files)
    )
    feed_entries = previous_index.filter(col("origin") == FEED).join(
        new_entries.select("rev_id"), "rev_id", "left_anti"
    )
    return unchanged_entries.unionByName(new_entries).unionByName(feed_entries)


def _collect_file_fingerprints(df: DataFrame, fingerprint_expr: str) -> set[int]:
    """Collect one fingerprint per file, which uses less driver memory than Spark's file listing."""
    return {
        value
        for [value] in df.selectExpr(f"{fingerprint_expr} AS file")
        .dropna()
        .distinct()
        .collect()
    }


def _is_in_files(fingerprint_expr: str, fingerprints: set[int]) -> Column:
    literals = ", ".join(f"{fingerprint}L" for fingerprint in fingerprints)
    return expr(f"{fingerprint_expr} IN ({literals})") if fingerprints else lit(False)


def _hash_revisions(revisions: DataFrame) -> DataFrame:
    return revisions.select(
        _build_index_columns(
            "rev_id", "rev_page", SNAPSHOT, "rev_text", file=_FILE_FINGERPRINT_EXPR
        )
    )


def _build_index_columns(
    rev_id_col: str,
    page_id_col: str,
    origin: str,
    text_col: str,
    rc_id: str = "NULL",
    file: str = "NULL",
) -> list[Column]:
    return [
        col(rev_id_col).alias("rev_id"),
        col(page_id_col).alias("page_id"),
        lit(origin).alias("origin"),
        octet_length(text_col).cast("bigint").alias("text_bytes"),
        text_digest(text_col).alias("digest"),
        expr(rc_id).cast("bigint").alias("rc_id"),
        expr(file).cast("bigint").alias("file"),
    ]


def _add_saves(index: KeyedTable, events: DataFrame) -> None:
    """Upsert each revision's first event, unless indexed from the snapshot or an earlier event."""
    by_revision = events.groupBy(col("rc_this_oldid").alias("saved_id"))
    first_events = materialize(by_revision.agg(F.min("rc_id").alias("event")))
    existing_entries = prefilter_by_ids(
        index.read().select("rev_id", "rc_id"),
        "rev_id",
        first_events.select("saved_id"),
    )
    is_indexed = expr("rev_id = saved_id AND (rc_id IS NULL OR rc_id <= event)")
    new_events = MaterializedTable(
        first_events.join(existing_entries, is_indexed, "left_anti").selectExpr(
            "event AS rc_id"
        )
    )
    if new_events.count:
        index_cols = _build_index_columns(
            "rc_this_oldid", "rc_cur_id", FEED, "rc_text", rc_id="rc_id"
        )
        entries = (
            prefilter_by_ids(events, "rc_id", new_events.rows)
            .select(index_cols)
            .distinct()
        )
        index.upsert(
            entries.join(new_events.rows, "rc_id").sortWithinPartitions("rev_id")
        )
