"""Streaming detection of quickly reverted edits."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, struct

from wikiops.functions.expressions import text_digest
from wikiops.functions.times import period_start, add_duration
from wikiops.operators.feed import saves
from wikiops.operators.lookups import shared_items
from wikiops.operators.pruning import in_range, prefilter_by_ids, within_range
from wikiops.operators.texts import revision_digests
from wikiops.scratch import MaterializedTable
from wikiops.sinks.output import Destination, Output
from wikiops.sources.snapshot import Source, open_snapshot
from wikiops.streaming.microbatches import run_micro_batches

# Polling interval of the pending changes queue. Edits reverted sooner are never seen in the queue.
POLLING_INTERVAL = timedelta(minutes=15)

REVERT_PAIR_SCHEMA = (
    "edit_rc_id bigint, revert_rc_id bigint, page_id bigint, restored_rev_id bigint, "
    "reverted_at timestamp_ltz"
)


def stream_quick_reverts(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Pair each edit with the save that restores its parent's text within one polling interval.

    A match requires three save events, which may arrive out of order: the edit, its revert and its
    parent. Text digests from the feed are therefore persisted in ``saves``, while snapshot
    revisions are hashed on demand when an edit references them as its parent.

    Appends each pair once to ``quick_reverts``. Returns ``edit_rc_id``, ``revert_rc_id``,
    ``page_id``, ``restored_rev_id`` and ``reverted_at``.
    """
    snapshot = open_snapshot(spark, source)
    saves_stream = (
        saves(snapshot.stream("recentchanges", every))
        .filter("rc_text IS NOT NULL")
        .withColumn("digest", text_digest("rc_text"))
        .selectExpr(
            "rc_id",
            "rc_cur_id AS page_id",
            "rc_this_oldid AS rev_id",
            "rc_last_oldid AS parent_id",
            "rc_timestamp AS saved_at",
            "digest",
        )
    )
    job_output = Output(spark, output)
    saves_table = job_output.table("saves", saves_stream.schema)
    reverts_table = job_output.table("quick_reverts", REVERT_PAIR_SCHEMA)

    def process_batch(batch_df: DataFrame) -> None:
        saves_table.append_events(batch_df)
        saves_df = saves_table.read()
        edits = MaterializedTable(_find_affected_edits(batch_df, saves_df))
        parent_digests = MaterializedTable(
            _get_parent_digests(edits.rows, saves_df, snapshot.revision)
        )
        pairs_df = _pair_with_reverts(edits.rows, parent_digests.rows, saves_df)
        reverts_table.append_new(
            pairs_df, ["edit_rc_id", "revert_rc_id"], edits.rows.select("rc_id")
        )
        edits.discard()
        parent_digests.discard()

    run_micro_batches(saves_stream, process_batch, job_output, every)
    return reverts_table.read()


def _find_affected_edits(batch_df: DataFrame, saves_df: DataFrame) -> DataFrame:
    """Return a superset of the stored edits that are in `batch_df` or adjacent to a save in it."""
    time_bounds_df = batch_df.select(
        explode(array(add_duration("saved_at", -POLLING_INTERVAL), "saved_at"))
    )
    is_candidate = in_range("saved_at", time_bounds_df) | in_range(
        "parent_id", batch_df.select("rev_id")
    )
    return saves_df.filter("rev_id IS NOT NULL AND parent_id IS NOT NULL").filter(
        is_candidate
    )


def _get_parent_digests(
    edits_df: DataFrame, saves_df: DataFrame, revision_df: DataFrame
) -> DataFrame:
    """Return the distinct (``rev_id``, ``digest``) pairs known for the edits' parent revisions."""
    parent_ids_df = edits_df.select("parent_id")
    snapshot_digests_df = revision_digests(
        prefilter_by_ids(revision_df, "rev_id", parent_ids_df)
    )
    feed_digests_df = prefilter_by_ids(saves_df, "rev_id", parent_ids_df).select(
        "rev_id", "digest"
    )
    return snapshot_digests_df.union(feed_digests_df).distinct()


def _revert_join_key(rev_id_col: str, interval_offset: int = 0) -> Column:
    """Build the revert join key from the page id, reverted revision id and polling interval."""
    interval_start = add_duration(
        period_start("saved_at", POLLING_INTERVAL), interval_offset * POLLING_INTERVAL
    )
    return struct(
        "page_id", col(rev_id_col).alias("on_top_of"), interval_start.alias("interval")
    )


def _pair_with_reverts(
    edits_df: DataFrame, parent_digests_df: DataFrame, saves_df: DataFrame
) -> DataFrame:
    """Pair edits with their reverts by matching the digests of their parent and child revisions.

    Matching digests before joining individual saves keeps intermediate results close to the set
    of true pairs, even if a faulty feed assigns the same revision id to many saves.
    """
    candidate_reverts_df = within_range(
        saves_df, "parent_id", edits_df.select("rev_id")
    ).select(
        _revert_join_key("parent_id").alias("slot"),
        col("digest").alias("item"),
        col("rc_id").alias("revert_rc_id"),
        col("saved_at").alias("reverted_at"),
    )
    keyed_edits_df = edits_df.withColumn(
        "slot",
        explode(array(_revert_join_key("rev_id"), _revert_join_key("rev_id", 1))),
    )
    restored_digests_df = shared_items(
        keyed_edits_df.select("slot", "parent_id").distinct(),
        candidate_reverts_df.select("slot", "item").distinct(),
        parent_digests_df,
    )
    deadline = add_duration("saved_at", POLLING_INTERVAL)
    return (
        keyed_edits_df.join(restored_digests_df, ["slot", "parent_id"])
        .filter("digest != item")
        .join(candidate_reverts_df, ["slot", "item"])
        .filter(col("reverted_at").between(col("saved_at"), deadline))
        .selectExpr(
            "rc_id AS edit_rc_id",
            "revert_rc_id",
            "page_id",
            "parent_id AS restored_rev_id",
            "reverted_at",
        )
    )
