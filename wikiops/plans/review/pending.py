"""Jobs that process the pending changes queue."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from wikiops.operators.actions import ACCEPT, as_actions, drop_accepted_changes
from wikiops.operators.ordering import latest_per_key
from wikiops.operators.pending import (
    compare_texts,
    compared_revisions,
    find_noop_changes,
    filter_by_size_change,
)
from wikiops.scratch import materialize
from wikiops.sinks.output import Destination, Output
from wikiops.sources.snapshot import Snapshot, Source, open_snapshot

# Review comment used when accepting a revision.
ACCEPT_REASON = "Task 65: Automatically accept, no net change"


def pending_revisions(wiki: Snapshot) -> DataFrame:
    """Return the IDs of the revisions whose text `accept_unchanged_pending` needs to read."""
    revision_ids = compared_revisions(
        filter_by_size_change(wiki.pending_changes)
    ).select("rev_id")
    return revision_ids.limit(0) if wiki.has_digests() else revision_ids


def accept_unchanged_pending(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    with_feed: bool = False,
    dry_run: bool = False,
) -> DataFrame:
    """Accept pending revisions whose text is identical to the last accepted text.

    An edit followed by its revert needs no review. Unreadable text never matches. If the
    `index_revision_digests` table is available, no text is read, and `with_feed` extends the
    comparison to revisions saved after the snapshot.

    Appends to the ``actions`` table and writes the updated ``pending_changes`` table. Returns
    ``page_id``, ``stable_revid``, ``revid`` and ``reason``.
    """
    wiki = open_snapshot(spark, source)
    get_digests = partial(wiki.digests, with_feed=with_feed)
    accepted = find_noop_changes(
        filter_by_size_change(wiki.pending_changes), get_digests
    )
    if not dry_run:
        out = Output(spark, output)
        accepted = materialize(accepted)
        actions = as_actions(accepted, ACCEPT, col("revid"), ACCEPT_REASON)
        # Write actions first so a failure between writes can't dequeue a change without its action.
        out.table("actions").append_new(actions, ["rev_id", "page_id"])
        out.table("pending_changes").replace(
            drop_accepted_changes(wiki.pending_changes, actions)
        )
    return accepted.withColumn("reason", lit(ACCEPT_REASON))


def clear_accepted_pending(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    with_feed: bool = False,
    dry_run: bool = False,
) -> DataFrame:
    """Build the manual review queue from each page's latest entry, excluding accepted changes.

    Writes and returns the ``pending_queue`` table: the entry's columns plus ``held_because``, which
    is 'size', 'unreadable' or 'text'. Uses the same text comparison as `accept_unchanged_pending`.
    """
    wiki = open_snapshot(spark, source)
    entries = latest_per_key(wiki.pending_changes, ["page_id"], ["polled_at"])
    size_mismatches = entries.filter("diff_size IS DISTINCT FROM 0").selectExpr(
        "*", "'size' held_because"
    )
    text_mismatches = (
        compare_texts(
            filter_by_size_change(entries), partial(wiki.digests, with_feed=with_feed)
        )
        .filter("same_text IS NOT TRUE")
        .select(*entries.columns, expr("if(same_text IS NULL, 'unreadable', 'text')"))
    )
    queue = size_mismatches.union(text_mismatches)
    return (
        queue
        if dry_run
        else Output(spark, output).table("pending_queue").replace(queue)
    )
