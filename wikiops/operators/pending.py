"""Pending changes: edits that require approval before they are visible to readers."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when

# Key that identifies a pending change across polls.
CHANGE_KEY = ["page_id", "stable_revid", "revid"]

# Maps a single column of revision ids to (``rev_id``, ``digest``), like `Snapshot.digests`.
DigestLookup = Callable[[DataFrame], DataFrame]


def filter_by_size_change(polls: DataFrame, max_size_change: int = 0) -> DataFrame:
    """Keep the polled changes with a known size difference of at most `max_size_change` bytes."""
    return polls.filter(col("diff_size").between(-max_size_change, max_size_change))


def compared_revisions(changes: DataFrame) -> DataFrame:
    """Explode each change into two rows, with its stable and pending revisions as ``rev_id``."""
    return changes.withColumn("rev_id", explode(array("stable_revid", "revid")))


def compare_texts(changes: DataFrame, get_digests: DigestLookup) -> DataFrame:
    """Add ``same_text`` to distinct changes, true if the pending text equals the stable text.

    It is null if either text cannot be read. Both digests are fetched in one `get_digests` call.
    """
    revisions = compared_revisions(changes)
    same_text = when(count("digest") == 2, F.min("digest") == F.max("digest"))
    return (
        revisions.join(get_digests(revisions.select("rev_id")), "rev_id", "left")
        .groupBy(*changes.columns)
        .agg(same_text.alias("same_text"))
    )


def find_noop_changes(polls: DataFrame, get_digests: DigestLookup) -> DataFrame:
    """Return the distinct polled changes whose text is identical to the stable revision's."""
    changes = polls.filter("stable_revid IS NOT NULL").select(*CHANGE_KEY).distinct()
    return compare_texts(changes, get_digests).filter("same_text").select(*CHANGE_KEY)
