"""Filter events from the recent changes feed, in batch or streaming mode."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from wikiops.conventions import PROJECT
from wikiops.functions.expressions import text_digest
from wikiops.functions.titles import is_page_or_subpage
from wikiops.operators.pruning import bloom_filter, prefilter_by_ids

# Sort key for event-time order, regardless of arrival order.
EVENT_ORDER = ["rc_timestamp", "rc_id"]


def saves(events: DataFrame) -> DataFrame:
    """Keep the events that create or edit a page."""
    return events.filter("rc_type IN ('new', 'edit')")


def saves_and_deletions(events: DataFrame) -> DataFrame:
    """Keep the events that create, edit or delete a page, and add a ``deleted`` flag."""
    content_events = events.filter("rc_type IN ('new', 'edit', 'delete')")
    return content_events.withColumn("deleted", expr("rc_type = 'delete'"))


def filter_project_saves(events: DataFrame, root: str) -> DataFrame:
    """Keep the saves of the project page `root` and its subpages."""
    project_saves = saves(events).filter(col("rc_namespace") == PROJECT)
    return project_saves.filter(is_page_or_subpage(col("rc_title"), root))


def changes_since(events: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Return deletions and any saves newer than a snapshot, deduplicated and without texts.

    `latest_revisions` holds the snapshot's ``page_id`` and ``wiki_latest``. Each output row has
    page columns, including a ``removed`` flag, and revision columns. For a save, ``wiki_latest``
    is set to the new revision id.
    """
    changes = saves_and_deletions(events).selectExpr(
        *EVENT_ORDER,
        "rc_cur_id AS page_id",
        "rc_namespace AS page_namespace",
        "rc_title AS page_title",
        "int(rc_snippet IS NOT NULL) AS page_is_redirect",
        "deleted AS removed",
        "if(deleted, NULL, rc_this_oldid) AS rev_id",
        "rc_last_oldid AS rev_parent_id",
        "rc_user_text AS user_name",
    )
    return (
        changes.join(
            bloom_filter(latest_revisions, "page_id", changes.select("page_id")),
            "page_id",
            "left",
        )
        .filter("removed OR rev_id IS NOT NULL AND (rev_id <= wiki_latest) IS NOT TRUE")
        .withColumn("wiki_latest", coalesce("rev_id", "wiki_latest"))
        .distinct()
    )


def check_revision_id_conflicts(changes: DataFrame, revision: DataFrame) -> DataFrame:
    """Flag the events (``rc_id``, ``rev_id``, ``digest``) whose revision id is already in use.

    An id is owned by its row in the `revision` history, or else by the first event that uses it.
    Any other event with that id is flagged ``known`` if its text matches, and ``clashes`` if not.
    Only the history texts with these ids are read; usually there are none.
    """
    incoming_revisions = changes.filter("rev_id IS NOT NULL").select(
        "rev_id", "rc_id", "digest"
    )
    existing_revisions = prefilter_by_ids(
        revision, "rev_id", incoming_revisions.select("rev_id")
    )
    id_owners = (
        incoming_revisions.union(
            existing_revisions.select("rev_id", lit(None), text_digest("rev_text"))
        )
        .groupBy("rev_id")
        .agg(F.min(struct("rc_id", "digest")).alias("holder"))
    )
    is_duplicate_id = "holder IS NOT NULL AND holder.rc_id IS DISTINCT FROM rc_id"
    return changes.join(id_owners, "rev_id", "left").selectExpr(
        *changes.columns,
        f"{is_duplicate_id} AND holder.digest <=> digest AS known",
        f"{is_duplicate_id} AND holder.digest IS DISTINCT FROM digest AS clashes",
    )
