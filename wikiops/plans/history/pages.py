"""Detect reverts and track dispute cases in page histories of any length."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, max_by, struct, when

from wikiops.conventions import NOTICEBOARD
from wikiops.functions.cases import board_cases, is_closed
from wikiops.functions.expressions import text_digest
from wikiops.operators.ordering import number_rows, with_preceding
from wikiops.operators.pages import project_pages_under
from wikiops.operators.pruning import prefilter_by_ids
from wikiops.scratch import materialize
from wikiops.sources.snapshot import Source, open_snapshot

# Sort key that orders revisions chronologically within each page.
HISTORY_ORDER = ["rev_page", "rev_timestamp", "rev_id"]


def no_net_change_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find every revision that restores an earlier text of its page, with no lookback limit.

    Returns ``rev_id``, ``page_id``, ``restored_rev_id`` (the latest prior revision with that text)
    and the number of revisions ``undone`` in between. Text is read once and never shuffled.
    """
    revision = open_snapshot(spark, source).revision
    digests = materialize(
        revision.select(*HISTORY_ORDER, text_digest("rev_text").alias("digest"))
    )
    visible = number_rows(digests, HISTORY_ORDER).filter("digest IS NOT NULL")
    partition_cols = ["rev_page", "digest"]
    return (
        with_preceding(
            visible, partition_cols, col("pos"), struct("pos", "rev_id"), "restored"
        )
        .filter("restored IS NOT NULL")
        .selectExpr(
            "rev_id",
            "rev_page AS page_id",
            "restored.rev_id AS restored_rev_id",
            "pos - restored.pos - 1 AS undone",
        )
    )


def noticeboard_case_history(
    spark: SparkSession, source: Source, *, board: str = NOTICEBOARD
) -> DataFrame:
    """Summarize each dispute case in the revision history of `board` and its subpages.

    Returns the board's ``page_id``, the case's ``heading``, the ``first_seen``, ``last_seen`` and
    ``closed_at`` timestamps, and its latest ``status`` and ``held`` flag.
    """
    wiki = open_snapshot(spark, source)
    board_ids = project_pages_under(wiki.page, board).select("page_id")
    latest_state = max_by(struct("status", "held"), struct("rev_timestamp", "rev_id"))
    # Aggregate cases map-side to avoid shuffling a busy board's full history.
    cases = (
        prefilter_by_ids(wiki.revision, "rev_page", board_ids)
        .select(*HISTORY_ORDER, inline(board_cases("rev_text")))
        .groupBy(col("rev_page").alias("page_id"), "heading")
        .agg(
            F.min("rev_timestamp").alias("first_seen"),
            F.max("rev_timestamp").alias("last_seen"),
            F.min(when(is_closed(col("status")), col("rev_timestamp"))).alias(
                "closed_at"
            ),
            latest_state["status"].alias("status"),
            latest_state["held"].alias("held"),
        )
    )
    return cases.join(board_ids, "page_id")
