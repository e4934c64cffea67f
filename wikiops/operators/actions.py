"""Build and apply review actions: rows of (``page_id``, ``rev_id``, ``action``, ``reason``)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from wikiops.conventions import REVIEWED, UNREVIEWED
from wikiops.functions.expressions import case_when

PATROL = "patrol"
UNREVIEW = "unreview"
ACCEPT = "accept"
STATUS_BY_ACTION = {PATROL: REVIEWED, UNREVIEW: UNREVIEWED}


def as_actions(
    decisions: DataFrame,
    action: str,
    rev_id: Column | None = None,
    reason: Column | str | None = None,
) -> DataFrame:
    """Return one `action` row per distinct page, revision and reason in `decisions`."""
    return decisions.select(
        "page_id",
        lit(rev_id).cast("long").alias("rev_id"),
        lit(action).alias("action"),
        lit(reason).cast("string").alias("reason"),
    ).distinct()


def with_triage_outcome(triage: DataFrame, actions: DataFrame) -> DataFrame:
    """Add ``reviewed_after`` and any matching ``action`` and ``reason`` to each triage row.

    `actions` must contain at most one patrol or unreview action per page.
    """
    triage_actions = actions.filter(col("action").isin(*STATUS_BY_ACTION))
    status = case_when(
        (col("action") == action, new_status)
        for action, new_status in STATUS_BY_ACTION.items()
    )
    return triage.join(
        triage_actions.selectExpr("page_id AS ptrp_page_id", "action", "reason"),
        "ptrp_page_id",
        "left",
    ).withColumn("reviewed_after", coalesce(status, "ptrp_reviewed"))


def next_triage(triage: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the triage table after applying `actions`; only ``ptrp_reviewed`` changes."""
    outcome = with_triage_outcome(triage, actions)
    return outcome.withColumn("ptrp_reviewed", col("reviewed_after")).select(
        *triage.columns
    )


def drop_accepted_changes(polls: DataFrame, actions: DataFrame) -> DataFrame:
    """Drop the polled changes whose revision is accepted in `actions`."""
    accepted = actions.filter(col("action") == ACCEPT).selectExpr(
        "page_id", "rev_id AS revid"
    )
    return polls.join(accepted, ["page_id", "revid"], "left_anti").select(
        *polls.columns
    )
