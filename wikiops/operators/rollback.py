"""Plan rollbacks of faulty revisions without reverting anyone else's edits.

A page's revisions are ordered by timestamp, then id. Every step is an aggregation or a join on
revision id, so skewed pages (e.g. where a bot looped for days) need no special handling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, isnull, struct, when

from wikiops.functions.expressions import text_digest
from wikiops.operators.pruning import bloom_filter, prefilter_by_ids
from wikiops.operators.texts import revision_digests
from wikiops.operators.tuning import prepare_for_skew_join
from wikiops.scratch import materialize

OVERTAKEN = "overtaken"
NO_EARLIER = "no_earlier"
UNREADABLE = "unreadable"
UNCHANGED, RESTORE = "unchanged", "restore"


def _revision_sort_key() -> Column:
    return struct("rev_timestamp", "rev_id")


def plan_rollbacks(
    page: DataFrame, revision: DataFrame, faulty_revs: DataFrame
) -> DataFrame:
    """Plan a rollback for each page affected by `faulty_revs`, a subset of `revision`.

    Returns ``page_id``, the ``faulty`` revision count, the current revision as ``base_rev_id`` and
    the ``status``. For `RESTORE`, ``restored_rev_id`` and ``new_text`` come from the last good
    revision before the current one. The status is the first of these that applies:

    - `OVERTAKEN`: the current revision isn't faulty.
    - `NO_EARLIER`: there is no earlier good revision to restore.
    - `UNREADABLE`: the target's text is hidden, or a later history gap might hide someone's edit.
    - `UNCHANGED`: the current text already matches the target's text.
    """
    faulty_revs = materialize(
        faulty_revs.selectExpr("rev_page AS page_id", "rev_id", "rev_timestamp")
    )
    pages = bloom_filter(page, "page_id", faulty_revs.select("page_id"))
    affected = materialize(
        faulty_revs.join(pages, "page_id")
        .groupBy("page_id", col("page_latest").alias("base_rev_id"))
        .agg(
            count("*").alias("faulty"),
            F.max(when(expr("rev_id = page_latest"), _revision_sort_key())).alias(
                "current"
            ),
        )
    )
    targets = materialize(
        _targets(affected.filter("current IS NOT NULL"), revision, faulty_revs)
    )
    target_texts = _with_texts(targets.filter("unbroken"), revision)
    status = (
        when(isnull("current"), OVERTAKEN)
        .when(isnull("target_id"), NO_EARLIER)
        .when(isnull("target_text"), UNREADABLE)
        .when(col("same_text"), UNCHANGED)
        .otherwise(RESTORE)
    )
    return (
        affected.join(targets.select("page_id", "target_id"), "page_id", "left")
        .join(target_texts.hint("merge"), "page_id", "left")
        .select(
            "page_id",
            "faulty",
            "base_rev_id",
            status.alias("status"),
            when(status == RESTORE, col("target_id")).alias("restored_rev_id"),
            when(status == RESTORE, col("target_text")).alias("new_text"),
        )
    )


def _targets(
    pages: DataFrame, revision: DataFrame, faulty_revs: DataFrame
) -> DataFrame:
    """Find each page's ``target_id`` and check whether the parent chain after it is ``unbroken``."""
    history = materialize(
        bloom_filter(revision, "rev_page", pages.select("page_id"))
        .join(pages.select("page_id", "current"), expr("rev_page = page_id"))
        .filter(_revision_sort_key() <= col("current"))
        .select(
            "page_id", "rev_id", "rev_parent_id", _revision_sort_key().alias("place")
        )
    )
    good_revs = history.join(faulty_revs, "rev_id", "left_anti")
    targets = good_revs.groupBy("page_id").agg(F.max("place").alias("target"))
    parents = history.selectExpr(
        "page_id", "rev_id AS rev_parent_id", "place AS parent"
    )
    # If every revision after the target has a distinct parent in the range [target, revision), the
    # chain has no gaps: the first one's parent is the target, the second's is the first, and so on.
    valid_parent_expr = "if(parent >= target AND parent < place, rev_parent_id, NULL)"
    return (
        history.join(prepare_for_skew_join(targets), "page_id")
        .filter("place > target")
        .join(parents, ["page_id", "rev_parent_id"], "left")
        .groupBy("page_id", col("target.rev_id").alias("target_id"))
        .agg(
            expr("max(place).rev_id AS base_rev_id"),
            expr(f"count(DISTINCT {valid_parent_expr}) = count(*) AS unbroken"),
        )
    )


def _with_texts(targets: DataFrame, revision: DataFrame) -> DataFrame:
    """Return ``page_id``, ``target_text`` and whether it matches the current text (``same_text``)."""
    rev_ids = targets.select(explode(array("target_id", "base_rev_id")))
    texts = materialize(
        prefilter_by_ids(revision.select("rev_id", "rev_text"), "rev_id", rev_ids)
    )
    base_digests = revision_digests(texts).toDF("base_rev_id", "digest")
    same_text = (col("digest") == text_digest("target_text")).alias("same_text")
    return (
        targets.join(base_digests, "base_rev_id", "left")
        .join(texts.toDF("target_id", "target_text").hint("merge"), "target_id")
        .select("page_id", "target_text", same_text)
    )
