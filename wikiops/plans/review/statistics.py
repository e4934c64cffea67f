"""Backlog, wait time and reviewer metrics for the new page review queue."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    percentile_approx,
    trunc,
    when,
)

from wikiops.conventions import (
    AUTOPATROL_GROUPS,
    AUTOPATROLLED,
    PATROLLED,
    REVIEWED,
    UNREVIEWED,
)
from wikiops.functions.times import utc_date, whole_seconds_between
from wikiops.operators.lookups import flag_listed
from wikiops.operators.rights import (
    global_group_members,
    group_holders,
    main_namespace_reviews,
)
from wikiops.sources.snapshot import Snapshot, Source, open_snapshot

WAS_REVIEWED = f"ptrp_reviewed IN ({REVIEWED}, {PATROLLED})"

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _get_review_queue(wiki: Snapshot) -> DataFrame:
    reviews = main_namespace_reviews(wiki.triage, wiki.page)
    return reviews.withColumn("is_redirect", expr("page_is_redirect = 1"))


def review_backlog_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the queue's daily inflow, outflow and backlog, separately for redirects and articles.

    Autopatrolled pages skip the queue and are excluded. Review timestamps that are null or precede
    page creation fall back to the creation time. Returns ``is_redirect``, ``queue_date``,
    ``entered``, ``cleared`` and ``backlog``.
    """
    cleared_at = when(
        expr(WAS_REVIEWED), greatest("ptrp_created", "ptrp_reviewed_updated")
    )
    # The window runs after aggregation, so each partition has at most one row per calendar day.
    cumulative_window = Window.partitionBy("is_redirect").orderBy("queue_date")
    return (
        _get_review_queue(open_snapshot(spark, source))
        .filter(f"ptrp_reviewed = {UNREVIEWED} OR {WAS_REVIEWED}")
        .withColumns(
            {"entered": utc_date("ptrp_created"), "cleared": utc_date(cleared_at)}
        )
        .unpivot("is_redirect", ["entered", "cleared"], "move", "queue_date")
        .filter("queue_date IS NOT NULL")
        .groupBy("is_redirect", "queue_date")
        .agg(
            expr("count_if(move = 'entered') AS entered"),
            expr("count_if(move = 'cleared') AS cleared"),
        )
        .withColumn("backlog", expr("sum(entered - cleared)").over(cumulative_window))
    )


def approx_review_wait_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate monthly quantiles of review wait time, in seconds, for new redirects and articles.

    Returns ``created_month``, ``is_redirect``, the ``reviewed`` count, ``p50``, ``p90``, ``p99``.
    """
    wait_seconds = whole_seconds_between("ptrp_created", "ptrp_reviewed_updated")
    quantiles = percentile_approx(wait_seconds, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        _get_review_queue(open_snapshot(spark, source))
        .filter(f"{WAS_REVIEWED} AND ptrp_reviewed_updated >= ptrp_created")
        .groupBy(
            trunc(utc_date("ptrp_created"), "month").alias("created_month"),
            "is_redirect",
        )
        .agg(
            count("*").alias("reviewed"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ),
        )
    )


def global_group_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate reviews by global group and whether the member has the local autopatrol right.

    Returns ``global_group``, ``local_right``, the number of ``members``, and their ``reviewed``
    and ``autopatrolled`` page counts.
    """
    wiki = open_snapshot(spark, source)
    reviewer_counts = (
        _get_review_queue(wiki)
        .groupBy(col("ptrp_last_reviewed_by").alias("user_id"))
        .agg(
            expr(f"count_if({WAS_REVIEWED}) AS reviewed"),
            expr(f"count_if(ptrp_reviewed = {AUTOPATROLLED}) AS autopatrolled"),
        )
    )
    members = global_group_members(wiki.globaluser, wiki.actor)
    autopatrol_users = group_holders(wiki.user_groups, AUTOPATROL_GROUPS)
    return (
        flag_listed(members, "user_id", autopatrol_users, "local_right")
        .join(reviewer_counts, "user_id", "left")
        .groupBy("global_group", "local_right")
        .agg(
            count("*").alias("members"),
            F.sum("reviewed").alias("reviewed"),
            F.sum("autopatrolled").alias("autopatrolled"),
        )
        .fillna(0)
    )
