"""Evaluate the patrol rules and trusted list against the redirects in the triage table."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    levenshtein,
    translate,
)

from wikiops.conventions import PROJECT, UNREVIEWED
from wikiops.operators.redirects import (
    classify_redirects,
    with_patrol_reason,
    redirect_candidates,
    trusted_names,
)
from wikiops.sources.snapshot import Snapshot, Source, open_snapshot

IS_UNREVIEWED = f"reviewed = {UNREVIEWED}"


def get_triaged_redirects(wiki: Snapshot) -> DataFrame:
    """Return the snapshot's triaged redirects with their page, target and editor details."""
    return redirect_candidates(wiki.page, wiki.triage, wiki.revision, wiki.actor)


def get_trusted_editors(wiki: Snapshot) -> DataFrame:
    """Return each ``user_name`` on the snapshot's trusted list."""
    return trusted_names(wiki.page, wiki.current_revisions(PROJECT))


def get_redirect_verdicts(wiki: Snapshot) -> DataFrame:
    """Return the triaged redirects with their patrol verdicts, regardless of review status."""
    return with_patrol_reason(get_triaged_redirects(wiki), get_trusted_editors(wiki))


def triaged_redirects(spark: SparkSession, source: Source) -> DataFrame:
    """List every main-namespace redirect in the triage table with its target and last editor.

    Returns ``page_id``, ``title``, ``target``, ``user_name``, the ``reviewed`` status and whether a
    user has ``flagged`` it for deletion.
    """
    redirects = get_triaged_redirects(open_snapshot(spark, source))
    return redirects.select(
        "page_id", "title", "target", "user_name", "reviewed", "flagged"
    )


def classify_redirect_titles(spark: SparkSession, source: Source) -> DataFrame:
    """Label every triaged redirect with the first matching title rule.

    Returns ``page_id``, ``title``, ``target`` and ``rule`` (null if no rule matches).
    """
    classified = classify_redirects(get_triaged_redirects(open_snapshot(spark, source)))
    return classified.select("page_id", "title", "target", "rule")


def redirect_rule_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Count the redirects approved for each patrol reason, and how many of those were flagged.

    A rule with a high flagged share is too permissive. Returns ``reason`` ('none' if unmatched),
    ``redirects``, ``unreviewed``, ``flagged``, ``editors`` and ``flagged_share``.
    """
    return (
        get_redirect_verdicts(open_snapshot(spark, source))
        .fillna({"reason": "none"})
        .groupBy("reason")
        .agg(
            count("*").alias("redirects"),
            count_if(expr(IS_UNREVIEWED)).alias("unreviewed"),
            count_if("flagged").alias("flagged"),
            count_distinct("user_name").alias("editors"),
        )
        .withColumn("flagged_share", expr("flagged / redirects"))
    )


def trusted_list_nominees(
    spark: SparkSession,
    source: Source,
    *,
    min_redirects: int = 5,
    max_flagged_share: float = 0.1,
) -> DataFrame:
    """Find trusted list candidates: registered editors with many redirects, few of them flagged.

    Returns ``user_name``, ``redirects``, ``flagged`` and ``reviews_saved``: the number of the
    editor's redirects that await manual review because no rule matches them.
    """
    return (
        get_redirect_verdicts(open_snapshot(spark, source))
        .filter("NOT trusted")
        .groupBy("user_name")
        .agg(
            count("*").alias("redirects"),
            count_if("flagged").alias("flagged"),
            count_if(expr(f"{IS_UNREVIEWED} AND rule IS NULL")).alias("reviews_saved"),
            bool_or(isnotnull("user_id")).alias("registered"),
        )
        .filter("registered")
        .filter(col("redirects") >= min_redirects)
        .filter(expr("flagged / redirects") <= max_flagged_share)
        .drop("registered")
    )


def near_miss_redirects(
    spark: SparkSession, source: Source, *, max_distance: int = 2
) -> DataFrame:
    """List the unreviewed redirects that match no rule but are likely misspellings.

    Returns ``page_id``, ``title``, ``target`` and their edit ``distance``, ignoring ASCII case.
    """
    title, target = (
        translate(c, ascii_uppercase, ascii_lowercase) for c in ("title", "target")
    )
    unreviewed = get_triaged_redirects(open_snapshot(spark, source)).filter(
        IS_UNREVIEWED
    )
    with_distance = unreviewed.withColumn(
        "distance", levenshtein(title, target, max_distance)
    )
    unmatched = classify_redirects(with_distance.filter("distance >= 0")).filter(
        "rule IS NULL"
    )
    return unmatched.select("page_id", "title", "target", "distance")
