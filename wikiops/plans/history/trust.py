"""Membership history of the trusted editor lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, isnotnull, struct

from wikiops.conventions import PROJECT, TRUSTED_LIST_PAGE
from wikiops.operators.ordering import number_rows, with_preceding
from wikiops.operators.pages import page_attribute
from wikiops.operators.pruning import bloom_filter
from wikiops.operators.redirects import extract_list, flag_trusted, parse_list_revisions
from wikiops.plans.history.pages import HISTORY_ORDER
from wikiops.plans.redirects.triage import get_triaged_redirects, get_trusted_editors
from wikiops.scratch import materialize
from wikiops.sources.snapshot import Source, open_snapshot


def extract_trusted_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the entries from every revision that contains a trusted editor list.

    Returns ``rev_id``, ``pos`` (zero-based), ``page_id`` and ``entry``, one row per line of a list.
    """
    return extract_list(open_snapshot(spark, source).revision)


def trusted_list_history(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct the validity intervals (SCD Type 2) of each name on each trusted list.

    Revisions with a hidden or malformed list are skipped. Returns ``page_id``, ``entry``,
    ``from_rev_id``, ``valid_from``, ``to_rev_id`` and ``valid_to``; the last two are null while
    the name is still listed.
    """
    revision = open_snapshot(spark, source).revision
    parsed = materialize(
        parse_list_revisions(revision).select(*HISTORY_ORDER, "entries")
    )
    versions = number_rows(parsed, HISTORY_ORDER)
    previous_versions = versions.selectExpr(
        "rev_page", "pos + 1 AS pos", "entries AS before"
    )
    # Explode only the names that each revision adds or removes, rather than the full list.
    changes = materialize(
        versions.join(previous_versions, ["rev_page", "pos"], "left")
        .withColumn("added", expr("array_except(entries, coalesce(before, array()))"))
        .withColumn("removed", expr("array_except(before, entries)"))
        .unpivot([*HISTORY_ORDER, "pos"], ["added", "removed"], "change", "names")
        .select(*HISTORY_ORDER, "pos", "change", explode("names").alias("entry"))
        .filter("entry != ''")
    )
    reverse_order = -col("pos")
    rev_info = struct("rev_id", "rev_timestamp")
    return (
        with_preceding(
            changes, ["rev_page", "entry"], reverse_order, rev_info, "removal"
        )
        .filter("change = 'added'")
        .selectExpr(
            "rev_page AS page_id",
            "entry",
            "rev_id AS from_rev_id",
            "rev_timestamp AS valid_from",
            "removal.rev_id AS to_rev_id",
            "removal.rev_timestamp AS valid_to",
        )
    )


def redirects_trusted_when_saved(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each redirect editor's trusted status at save time with their current status.

    The patrol uses the current list, so it also approves edits made before an editor was listed.
    Returns ``page_id``, ``user_name``, ``saved_at``, the ``list_rev_id`` in effect at that time,
    ``trusted_then`` and ``trusted_now``, for the redirects where either flag is true.
    """
    wiki = open_snapshot(spark, source)
    list_page_id = page_attribute(wiki.page, PROJECT, TRUSTED_LIST_PAGE, "page_id")
    list_revs = wiki.revision.filter(col("rev_page") == list_page_id)
    redirects = flag_trusted(
        get_triaged_redirects(wiki), get_trusted_editors(wiki)
    ).selectExpr("page_id", "user_name", "saved_at", "trusted AS trusted_now")
    redirects_with_list_rev = _with_effective_list_revision(redirects, list_revs)
    list_members = parse_list_revisions(
        bloom_filter(list_revs, "rev_id", redirects_with_list_rev.select("list_rev_id"))
    ).selectExpr(
        "rev_id AS list_rev_id",
        "explode(array_distinct(entries)) AS user_name",
        "true AS listed",
    )
    return (
        redirects_with_list_rev.join(list_members, ["list_rev_id", "user_name"], "left")
        .withColumn("trusted_then", isnotnull("listed"))
        .filter("trusted_then OR trusted_now")
        .select(
            "page_id",
            "user_name",
            "saved_at",
            "list_rev_id",
            "trusted_then",
            "trusted_now",
        )
    )


def _with_effective_list_revision(
    redirects: DataFrame, list_revs: DataFrame
) -> DataFrame:
    """Add ``list_rev_id``, the latest revision in `list_revs` at or before ``saved_at``.

    Implements an as-of join by sorting both inputs into one timeline and forward-filling the list
    revision id, so each redirect is matched to at most one revision. List revisions have a null
    ``page_id``, so they sort before redirects with the same timestamp.
    """
    list_events = list_revs.selectExpr("rev_timestamp AS saved_at", "rev_id")
    events = materialize(redirects.unionByName(list_events, allowMissingColumns=True))
    timeline = number_rows(events, ["saved_at", "page_id", "rev_id"])
    forward_filled = with_preceding(
        timeline, [], col("pos"), col("rev_id"), "list_rev_id"
    )
    return forward_filled.filter("page_id IS NOT NULL").select(
        *redirects.columns, "list_rev_id"
    )
