"""Drill-downs for the category reports: pages to fix, recent changes and coverage gaps."""

from datetime import UTC, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if, desc, expr, lit, when

from wikiops.conventions import (
    CONTAINER_CATEGORIES,
    DEFAULT_RUN_DATE,
    DISAMBIGUATION_CATEGORIES,
    DRAFT,
    MAIN,
    USER,
)
from wikiops.functions.expressions import contains_any
from wikiops.functions.times import instant
from wikiops.functions.titles import to_display_title
from wikiops.operators.categories import (
    MAINTENANCE_WORDS,
    count_by_namespace,
    exclude_substrings,
    subcategory_memberships,
)
from wikiops.operators.ordering import number_rows
from wikiops.plans.reports.ranked import (
    CONTAINER_REPORT,
    DISAMBIGUATION_REPORT,
    DRAFT_REPORT,
    find_drafts_in_content_categories,
)
from wikiops.scratch import materialize
from wikiops.sinks.output import Destination, Output
from wikiops.sources.snapshot import Source, open_snapshot

# The draft report runs at midnight every other day.
PREVIOUS_DRAFT_REPORT_TIME = datetime.combine(
    DEFAULT_RUN_DATE - timedelta(days=2), time(), UTC
)


def misfiled_page_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """List the memberships counted by the three category reports, with each page's last editor.

    Returns ``report``, ``category``, ``page_id``, ``page_namespace``, ``page_title``, ``added_at``
    and ``last_editor``. Missing details are left null, so row counts reconcile with the reports.
    """
    wiki = open_snapshot(spark, source)
    links, page = wiki.categorylinks, wiki.page
    memberships_by_report = {
        DRAFT_REPORT.name: find_drafts_in_content_categories(wiki),
        CONTAINER_REPORT.name: subcategory_memberships(
            links, page, CONTAINER_CATEGORIES
        ),
        DISAMBIGUATION_REPORT.name: subcategory_memberships(
            links, page, DISAMBIGUATION_CATEGORIES
        ),
    }
    labelled = [
        df.withColumn("report", lit(name)) for name, df in memberships_by_report.items()
    ]
    return (
        reduce(DataFrame.unionByName, labelled)
        .join(page, expr("cl_from = page_id"), "left")
        .join(wiki.revision, expr("page_latest = rev_id"), "left")
        .join(wiki.actor, expr("rev_actor = actor_id"), "left")
        .selectExpr(
            "report",
            "cl_to AS category",
            "cl_from AS page_id",
            "page_namespace",
            "page_title",
            "cl_timestamp AS added_at",
            "actor_name AS last_editor",
        )
    )


def draft_report_changes(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    since: datetime = PREVIOUS_DRAFT_REPORT_TIME,
    dry_run: bool = False,
) -> DataFrame:
    """Update the draft report and show each category's rank change `since` the previous run.

    Writes the ``previous_counts`` table and merges it with newer memberships to produce ``counts``.
    Previous counts are derived from memberships that still exist, because deleted memberships
    leave no record to subtract. The merged counts therefore match a full recomputation.

    Returns ``pos``, ``category``, ``drafts``, ``previous_pos`` and ``added``.
    """
    memberships = find_drafts_in_content_categories(open_snapshot(spark, source))
    before_cutoff = col("cl_timestamp") < instant(since)
    out = None if dry_run else Output(spark, output)

    def write_unless_dry_run(name: str, df: DataFrame) -> DataFrame:
        return out.table(name).replace(df) if out else df

    counts = materialize(
        memberships.groupBy("cl_to").agg(
            count_if(before_cutoff).alias("previous"),
            count_if(~before_cutoff).alias("added"),
        )
    )
    previous = write_unless_dry_run(
        "previous_counts", counts.filter("previous > 0").drop("added")
    )
    merged = (
        previous.join(counts.filter("added > 0").drop("previous"), "cl_to", "full")
        .fillna(0)
        .withColumn("drafts", expr("previous + added"))
    )
    # Categories that are new to the report sort last, so they don't shift the previous ranks.
    previous_ranks = number_rows(
        write_unless_dry_run("counts", merged), [desc("previous"), "cl_to"], "was"
    )
    return number_rows(previous_ranks, [desc("drafts"), "cl_to"]).select(
        "pos",
        to_display_title("cl_to").alias("category"),
        "drafts",
        expr("if(previous > 0, was, NULL) AS previous_pos"),
        "added",
    )


def mixed_namespace_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Find content categories that mix main-namespace pages with drafts or user pages.

    Unlike the draft report, this requires both kinds of member, since readers only encounter
    miscategorized pages in categories that also contain articles. Returns ``category``,
    ``main_pages``, ``drafts``, ``user_pages`` and ``polluted_share``.
    """
    wiki = open_snapshot(spark, source)
    content = exclude_substrings(wiki.categorylinks, "cl_to")
    counts = count_by_namespace(
        content, wiki.page, main_pages=MAIN, drafts=DRAFT, user_pages=USER
    )
    return counts.filter("main_pages > 0 AND drafts + user_pages > 0").selectExpr(
        "cl_to AS category",
        "main_pages",
        "drafts",
        "user_pages",
        "(drafts + user_pages) / (main_pages + drafts + user_pages) AS polluted_share",
    )


def excluded_draft_categories(spark: SparkSession, source: Source) -> DataFrame:
    """List categories with drafts that the draft report excludes, and the keywords they match.

    The filter has false positives such as Aircraft, which can be identified by a high count of
    main-namespace members. Returns ``category``, ``matched_words``, ``drafts`` and ``main_pages``.
    """
    wiki = open_snapshot(spark, source)
    name = col("cl_to")
    excluded_links = wiki.categorylinks.filter(contains_any(name, MAINTENANCE_WORDS))
    matches = concat_ws(
        ",", *(when(name.contains(word), word) for word in MAINTENANCE_WORDS)
    )
    return (
        count_by_namespace(excluded_links, wiki.page, drafts=DRAFT, main_pages=MAIN)
        .filter("drafts > 0")
        .select(
            name.alias("category"),
            matches.alias("matched_words"),
            "drafts",
            "main_pages",
        )
    )
