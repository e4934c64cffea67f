"""Sync the category table with edited page text, as the wiki does when a page is saved."""

from datetime import UTC, date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, explode, expr, lit, when

from wikiops.conventions import DEFAULT_RUN_DATE, TEMPLATE
from wikiops.functions.category_links import linked_categories
from wikiops.functions.templates import called_templates, transcluded_text
from wikiops.functions.times import instant
from wikiops.operators.edits import APPLIED, EditTask, task_value
from wikiops.operators.pages import PAGE_NAME_KEY, page_name_lookup
from wikiops.operators.texts import with_text
from wikiops.operators.tuning import prepare_for_skew_join
from wikiops.plans.rewrites.tasks import (
    plan_task_edits,
    build_scheduled_tasks,
    get_task_revision_ids,
)
from wikiops.scratch import materialize
from wikiops.sinks.output import Destination, Output
from wikiops.sources.snapshot import Snapshot, Source, open_snapshot

MEMBERSHIP_KEY = ["cl_from", "cl_to"]


def refresh_categories_after_edits(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    dry_run: bool = False,
) -> DataFrame:
    """Recompute category memberships for the pages edited by the scheduled rewrites.

    An edited page is removed from the work list category that selected it. It is also removed from
    categories linked in its old text or supplied by a removed template, unless its new text or a
    remaining template also links them. It is added to categories linked only in its new text.
    Memberships of unknown origin are preserved.

    Writes the updated ``categorylinks``, so the rewrites don't select those pages again. Returns
    ``page_id``, ``job``, ``category`` and ``change`` ('added', 'removed' or 'kept') for each old or
    new membership of an edited page.
    """
    wiki = open_snapshot(spark, source)
    changes = _compute_membership_changes(wiki)
    if not dry_run:
        changes = materialize(changes)
        removed = changes.filter("change = 'removed'")
        added = changes.filter("change = 'added'")
        added_at = instant(datetime.combine(run_date, time(), UTC))
        retained_links = wiki.categorylinks.join(removed, MEMBERSHIP_KEY, "left_anti")
        updated_links = retained_links.union(
            added.select(*MEMBERSHIP_KEY, lit("page"), added_at)
        )
        Output(spark, output).table("categorylinks").replace(updated_links)
    return changes.selectExpr(
        "cl_from AS page_id", "job", "cl_to AS category", "change"
    )


def _get_edited_page_categories(wiki: Snapshot, tasks: list[EditTask]) -> DataFrame:
    """Return the categories linked in the old and new text of each applied edit.

    ``only_templates`` lists an overwritten page's templates; null for rewrites, which keep them all.
    """
    applied_edits = plan_task_edits(wiki, *tasks).filter(col("status") == APPLIED)
    is_overwrite = task_value(tasks, lambda task: task.overwrites)
    return applied_edits.select(
        col("page_id").alias("cl_from"),
        "job",
        task_value(tasks, lambda task: task.work_list).alias("work_list"),
        when(is_overwrite, called_templates(col("new_text"))).alias("only_templates"),
        linked_categories(col("old_text")).alias("old_text"),
        linked_categories(col("new_text")).alias("new_text"),
    )


def _get_template_usages(wiki: Snapshot, tasks: list[EditTask]) -> DataFrame:
    """Return the name and ``page_latest`` of each template used directly by a page in `tasks`."""
    pages = reduce(
        DataFrame.union, (task.pages.selectExpr("page_id AS cl_from") for task in tasks)
    )
    usages = wiki.templatelinks.selectExpr(
        "tl_from AS cl_from", "tl_namespace AS page_namespace", "tl_title AS page_title"
    ).join(pages, "cl_from", "left_semi")
    return usages.join(
        prepare_for_skew_join(page_name_lookup(wiki.page)), PAGE_NAME_KEY
    )


def _get_template_memberships(
    wiki: Snapshot, usages: DataFrame, edited_pages: DataFrame
) -> DataFrame:
    """Return the template-supplied memberships of `edited_pages`, with a ``still_used`` flag."""
    templates = with_text(
        usages.select("page_latest").distinct(), wiki.current_revisions()
    )
    category = explode(linked_categories(transcluded_text("page_text"))).alias("cl_to")
    is_transcluded = (
        f"page_namespace = {TEMPLATE} AND array_contains(only_templates, page_title)"
    )
    return (
        usages.join(edited_pages.select("cl_from", "only_templates"), "cl_from")
        .join(
            prepare_for_skew_join(templates.select("page_latest", category)),
            "page_latest",
        )
        .selectExpr(
            *MEMBERSHIP_KEY, f"only_templates IS NULL OR {is_transcluded} AS still_used"
        )
    )


def _compute_membership_changes(wiki: Snapshot) -> DataFrame:
    tasks = build_scheduled_tasks(wiki)
    usages = materialize(_get_template_usages(wiki, tasks))
    wiki = wiki.with_texts_fetched(
        get_task_revision_ids(*tasks), usages.select("page_latest")
    )
    edited_pages = materialize(_get_edited_page_categories(wiki, tasks))
    links_by_origin = {
        "listed": wiki.categorylinks.join(edited_pages, "cl_from", "left_semi"),
        "in_old_text": edited_pages.select(
            "cl_from", explode("old_text").alias("cl_to")
        ),
        "in_new_text": edited_pages.select(
            "cl_from", explode("new_text").alias("cl_to")
        ),
    }
    template_memberships = _get_template_memberships(
        wiki, usages, edited_pages
    ).selectExpr(
        *MEMBERSHIP_KEY, "if(still_used, 'in_template', 'in_dropped_template') AS seen"
    )
    origins = [*links_by_origin, "in_template", "in_dropped_template"]
    tagged_links = [
        df.select(*MEMBERSHIP_KEY, lit(origin).alias("seen"))
        for origin, df in links_by_origin.items()
    ]
    is_retained = (
        "if(in_old_text OR in_dropped_template, in_template, NOT cl_to <=> work_list)"
    )
    return (
        reduce(DataFrame.union, [*tagged_links, template_memberships])
        .groupBy(*MEMBERSHIP_KEY)
        .agg(*(bool_or(col("seen") == origin).alias(origin) for origin in origins))
        .filter("listed OR in_new_text")
        .join(edited_pages.select("cl_from", "job", "work_list"), "cl_from")
        .withColumn("stays", expr(f"in_new_text OR {is_retained}"))
        .selectExpr(
            *MEMBERSHIP_KEY,
            "job",
            "CASE WHEN NOT listed THEN 'added' WHEN stays THEN 'kept' ELSE 'removed' END AS change",
        )
    )
