"""Rewrites that select pages by their text instead of a work list, plus pre-edit checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_count, regexp_replace

from wikiops.conventions import CATEGORIZED_DRAFTS, DRAFT, MAIN, USER
from wikiops.functions.category_links import (
    DISABLED_SPAN,
    disable_categories,
    count_wrapped_runs,
)
from wikiops.functions.spans import mask_spans, rewrite_outside
from wikiops.operators.categories import member_ids
from wikiops.operators.edits import task_value
from wikiops.operators.graph.reach import compute_reachability
from wikiops.operators.graph.rollup import sum_per_root
from wikiops.operators.links import transclusions
from wikiops.operators.lookups import keep_listed
from wikiops.operators.pages import filter_pages
from wikiops.operators.texts import with_text
from wikiops.operators.tuning import with_column_computed_once
from wikiops.plans.rewrites.tasks import (
    closed_case_task,
    draft_category_task,
    plan_task_edits,
    stub_name_task,
)
from wikiops.scratch import materialize
from wikiops.sources.snapshot import Source, open_snapshot


def sweep_untracked_drafts(spark: SparkSession, source: Source) -> DataFrame:
    """Disable active category links on drafts that are missing from the tracking category.

    Returns ``page_id``, ``base_rev_id``, ``runs`` (the number of groups of consecutive links
    wrapped) and ``new_text`` for each changed draft.
    """
    wiki = open_snapshot(spark, source)
    tracked_ids = member_ids(wiki.categorylinks, CATEGORIZED_DRAFTS)
    drafts = filter_pages(wiki.page, [DRAFT], redirect=False).join(
        tracked_ids, "page_id", "left_anti"
    )
    draft_texts = with_text(drafts, wiki.current_revisions(DRAFT))
    text_col = col("page_text")
    return (
        with_column_computed_once(draft_texts, "new_text", disable_categories(text_col))
        .withColumn("runs", count_wrapped_runs(text_col, col("new_text")))
        .filter("runs > 0")
        .selectExpr("page_id", "page_latest AS base_rev_id", "runs", "new_text")
    )


def rewrite_outside_protected_spans(
    spark: SparkSession,
    source: Source,
    *,
    pattern: str = r"(?i)\[\[(Category:)",
    replacement: str = "[[:$1",
    protected: str = DISABLED_SPAN,
) -> DataFrame:
    """Apply a regex replacement to all user and draft pages, skipping spans matching `protected`.

    By default this turns category links into plain links, except those already disabled.
    Returns ``page_id``, the counts of protected ``spans`` and ``rewrites``, and ``new_text``
    for each changed page.
    """
    wiki = open_snapshot(spark, source)
    candidate_pages = filter_pages(wiki.page, [USER, DRAFT], redirect=False)
    pages = with_text(candidate_pages, wiki.current_revisions(USER, DRAFT))
    text_col = col("page_text")
    new_text = rewrite_outside(
        text_col, protected, lambda t: regexp_replace(t, pattern, replacement)
    )
    return (
        with_column_computed_once(pages, "new_text", new_text)
        .filter("new_text != page_text")
        .select(
            "page_id",
            regexp_count(text_col, lit(protected)).alias("spans"),
            regexp_count(mask_spans(text_col, protected), lit(pattern)).alias(
                "rewrites"
            ),
            "new_text",
        )
    )


def find_repeating_edits(spark: SparkSession, source: Source) -> DataFrame:
    """Find pages where a scheduled rewrite is not idempotent, so a second run would edit again.

    This happens when a category link contains braces or a case has two archive holds. Returns
    ``page_id``, ``job``, the text sizes ``bytes_run1`` and ``bytes_run2``, and ``still_changing``,
    which is true if a third run also changes the page and suggests an edit loop.
    """
    wiki = open_snapshot(spark, source)
    tasks = [draft_category_task(wiki), closed_case_task(wiki)]

    def reapply_rewrite(edits: DataFrame, input_col: str, output_col: str) -> DataFrame:
        return with_column_computed_once(
            edits,
            output_col,
            task_value(tasks, lambda task: task.rewrite(col(input_col))),
        )

    first_run_edits = plan_task_edits(wiki, *tasks, check_feed=False).filter("changed")
    second_run_edits = reapply_rewrite(first_run_edits, "new_text", "second").filter(
        "second != new_text"
    )
    return reapply_rewrite(second_run_edits, "second", "third").selectExpr(
        "page_id",
        "job",
        "bigint(octet_length(new_text)) AS bytes_run1",
        "bigint(octet_length(second)) AS bytes_run2",
        "third != second AS still_changing",
    )


def stub_fix_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count the pages that must be re-rendered when a flagged stub template is edited.

    Returns the template's ``page_id`` and counts of the pages that transclude it: ``direct_users``,
    ``all_users`` (direct or transitive) and the ``articles`` among them. The counts exclude the
    template itself.
    """
    wiki = open_snapshot(spark, source)
    article_flags = wiki.page.selectExpr(
        "page_id AS user_id",
        f"bigint(page_namespace = {MAIN} AND page_is_redirect = 0) AS articles",
    )
    edges = materialize(
        transclusions(wiki.templatelinks, wiki.page)
        .filter("user_id != used_id")
        .join(article_flags, "user_id")
        .selectExpr("used_id AS src", "user_id AS dst", "articles")
    )
    # Exclude leaf pages from the traversal: only transcluded pages can propagate an edit.
    non_leaf_edges = materialize(keep_listed(edges, "dst", edges.select("src")))
    reachability = compute_reachability(
        non_leaf_edges, stub_name_task(wiki).pages.select("page_id")
    )
    members = edges.selectExpr(
        "src AS node", "dst AS member", "1L AS users", "articles"
    )
    # A template reaches every node in its own class, so an edge back from one forms a cycle.
    in_cycle = non_leaf_edges.join(reachability.classes, expr("src = node")).selectExpr(
        "dst AS root", "class", "1 AS itself"
    )
    return (
        sum_per_root(reachability, members, ["users", "articles"])
        .join(edges.groupBy("src").count().toDF("root", "direct_users"), "root", "left")
        .join(in_cycle.distinct(), ["root", "class"], "left")
        .fillna(0)
        .selectExpr(
            "root AS page_id", "direct_users", "users - itself AS all_users", "articles"
        )
    )
