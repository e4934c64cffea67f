"""Plan edits to page texts and merge those that don't conflict with concurrent changes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from wikiops.functions.expressions import Rewrite, case_when
from wikiops.functions.titles import qualified_title
from wikiops.operators.texts import with_text
from wikiops.operators.tuning import with_column_computed_once

UNTOUCHED = "untouched"
UNCHANGED = "unchanged"
CONFLICT = "conflict"
APPLIED = "applied"


@dataclass(frozen=True)
class EditTask:
    """A `rewrite` of the current texts of `pages` in `namespaces`, with options for saving it.

    Pages whose text is missing or hidden are skipped unless `overwrites` is set. `work_list` names
    the tracking category that flags the pages; they leave it once they are fixed.
    """

    job: str
    namespaces: Sequence[int]
    pages: DataFrame
    rewrite: Rewrite
    summary: str
    minor: bool = True
    overwrites: bool = False
    work_list: str | None = None


def task_value(
    tasks: Sequence[EditTask], get_value: Callable[[EditTask], object]
) -> Column:
    """Return a column holding `get_value(task)` for the task that matches each row's ``job``."""
    return case_when((col("job") == task.job, get_value(task)) for task in tasks)


def union_task_pages(tasks: Sequence[EditTask]) -> DataFrame:
    """Union the pages of all `tasks`, tagging each row with its task's ``job``."""
    task_pages = [task.pages.withColumn("job", lit(task.job)) for task in tasks]
    return reduce(DataFrame.unionByName, task_pages)


def _summarize_page_changes(events: DataFrame) -> DataFrame:
    return events.groupBy(col("rc_cur_id").alias("page_id")).agg(
        expr("max(rc_this_oldid) AS newest"),
        expr("bool_or(rc_type = 'delete') AS deleted"),
    )


def flag_stale_edits(
    edits: DataFrame, events: DataFrame | None, saved_bases: DataFrame | None = None
) -> DataFrame:
    """Add ``overtaken``: whether the feed shows a deletion, or a save after ``base_rev_id``.

    Revisions saved by jobs don't appear in the feed, so `saved_bases` is used to resolve such a
    base to its underlying wiki revision before comparing.
    """
    if events is None:
        return edits.withColumn("overtaken", lit(False))
    edits_with_base = edits
    base_rev_sql = "base_rev_id"
    if saved_bases is not None:
        edits_with_base = edits.join(
            saved_bases.toDF("base_rev_id", "wiki_latest"), "base_rev_id", "left"
        )
        base_rev_sql = "coalesce(wiki_latest, base_rev_id)"
    is_stale = expr(f"(deleted OR newest > {base_rev_sql}) IS TRUE AS overtaken")
    return edits_with_base.join(
        _summarize_page_changes(events), "page_id", "left"
    ).select(*edits.columns, is_stale)


def plan_edits(
    tasks: Sequence[EditTask],
    revision: DataFrame,
    events: DataFrame | None = None,
    saved_bases: DataFrame | None = None,
) -> DataFrame:
    """Return one edit per task and page, including no-ops, in a single pass over the texts.

    The columns are ``page_id``, ``job``, ``title``, ``base_rev_id``, ``old_text``, ``summary``,
    ``minor``, ``new_text``, ``changed`` and ``status``. The status is `UNCHANGED` for no-ops,
    `CONFLICT` for edits that conflict with the feed's `events`, and `APPLIED` for edits to apply.
    """
    pages = union_task_pages(tasks).select(
        "page_id",
        "job",
        qualified_title("page_namespace", "page_title").alias("title"),
        col("page_latest").alias("base_rev_id"),
    )
    editable_pages = (
        with_text(
            flag_stale_edits(pages, events, saved_bases),
            revision,
            "base_rev_id",
            wanted=pages,
        )
        .withColumnRenamed("page_text", "old_text")
        .filter(isnotnull("old_text") | task_value(tasks, lambda task: task.overwrites))
        .withColumn("summary", task_value(tasks, lambda task: task.summary))
        .withColumn("minor", task_value(tasks, lambda task: task.minor))
    )
    new_text = task_value(tasks, lambda task: task.rewrite(col("old_text")))
    status = when(~col("changed"), UNCHANGED).when(col("overtaken"), CONFLICT)
    return (
        with_column_computed_once(editable_pages, "new_text", new_text)
        .withColumn("changed", expr("new_text IS DISTINCT FROM old_text"))
        .withColumn("status", status.otherwise(APPLIED))
        .drop("overtaken")
    )


def preview(edits: DataFrame) -> DataFrame:
    """Return the old text, new text and size change in bytes of each edit that changes a page."""
    return edits.filter("changed").selectExpr(
        "page_id",
        "job",
        "title",
        "old_text",
        "new_text",
        "bigint(octet_length(new_text) - coalesce(octet_length(old_text), 0)) AS size_change",
    )


def reconcile_edit_status(edits: DataFrame, saves: DataFrame) -> DataFrame:
    """Reconcile the ``status`` of `edits` against all `saves` recorded in their log.

    A saved edit is marked as applied, regardless of later changes. An edit that should have been
    saved but wasn't is marked as a conflict, since another save to its page took precedence.
    """
    join_keys = ["page_id", "base_rev_id", "job"]
    saved_edits = (
        saves.select("rev_page", "rev_parent_id", "job").toDF(*join_keys).distinct()
    )
    status = when(col("saved"), APPLIED).when(col("status") == APPLIED, CONFLICT)
    return (
        edits.join(saved_edits.withColumn("saved", lit(True)), join_keys, "left")
        .withColumn("status", status.otherwise(col("status")))
        .select(*edits.columns)
    )


def edit_outcomes(page: DataFrame, edits: DataFrame) -> DataFrame:
    """Return every ``page_id`` and ``page_latest`` with its edit's status, job and minor flag."""
    return page.join(edits, "page_id", "left").selectExpr(
        "page_id",
        "page_latest",
        f"coalesce(status, '{UNTOUCHED}') AS status",
        "job",
        f"if(status = '{APPLIED}', minor, NULL) AS minor",
    )


def apply_edits(page: DataFrame, revision: DataFrame, edits: DataFrame) -> DataFrame:
    """Return every ``page_id`` with ``status``, ``job``, ``minor`` and the resulting ``page_text``.

    `edits` must contain at most one row per page. An edit whose base is not the page's current
    revision is a conflict. Texts are joined last, so they are shuffled only once.
    """
    should_apply = col("status") == APPLIED
    is_stale = should_apply & (col("base_rev_id") != col("page_latest"))
    status = when(is_stale, CONFLICT).otherwise(coalesce("status", lit(UNTOUCHED)))
    applied_columns = [
        when(should_apply, col(name)).alias(name) for name in ("minor", "new_text")
    ]
    outcomes = (
        page.join(edits, "page_id", "left")
        .withColumn("status", status)
        .select("page_id", "page_latest", "status", "job", *applied_columns)
    )
    return with_text(outcomes, revision, wanted=page).selectExpr(
        "page_id",
        "status",
        "job",
        "minor",
        "coalesce(new_text, page_text) AS page_text",
    )
