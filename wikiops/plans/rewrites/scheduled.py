"""Jobs that run the scheduled rewrites, individually or together.

Each individual job appends its edits to the ``edits`` table: one row per page whose text changes
and that has not since been edited or deleted, with the summary, minor flag and base revision.
Appends are idempotent across reruns. A dry run adds ``old_text`` to the result.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wikiops.conventions import (
    DEFAULT_RUN_DATE,
    NOTICEBOARD,
    SANDBOX,
    SANDBOX_BASELINE,
    daily_run_time,
)
from wikiops.functions.cases import releasable_holds
from wikiops.operators.edits import (
    APPLIED,
    CONFLICT,
    apply_edits,
    edit_outcomes,
    preview,
    reconcile_edit_status,
)
from wikiops.plans.rewrites.tasks import (
    closed_case_task,
    draft_category_task,
    plan_task_edits,
    sandbox_task,
    build_scheduled_tasks,
    stub_name_task,
)
from wikiops.scratch import materialize
from wikiops.session import run_concurrently
from wikiops.sinks.commits import repeated_if_overtaken
from wikiops.sinks.output import Destination, Output
from wikiops.sinks.page_texts import refresh_texts
from wikiops.sinks.revisions import RevisionLog
from wikiops.sources.snapshot import Snapshot, Source, open_snapshot

EDIT_COLUMNS = [
    "page_id",
    "title",
    "base_rev_id",
    "new_text",
    "summary",
    "minor",
    "job",
]


def _filter_by_status(edits: DataFrame, status: str) -> DataFrame:
    return edits.filter(edits["status"] == status).select(*EDIT_COLUMNS)


def _record_edits(edits: DataFrame, out: Output) -> None:
    out.table("edits").append_new(
        _filter_by_status(edits, APPLIED), ["base_rev_id", "page_id"]
    )


def _run(
    wiki: Snapshot,
    edits: DataFrame,
    detail_cols: list[str],
    output: Destination,
    dry_run: bool,
) -> DataFrame:
    """Save `edits` unless `dry_run` is set; return them with `detail_cols` before ``changed``."""
    if dry_run:
        detail_cols = (
            detail_cols if "old_text" in detail_cols else ["old_text", *detail_cols]
        )
    else:
        edits = materialize(
            edits if "old_text" in detail_cols else edits.drop("old_text")
        )
        _record_edits(edits, Output(wiki.spark, output))
    return edits.select("page_id", "title", "base_rev_id", *detail_cols, "changed")


def fix_stub_names(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    dry_run: bool = False,
) -> DataFrame:
    """Correct the ``name`` parameter of the stub templates that are flagged as needing attention.

    The name goes stale when a template is copied or moved. Returns ``page_id``, ``title``,
    ``base_rev_id``, ``new_text`` and ``changed``.
    """
    wiki = open_snapshot(spark, source)
    edits = plan_task_edits(wiki, stub_name_task(wiki))
    return _run(wiki, edits, ["new_text"], output, dry_run)


def disable_draft_categories(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    dry_run: bool = False,
) -> DataFrame:
    """Wrap the active category links of submitted drafts in a template that disables them.

    The links are preserved so they can be restored when the draft is accepted. Returns
    ``page_id``, ``title``, ``base_rev_id``, ``new_text`` and ``changed``.
    """
    wiki = open_snapshot(spark, source)
    edits = plan_task_edits(wiki, draft_category_task(wiki))
    return _run(wiki, edits, ["new_text"], output, dry_run)


def release_closed_cases(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    board: str = NOTICEBOARD,
    dry_run: bool = False,
) -> DataFrame:
    """Remove archive holds (do-not-archive tags) from closed cases on `board` and its subpages.

    Returns ``page_id``, ``title``, ``base_rev_id``, ``new_text``, ``released`` (the number of holds
    removed) and ``changed``.
    """
    wiki = open_snapshot(spark, source)
    edits = plan_task_edits(wiki, closed_case_task(wiki, board))
    edits_with_counts = edits.withColumn("released", releasable_holds("old_text"))
    return _run(wiki, edits_with_counts, ["new_text", "released"], output, dry_run)


def reset_sandbox_pages(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    sandbox: str = SANDBOX,
    baseline: str = SANDBOX_BASELINE,
    dry_run: bool = False,
) -> DataFrame:
    """Reset the public `sandbox` and its subpages to `baseline`, even if their text is hidden.

    Returns ``page_id``, ``title``, ``base_rev_id``, ``old_text``, ``new_text`` and ``changed``.
    """
    wiki = open_snapshot(spark, source)
    edits = plan_task_edits(wiki, sandbox_task(wiki, sandbox, baseline))
    return _run(wiki, edits, ["old_text", "new_text"], output, dry_run)


def preview_edits(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the changes from all four rewrites without writing anything.

    Returns ``page_id``, ``job``, ``title``, ``old_text``, ``new_text`` and ``size_change``.
    """
    wiki = open_snapshot(spark, source)
    return preview(
        plan_task_edits(wiki, *build_scheduled_tasks(wiki), check_feed=False)
    )


@repeated_if_overtaken
def apply_page_edits(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    dry_run: bool = False,
) -> DataFrame:
    """Merge the edits of all four rewrites into the next snapshot of page texts.

    Applied edits are appended to ``edits`` and saved as revisions dated `run_date`, visible to any
    job whose `source` lists `output` first. Edits that conflict with a later edit or a deletion
    are written to ``conflicts``.

    Returns the ``page_texts`` table: ``page_id``, ``status``, ``job``, ``minor`` and ``page_text``.
    Subsequent runs write only the changed rows.
    """
    wiki = open_snapshot(spark, source)
    edits = plan_task_edits(wiki, *build_scheduled_tasks(wiki)).drop("old_text")
    if dry_run:
        return apply_edits(wiki.page, wiki.current_revisions(), edits)
    out = Output(spark, output)
    edits = materialize(edits)
    revision_log = RevisionLog(wiki, out)
    revision_log.save(
        _filter_by_status(edits, APPLIED), "apply_page_edits", daily_run_time(run_date)
    )
    reconciled = reconcile_edit_status(edits, revision_log.saves())
    updated_wiki = revision_log.snapshot()
    table = out.keyed_table("page_texts", ["page_id"])
    outcomes = edit_outcomes(updated_wiki.page, reconciled)
    page_texts, *_ = run_concurrently(
        spark,
        lambda: refresh_texts(table, outcomes, updated_wiki.current_revisions()),
        lambda: out.table("conflicts").replace(_filter_by_status(reconciled, CONFLICT)),
        lambda: _record_edits(reconciled, out),
    )
    return page_texts.drop("page_latest")
