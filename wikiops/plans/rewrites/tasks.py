"""Definitions of the four scheduled rewrites: target pages, transformation and edit summary."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wikiops.conventions import (
    BROKEN_STUB_TEMPLATES,
    CATEGORIZED_DRAFTS,
    DRAFT,
    NOTICEBOARD,
    PROJECT,
    SANDBOX,
    SANDBOX_BASELINE,
    TEMPLATE,
    USER,
)
from wikiops.functions.cases import release_holds
from wikiops.functions.category_links import disable_categories
from wikiops.functions.templates import set_template_parameter
from wikiops.operators.categories import category_members
from wikiops.operators.edits import EditTask, union_task_pages, plan_edits
from wikiops.operators.pages import project_pages_under, filter_pages
from wikiops.scratch import materialize
from wikiops.sources.snapshot import Snapshot

# Edit summaries shown in the page history.
STUB_NAME_SUMMARY = "Task 14: Correct stub name parameter"
DRAFT_CATEGORY_SUMMARY = (
    "Task 3: Disable the categories on this page while it is still a draft, "
    "per [[WP:DRAFTNOCAT]]/[[WP:USERNOCAT]]"
)
CLOSED_CASE_SUMMARY = "Task 69: Remove do not archive tags from closed cases"
SANDBOX_SUMMARY = "BOT: Reset graffiti wall"

# The wiki expands this to the page's full title when the edit is saved.
OWN_TITLE = "{{subst:FULLPAGENAME}}"


def stub_name_task(wiki: Snapshot) -> EditTask:
    """Build the task that sets each flagged stub template's ``name`` parameter to its title."""
    templates = filter_pages(wiki.page, [TEMPLATE])
    return EditTask(
        job="fix_stub_names",
        namespaces=[TEMPLATE],
        pages=category_members(templates, wiki.categorylinks, BROKEN_STUB_TEMPLATES),
        rewrite=lambda text: set_template_parameter(text, "name", OWN_TITLE),
        summary=STUB_NAME_SUMMARY,
        work_list=BROKEN_STUB_TEMPLATES,
    )


def draft_category_task(wiki: Snapshot) -> EditTask:
    """Build the task that disables category links on submitted drafts."""
    drafts = filter_pages(wiki.page, [USER, DRAFT], redirect=False)
    return EditTask(
        job="disable_draft_categories",
        namespaces=[USER, DRAFT],
        pages=category_members(drafts, wiki.categorylinks, CATEGORIZED_DRAFTS),
        rewrite=disable_categories,
        summary=DRAFT_CATEGORY_SUMMARY,
        work_list=CATEGORIZED_DRAFTS,
    )


def closed_case_task(wiki: Snapshot, board: str = NOTICEBOARD) -> EditTask:
    """Build the task that removes archive holds from closed cases on `board` and its subpages."""
    return EditTask(
        job="release_closed_cases",
        namespaces=[PROJECT],
        pages=project_pages_under(wiki.page, board),
        rewrite=release_holds,
        summary=CLOSED_CASE_SUMMARY,
    )


def sandbox_task(
    wiki: Snapshot, sandbox: str = SANDBOX, baseline: str = SANDBOX_BASELINE
) -> EditTask:
    """Build the task that overwrites `sandbox` and its subpages with `baseline`."""
    return EditTask(
        job="reset_sandbox_pages",
        namespaces=[PROJECT],
        pages=project_pages_under(wiki.page, sandbox),
        rewrite=lambda text: lit(baseline),
        summary=SANDBOX_SUMMARY,
        minor=False,
        overwrites=True,
    )


def build_scheduled_tasks(wiki: Snapshot) -> list[EditTask]:
    """Build all four rewrite tasks. Their target pages are disjoint by namespace or title."""
    factories = (stub_name_task, draft_category_task, closed_case_task, sandbox_task)
    return [factory(wiki) for factory in factories]


def materialize_task_pages(tasks: list[EditTask]) -> list[EditTask]:
    """Return `tasks` with their pages materialized, so downstream steps don't recompute them."""
    pages = materialize(union_task_pages(tasks))
    return [replace(task, pages=pages.filter(col("job") == task.job)) for task in tasks]


def get_task_revision_ids(*tasks: EditTask) -> DataFrame:
    """Return the latest revision ids of the pages targeted by `tasks`."""
    return reduce(DataFrame.union, (task.pages.select("page_latest") for task in tasks))


def plan_task_edits(
    wiki: Snapshot, *tasks: EditTask, check_feed: bool = True
) -> DataFrame:
    """Plan the edits for `tasks`, optionally checking the change feed (if any) for conflicts."""
    events = wiki.recentchanges if check_feed and wiki.has("recentchanges") else None
    revisions = wiki.current_revisions(
        *(ns for task in tasks for ns in task.namespaces)
    )
    return plan_edits(tasks, revisions, events, wiki.saved_bases())
