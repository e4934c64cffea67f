"""Jobs that process the new page review queue and write audit logs.

Each job persists its decisions before applying them, keeping its log and its actions consistent.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wikiops.conventions import (
    AUTOPATROL_GROUPS,
    AUTOPATROLLED,
    GLOBAL_ROLLBACKERS,
    LOG_PAGE_PREFIX,
    PROJECT,
    TRUSTED_LIST_PAGE,
)
from wikiops.operators.actions import (
    PATROL,
    UNREVIEW,
    as_actions,
    next_triage,
    with_triage_outcome,
)
from wikiops.operators.pages import filter_pages, with_titles
from wikiops.operators.reports import json_entries, render_json_report
from wikiops.operators.rights import (
    global_group_members,
    reviewed_by,
    exclude_group_members,
)
from wikiops.plans.redirects.triage import IS_UNREVIEWED, get_redirect_verdicts
from wikiops.session import map_concurrently, run_concurrently
from wikiops.sinks.documents import PageEdit, Text
from wikiops.sinks.output import Destination, Output
from wikiops.sources.snapshot import Snapshot, Source, open_snapshot


@dataclass(frozen=True)
class AuditLog:
    """A JSON array of decisions by `job`, ordered by page. `fields` maps JSON keys to columns."""

    name: str
    job: str
    decide: Callable[[Snapshot], DataFrame]
    fields: dict[str, str]
    summary: str

    def entries(self, decisions: DataFrame) -> DataFrame:
        """Return the log's entries as ``pos`` and ``entry``."""
        return json_entries(decisions, self.fields, ["page_id", "user_name"])

    def text(self, entries: DataFrame) -> Text:
        """Render the log as compact JSON, with no whitespace between tokens."""
        return Text(render_json_report(entries), separator=",")

    def edit(self, log_pages: str) -> PageEdit:
        """Return the edit metadata for publishing the log under the title prefix `log_pages`."""
        return PageEdit(log_pages + self.name, self.summary)

    def write(self, decisions: DataFrame, out: Output, log_pages: str) -> DataFrame:
        """Overwrite the log document and return its entries."""
        entries = self.entries(decisions)
        out.document(self.name).replace(self.text(entries), self.edit(log_pages))
        return entries


def trusted_list_revisions(wiki: Snapshot) -> DataFrame:
    """Return the trusted list's current revision ID. The patrol job reads no other text."""
    list_page = filter_pages(wiki.page, [PROJECT]).filter(
        col("page_title") == TRUSTED_LIST_PAGE
    )
    return list_page.select("page_latest")


def _get_unreviewed_redirects(wiki: Snapshot) -> DataFrame:
    unreviewed = get_redirect_verdicts(wiki).filter(IS_UNREVIEWED)
    return unreviewed.select("page_id", "title", "target", "user_name", "reason")


def _filter_patrollable(redirects: DataFrame) -> DataFrame:
    return redirects.filter("reason IS NOT NULL")


def _find_unearned_autopatrols(
    wiki: Snapshot, global_group: str = GLOBAL_ROLLBACKERS
) -> DataFrame:
    members = global_group_members(wiki.globaluser, wiki.actor)
    group_members = members.filter(col("global_group") == global_group).select(
        "user_id", "user_name"
    )
    unauthorized = exclude_group_members(
        group_members, wiki.user_groups, AUTOPATROL_GROUPS
    ).distinct()
    pages = reviewed_by(unauthorized, wiki.triage, wiki.page, AUTOPATROLLED)
    return with_titles(pages).select("page_id", "title", "user_name")


PATROL_LOG = AuditLog(
    "Redirects.json",
    "patrol_redirects",
    lambda wiki: _filter_patrollable(_get_unreviewed_redirects(wiki)),
    dict(
        pageid="page_id",
        title="title",
        target="target",
        user="user_name",
        reason="reason",
    ),
    summary="Redirects to patrol (bot)",
)
UNREVIEW_LOG = AuditLog(
    "Unreviewed.json",
    "unreview_unearned_autopatrols",
    _find_unearned_autopatrols,
    dict(pageid="page_id", title="title", user="user_name"),
    summary="Logging pages unreviewed (bot)",
)
AUDIT_LOGS = (PATROL_LOG, UNREVIEW_LOG)


def _write_next_triage(wiki: Snapshot, actions: DataFrame, out: Output) -> None:
    out.table("pagetriage_page").replace(next_triage(wiki.triage, actions))


def patrol_redirects(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    log_refused: bool = False,
    log_pages: str = LOG_PAGE_PREFIX,
    dry_run: bool = False,
) -> DataFrame:
    """Mark new redirects as reviewed if the editor is trusted or the titles differ only trivially.

    Writes the ``decisions`` table, the ``Redirects.json`` audit log and the updated
    ``pagetriage_page`` table. With `log_refused`, ``decisions`` also includes the redirects left
    for manual review. Returns ``page_id``, ``title``, ``target``, ``user_name`` and ``reason`` for
    each patrolled redirect.
    """
    wiki = open_snapshot(spark, source)
    unreviewed = _get_unreviewed_redirects(wiki)
    if dry_run:
        return _filter_patrollable(unreviewed)
    out = Output(spark, output)
    decisions = out.table("decisions").replace(
        unreviewed if log_refused else _filter_patrollable(unreviewed)
    )
    patrolled = _filter_patrollable(decisions)
    run_concurrently(
        spark,
        partial(PATROL_LOG.write, patrolled, out, log_pages),
        partial(_write_next_triage, wiki, as_actions(patrolled, PATROL), out),
    )
    return patrolled


def unreview_unearned_autopatrols(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    global_group: str = GLOBAL_ROLLBACKERS,
    log_pages: str = LOG_PAGE_PREFIX,
    dry_run: bool = False,
) -> DataFrame:
    """Requeue pages for review if they were autopatrolled only through global group membership.

    The local wiki hasn't granted that right to the group's members. If the central ``globaluser``
    table is stored separately, pass both directories in `source`. Writes the ``decisions`` table,
    the ``Unreviewed.json`` audit log and the updated ``pagetriage_page`` table. Returns
    ``page_id``, ``title`` and ``user_name``.
    """
    wiki = open_snapshot(spark, source)
    pages_to_unreview = _find_unearned_autopatrols(wiki, global_group)
    if dry_run:
        return pages_to_unreview
    out = Output(spark, output)
    decisions = out.table("decisions").replace(pages_to_unreview)
    run_concurrently(
        spark,
        partial(UNREVIEW_LOG.write, decisions, out, log_pages),
        partial(_write_next_triage, wiki, as_actions(decisions, UNREVIEW), out),
    )
    return decisions


def write_audit_logs(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    log_pages: str = LOG_PAGE_PREFIX,
    dry_run: bool = False,
) -> DataFrame:
    """Write the patrol and unreview audit logs without applying the actions.

    Returns ``log_name``, ``pos`` and the JSON ``entry``.
    """
    wiki = open_snapshot(spark, source)
    out = None if dry_run else Output(spark, output)

    def publish(log: AuditLog) -> DataFrame:
        decisions = log.decide(wiki)
        entries = (
            log.write(decisions, out, log_pages) if out else log.entries(decisions)
        )
        return entries.select(lit(log.name).alias("log_name"), "pos", "entry")

    patrolled, unreviewed = map_concurrently(spark, publish, AUDIT_LOGS)
    return patrolled.union(unreviewed)


def apply_triage_actions(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    dry_run: bool = False,
) -> DataFrame:
    """Merge the patrol and unreview decisions into a single updated triage table.

    Both are computed from the unmodified snapshot, so each page gets at most one action. Writes
    ``actions`` and ``pagetriage_page``. Returns ``page_id``, ``reviewed_before``,
    ``reviewed_after``, ``action_taken`` and ``reason`` for every triage row.
    """
    wiki = open_snapshot(spark, source)
    patrols = as_actions(
        _filter_patrollable(_get_unreviewed_redirects(wiki)),
        PATROL,
        reason=col("reason"),
    )
    actions = patrols.union(as_actions(_find_unearned_autopatrols(wiki), UNREVIEW))
    if not dry_run:
        out = Output(spark, output)
        actions = out.table("actions").replace(actions)
        _write_next_triage(wiki, actions, out)
    return with_triage_outcome(wiki.triage, actions).selectExpr(
        "ptrp_page_id AS page_id",
        "ptrp_reviewed AS reviewed_before",
        "reviewed_after",
        "action AS action_taken",
        "reason",
    )
