"""Publish all reports and audit logs, each as an edit to its page."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wikiops.conventions import LOG_PAGE_PREFIX, REPORT_PAGE_PREFIX
from wikiops.plans.maintenance import JobsFailed
from wikiops.plans.reports.ranked import REPORTS, Report
from wikiops.plans.review.new_pages import AUDIT_LOGS, AuditLog
from wikiops.session import map_concurrently, create_summary_df
from wikiops.sinks.documents import PageEdit, Text
from wikiops.sinks.output import Destination, Output
from wikiops.sources.snapshot import Snapshot, Source, open_snapshot

logger = logging.getLogger(__name__)

SUMMARY_SCHEMA = (
    "job string, target_page string, summary string, entries bigint, text_bytes bigint"
)

Draft = tuple[PageEdit, DataFrame, Text]


def publish_reports_and_logs(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    report_pages: str = REPORT_PAGE_PREFIX,
    log_pages: str = LOG_PAGE_PREFIX,
    dry_run: bool = False,
) -> DataFrame:
    """Save the four reports and two audit logs as edits that replace or create their pages.

    `report_pages` and `log_pages` are the page title prefixes. ``Output.page(title)`` gives the
    saved document, with its text and edit summary. Returns ``job``, ``target_page``, ``summary``,
    the number of ``entries`` and ``text_bytes``. If documents fail, the others are still saved and
    `JobsFailed` is raised at the end.
    """
    wiki = open_snapshot(spark, source)
    job_output = None if dry_run else Output(spark, output)
    draft_builders: dict[str, Callable[[], Draft]] = {
        **{
            report.name: partial(_build_report_draft, wiki, report, report_pages)
            for report in REPORTS
        },
        **{
            log.job: partial(_build_log_draft, wiki, log, log_pages)
            for log in AUDIT_LOGS
        },
    }
    errors: dict[str, Exception] = {}

    def publish(job_name: str) -> tuple | None:
        try:
            edit, entries, text = draft_builders[job_name]()
            if job_output:
                job_output.page(edit.target_page).replace(text, edit)
            return (
                job_name,
                edit.target_page,
                edit.summary,
                entries.count(),
                text.size(),
            )
        except Exception as error:
            logger.exception("%s failed", job_name)
            errors[job_name] = error
            return None

    summary = create_summary_df(
        spark,
        filter(None, map_concurrently(spark, publish, draft_builders)),
        SUMMARY_SCHEMA,
    )
    if errors:
        raise JobsFailed(errors, summary)
    return summary


def _build_report_draft(wiki: Snapshot, report: Report, prefix: str) -> Draft:
    ranked = report.rank(wiki)
    return report.edit(prefix + report.subpage), ranked, Text(report.render(ranked))


def _build_log_draft(wiki: Snapshot, log: AuditLog, prefix: str) -> Draft:
    entries = log.entries(log.decide(wiki))
    return log.edit(prefix), entries, log.text(entries)
