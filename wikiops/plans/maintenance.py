"""Run the twelve routine maintenance jobs concurrently and resume interrupted runs."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array_except, lit, size

from wikiops.conventions import DEFAULT_RUN_DATE
from wikiops.operators.edits import EditTask
from wikiops.plans.reminders import delivery
from wikiops.plans.reports import ranked
from wikiops.plans.review import new_pages, pending
from wikiops.plans.rewrites import scheduled, tasks
from wikiops.session import map_concurrently, create_summary_df
from wikiops.sinks.output import Destination, Output
from wikiops.sinks.tables import Table
from wikiops.sources.snapshot import Snapshot, Source, open_snapshot

logger = logging.getLogger(__name__)

# For each job kind, the aggregate expression that counts side effects in the job's result.
EFFECT_COUNT_EXPRS = {
    "report": "1L",
    "actions": "count(*)",
    "edits": "count_if(changed)",
    "messages": "count(*)",
}
SUMMARY_SCHEMA = "job string, kind string, result_rows bigint, effects bigint"
RUN_RECORD_SCHEMA = f"{SUMMARY_SCHEMA}, versions array<string>"


@dataclass(frozen=True)
class Routine:
    """A maintenance job and its `kind` of side effect. If `dated`, the job receives the run date.

    `texts` returns the ids of the revisions whose texts the job reads.
    """

    job: Callable[..., DataFrame]
    kind: str
    texts: Callable[[Snapshot], DataFrame] | None = None
    dated: bool = False

    @property
    def name(self) -> str:
        """The name used to select the job."""
        return self.job.__name__

    def run(
        self, wiki: Snapshot, output: Destination, run_date: date, dry_run: bool
    ) -> DataFrame:
        """Run the job and return a single-row summary of its result."""
        options = {"run_date": run_date} if self.dated else {}
        return self.job(
            wiki.spark, wiki, output, dry_run=dry_run, **options
        ).selectExpr(
            f"'{self.name}' AS job",
            f"'{self.kind}' AS kind",
            "count(*) AS result_rows",
            f"{EFFECT_COUNT_EXPRS[self.kind]} AS effects",
        )


def _rewrite(
    job: Callable[..., DataFrame], task_factory: Callable[[Snapshot], EditTask]
) -> Routine:
    return Routine(
        job, "edits", lambda wiki: tasks.get_task_revision_ids(task_factory(wiki))
    )


MAINTENANCE_JOBS = (
    Routine(ranked.draft_polluted_categories, "report"),
    Routine(ranked.populated_container_categories, "report"),
    Routine(ranked.populated_disambiguation_categories, "report"),
    Routine(ranked.linked_orphans, "report"),
    Routine(new_pages.patrol_redirects, "actions", new_pages.trusted_list_revisions),
    Routine(new_pages.unreview_unearned_autopatrols, "actions"),
    Routine(pending.accept_unchanged_pending, "actions", pending.pending_revisions),
    _rewrite(scheduled.fix_stub_names, tasks.stub_name_task),
    _rewrite(scheduled.disable_draft_categories, tasks.draft_category_task),
    _rewrite(scheduled.release_closed_cases, tasks.closed_case_task),
    _rewrite(scheduled.reset_sandbox_pages, tasks.sandbox_task),
    Routine(
        delivery.send_due_reminders, "messages", delivery.reminder_revisions, dated=True
    ),
)


class JobsFailed(RuntimeError):
    """Raised when jobs in a run fail with `errors`; `summary` covers the rest, which completed."""

    def __init__(self, errors: dict[str, Exception], summary: DataFrame):
        super().__init__(
            "; ".join(f"{name} failed: {error}" for name, error in errors.items())
        )
        self.errors = errors
        self.summary = summary


def select_jobs(names: Sequence[str] | None) -> list[Routine]:
    """Return the jobs with the given `names`, or all if None. Unknown names raise ValueError."""
    valid_names = [job.name for job in MAINTENANCE_JOBS]
    if unknown := sorted(set(names or ()) - set(valid_names)):
        raise ValueError(
            f"Unknown job {', '.join(unknown)}; choose from {', '.join(valid_names)}"
        )
    return [job for job in MAINTENANCE_JOBS if names is None or job.name in names]


def _make_text_fetcher(
    wiki: Snapshot, jobs: Sequence[Routine]
) -> Callable[[], Snapshot]:
    """Return a function that lazily fetches texts for all `jobs` once; concurrent callers block."""
    lock = Lock()

    @cache
    def fetch() -> Snapshot:
        try:
            return wiki.with_texts_fetched(
                *(job.texts(wiki) for job in jobs if job.texts)
            )
        except Exception as error:
            # One job's missing or corrupt table must not fail the jobs that don't read it.
            logger.warning("Each job will fetch its own texts: %s", error)
            return wiki

    def fetch_with_lock() -> Snapshot:
        with lock:
            return fetch()

    return fetch_with_lock


def run_maintenance_jobs(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    jobs: Sequence[str] | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    run_id: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Run the selected `jobs`, all twelve by default, concurrently on one snapshot.

    Each job writes to its own folder ``<output>/<job>`` and is isolated from the others' side
    effects. The texts they need are fetched from the revision history in a single scan.

    Each completed job is recorded under `run_id` (default: the run date) with the table versions.
    Restarting the same run on the same versions skips completed jobs; on newer versions, all jobs
    run again.

    Returns ``job``, ``kind``, ``result_rows`` and ``effects``. If jobs fail, the others still run
    and `JobsFailed` is raised at the end.
    """
    selected_jobs = select_jobs(jobs)
    wiki = open_snapshot(spark, source).reopened(verify=True)
    job_output = None if dry_run else Output(spark, output)
    errors: dict[str, Exception] = {}
    versions = wiki.versions()

    def get_run_table(job: Routine) -> Table:
        return job_output.table(
            f"runs/{run_id or run_date}/{job.name}", RUN_RECORD_SCHEMA
        )

    def load_previous_summary(job: Routine) -> Row | None:
        if job_output is None or not get_run_table(job).exists():
            return None
        versions_unchanged = size(array_except("versions", lit(versions))) == 0
        return (
            get_run_table(job)
            .read()
            .filter(versions_unchanged)
            .drop("versions")
            .first()
        )

    previous_summaries = {job: load_previous_summary(job) for job in selected_jobs}
    fetch_texts = _make_text_fetcher(
        wiki, [job for job in selected_jobs if not previous_summaries[job]]
    )

    def run_job(job: Routine) -> Row:
        if previous_summaries[job]:
            logger.info("%s has already finished in this run", job.name)
            return previous_summaries[job]
        snapshot = fetch_texts() if job.texts else wiki
        if job_output is None:
            return job.run(snapshot, None, run_date, dry_run=True).first()
        summary = job.run(
            snapshot, job_output.folder(job.name), run_date, dry_run=False
        )
        run_record = get_run_table(job).replace(
            summary.withColumn("versions", lit(versions))
        )
        return run_record.drop("versions").first()

    def try_run_job(job: Routine) -> Row | None:
        try:
            return run_job(job)
        except Exception as error:
            logger.exception("%s failed", job.name)
            errors[job.name] = error
            return None

    summary = create_summary_df(
        spark,
        filter(None, map_concurrently(spark, try_run_job, selected_jobs)),
        SUMMARY_SCHEMA,
    )
    if errors:
        raise JobsFailed(errors, summary)
    return summary
