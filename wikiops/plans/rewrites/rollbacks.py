"""Roll back edits from faulty bot runs."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, format_string, lit

from wikiops.conventions import BOT_GROUP, DEFAULT_RUN_DATE, daily_run_time
from wikiops.functions.times import DAY, instant
from wikiops.functions.titles import qualified_title
from wikiops.operators.lookups import keep_listed
from wikiops.operators.rollback import RESTORE, UNCHANGED, plan_rollbacks
from wikiops.plans.rewrites.scheduled import EDIT_COLUMNS
from wikiops.scratch import materialize
from wikiops.session import run_concurrently
from wikiops.sinks.commits import repeated_if_overtaken
from wikiops.sinks.output import Destination, Output
from wikiops.sinks.revisions import RevisionLog
from wikiops.sources.snapshot import Snapshot, Source, open_snapshot

JOB = "roll_back_faulty_edits"
ROLLBACK_SUMMARY = "Undo faulty bot edits, restoring revision %d"


@repeated_if_overtaken
def roll_back_faulty_edits(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    accounts: Sequence[str] | None = None,
    group: str = BOT_GROUP,
    first_day: date = DEFAULT_RUN_DATE - timedelta(days=7),
    last_day: date = DEFAULT_RUN_DATE - timedelta(days=1),
    run_date: date = DEFAULT_RUN_DATE,
    dry_run: bool = False,
) -> DataFrame:
    """Restore pages edited by faulty bot runs without reverting other users' edits.

    All revisions saved by `accounts` (by default, the members of `group`) from `first_day` through
    `last_day` (UTC) are treated as faulty. Each rollback is appended idempotently to the ``edits``
    table and saved as a revision dated `run_date`. The ``unrestored`` table lists the pages that
    need manual review.

    Returns one row per affected page with ``page_id``, the number of ``faulty`` revisions,
    ``base_rev_id``, ``status`` ('restore', 'unchanged', 'overtaken', 'no_earlier' or 'unreadable'),
    ``restored_rev_id`` and ``new_text``.
    """
    wiki = open_snapshot(spark, source)
    start, end = (
        instant(datetime.combine(day, time())) for day in (first_day, last_day + DAY)
    )
    saved_at = col("rev_timestamp")
    revisions_in_range = wiki.revision.filter((saved_at >= start) & (saved_at < end))
    faulty = keep_listed(
        revisions_in_range, "rev_actor", _select_actor_ids(wiki, accounts, group)
    )
    plan = plan_rollbacks(wiki.page, wiki.revision, faulty)
    if dry_run:
        return plan

    title = qualified_title("page_namespace", "page_title").alias("title")
    titled_plan = materialize(plan.join(wiki.page.select("page_id", title), "page_id"))
    metadata = {
        "summary": format_string(ROLLBACK_SUMMARY, "restored_rev_id"),
        "minor": lit(False),
        "job": lit(JOB),
    }
    edits = (
        titled_plan.filter(col("status") == RESTORE)
        .withColumns(metadata)
        .select(EDIT_COLUMNS)
    )
    unrestored = titled_plan.filter(~col("status").isin(RESTORE, UNCHANGED))
    out = Output(spark, output)
    run_concurrently(
        spark,
        lambda: out.table("edits").append_new(edits, ["base_rev_id", "page_id"]),
        lambda: out.table("unrestored").replace(
            unrestored.drop("restored_rev_id", "new_text")
        ),
        lambda: RevisionLog(wiki, out).save(edits, JOB, daily_run_time(run_date)),
    )
    return titled_plan.drop("title")


def _select_actor_ids(
    wiki: Snapshot, accounts: Sequence[str] | None, group: str
) -> DataFrame:
    if accounts is not None:
        return wiki.actor.filter(col("actor_name").isin(*accounts)).select("actor_id")
    members = wiki.user_groups.filter(col("ug_group") == group)
    return wiki.actor.join(members, expr("actor_user = ug_user"), "left_semi").select(
        "actor_id"
    )
