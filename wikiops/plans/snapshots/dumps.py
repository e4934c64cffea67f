"""Import page texts from the wiki's history dumps, since the database replicas lack them."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wikiops.sinks.output import Destination, Output
from wikiops.sources.dump import HistoryDump

DUMPED_REVISIONS = "dumped_revisions"


class MalformedDumpError(ValueError):
    """Raised when a dump cannot be fully parsed."""


def import_history_dump(
    spark: SparkSession, output: Destination = None, *, dump: Sequence[str]
) -> DataFrame:
    """Load all revisions from the XML history dump at `dump` (files, directories or globs).

    Overwrites the ``dumped_revisions`` table, which supplies `texts` to `copy_replica_snapshot`.
    Malformed or truncated input is reported in the ``dump_problems`` table; in that case nothing
    is imported and `MalformedDumpError` is raised.

    Returns ``rev_id``, ``page_id``, ``page_namespace``, ``page_title``, ``rev_parent_id``,
    ``rev_timestamp``, ``user_name`` and ``rev_text``. Deleted user names and texts are null.
    """
    paths = [dump] if isinstance(dump, str | os.PathLike) else dump
    out = Output(spark, output)
    history = HistoryDump(spark, list(map(os.fspath, paths)))
    try:
        problems = out.table("dump_problems").replace(history.problems())
        if first_problem := problems.orderBy("file", "problem").first():
            raise MalformedDumpError(
                f"{first_problem.file}: {first_problem.problem}. All {problems.count()} problems are listed in "
                f"{out.folder('dump_problems')}"
            )
        return out.table(DUMPED_REVISIONS).replace(history.revisions())
    finally:
        history.discard()
