"""Command-line interface with one subcommand per job and an option for each job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame

from wikiops.catalog import JOBS
from wikiops.conventions import DEFAULT_RUN_DATE
from wikiops.plans.maintenance import MAINTENANCE_JOBS, JobsFailed
from wikiops.session import build_session
from wikiops.sinks.output import Output
from wikiops.sources.snapshot import Snapshot

SAMPLE_ROWS = 20

# argparse settings keyed by parameter annotation. Unlisted types are parsed as strings.
ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "TIME"},
    Sequence[datetime]: {
        "type": datetime.fromisoformat,
        "nargs": "+",
        "required": True,
    },
    Sequence[str]: {"nargs": "+", "required": True},
    Sequence[str] | None: {"nargs": "+"},
}


def _build_option_kwargs(parameter: inspect.Parameter, today: date) -> dict[str, Any]:
    if parameter.name == "jobs":
        return {
            "nargs": "+",
            "choices": [job.name for job in MAINTENANCE_JOBS],
            "metavar": "JOB",
        }
    default = parameter.default
    if isinstance(default, date):
        # Shift default dates to preserve their offset from the run date.
        default += today - DEFAULT_RUN_DATE
    option_kwargs = ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {})
    if option_kwargs.get("required"):
        return option_kwargs
    return {**option_kwargs, "default": default, "help": "default: %(default)s"}


def _add_command(subparsers: Any, name: str, job: Callable, today: date) -> None:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        name,
        help=description.splitlines()[0],
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parameters = inspect.signature(job).parameters
    if "source" in parameters:
        subparser.add_argument(
            "--source",
            nargs="+",
            required=True,
            metavar="FOLDER",
            help="where the tables are",
        )
    subparser.add_argument(
        "--output", metavar="FOLDER", help="where to write; else nothing is kept"
    )
    show_help = (
        f"rows to print; default: all, or {SAMPLE_ROWS} of a result that was written"
    )
    subparser.add_argument("--show", type=int, metavar="ROWS", help=show_help)
    for parameter in parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(flag, **_build_option_kwargs(parameter, today))


def build_parser(today: date) -> argparse.ArgumentParser:
    """Build the argument parser, with date defaults relative to the UTC date `today`."""
    parser = argparse.ArgumentParser(
        prog="wikiops", description="Maintenance jobs for a wiki."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_command(subparsers, name, job, today)
    return parser


def _run(name: str, options: dict[str, Any]) -> DataFrame:
    """Run a job and return its result.

    If an output path is given and the job has no `output` parameter, write the result to a table
    named after the job.
    """
    spark, job = build_session(), JOBS[name]
    if "source" in options:
        options["source"] = Snapshot(spark, *options["source"], verify=True)
    if "output" in inspect.signature(job).parameters:
        return job(spark, **options)
    output_path = options.pop("output")
    result_df = job(spark, **options)
    return (
        Output(spark, output_path).table(name).replace(result_df)
        if output_path
        else result_df
    )


def _print_rows(df: DataFrame, limit: int | None) -> None:
    """Print all rows one partition at a time, or up to `limit` rows and the number omitted.

    Rows containing page text are printed one field per line, others as tab-separated values.
    """
    has_text_columns = any(column.endswith(("_text", "body")) for column in df.columns)
    if not has_text_columns:
        print(*df.columns, sep="\t")
    for row in df.toLocalIterator() if limit is None else df.take(limit):
        if has_text_columns:
            print(
                *(f"{column}: {value}" for column, value in row.asDict().items()),
                "",
                sep="\n",
            )
        else:
            print(*row, sep="\t")
    if limit is not None and (omitted_count := df.count() - limit) > 0:
        print(f"... and {omitted_count} more, not shown")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in `argv`, print its result and return an exit code."""
    options = vars(build_parser(datetime.now(UTC).date()).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wikiops").setLevel(logging.INFO)
    name = options.pop("job")
    row_limit = options.pop("show")
    if row_limit is None and options["output"] and not options.get("dry_run"):
        row_limit = SAMPLE_ROWS
    try:
        result_df, exit_code = _run(name, options), 0
    except JobsFailed as exc:
        result_df, exit_code = exc.summary, 1
    _print_rows(result_df, row_limit)
    return exit_code
