"""All-or-nothing writes to a folder, without moving or deleting any data.

Every write goes to a new subfolder, ``<number>-<full|delta>-<token>``, and counts once that holds
a ``_SUCCESS`` file. The content is the newest full commit plus the deltas after it. A reader so
sees the old content or the new, on object stores too, and a job may read what it is replacing.

Jobs on different schedules overlap. A write that builds on what it has read therefore claims its
number when its files are complete, and only one of several writers gets it. The others read again.
"""

import logging
from collections.abc import Callable
from functools import wraps
from typing import ParamSpec, TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from wikiops import filesystem

logger = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
CLAIMS_DIR = "_claims"

# How often work is started before it gives way to other writers for good.
MAX_ATTEMPTS = 20

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")


class Overtaken(RuntimeError):
    """Another writer has committed since this one read the folder, so its write doesn't count."""


def repeated_if_overtaken(
    work: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Start `work`, which must be safe to repeat, again whenever it is `Overtaken`."""

    @wraps(work)
    def repeating(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        for _ in range(MAX_ATTEMPTS - 1):
            try:
                return work(*args, **kwargs)
            except Overtaken as reason:
                logger.info("Starting %s again: %s", work.__name__, reason)
        return work(*args, **kwargs)

    return repeating


def create_writer_without_marker(rows: DataFrame) -> DataFrameWriter:
    """Return a writer of `rows` that leaves it to the `CommitLog` to mark them as finished."""
    return rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )


def get_commit_number(path: str) -> int:
    """Return the place of a commit in its log, counted from 1."""
    return int(path.rpartition("/")[2].partition("-")[0])


class CommitLog:
    """The finished writes in the folder at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def live(self) -> list[str]:
        """Return the subfolders that make up the current content, oldest first."""
        paths = []
        for name in filesystem.iter_subfolders_containing(
            self.spark, self.path, SUCCESS_MARKER
        ):
            paths.append(f"{self.path}/{name}")
            if "-full-" in name:
                break
        return paths[::-1]

    def newest(self) -> int:
        """Return the number of the newest commit, or 0."""
        names = filesystem.iter_subfolders_containing(
            self.spark, self.path, SUCCESS_MARKER
        )
        return get_commit_number(next(names, "0"))

    def commit(
        self, write: Callable[[str], None], full: bool = True, after: int | None = None
    ) -> str:
        """Let `write` fill a new subfolder, mark that as finished and return its path.

        If the write is right only straight `after` a certain commit, `Overtaken` is raised when
        another has taken that place. Such a write must leave its subfolder `unmarked`.
        """
        number = self.newest() + 1
        if after is not None and number != after + 1:
            raise Overtaken(f"{self.path} has changed since commit {after}")
        name = f"{number:010d}-{'full' if full else 'delta'}-{uuid4().hex[:12]}"
        write(f"{self.path}/{name}")
        winner = name if after is None else self._claim(number, name)
        # A loser marks the winner's files too, in case that one has stopped right after its claim.
        filesystem.touch(self.spark, f"{self.path}/{winner}/{SUCCESS_MARKER}")
        if winner != name:
            raise Overtaken(f"Another writer has made commit {number} of {self.path}")
        return f"{self.path}/{name}"

    def _claim(self, number: int, name: str) -> str:
        place = f"{self.path}/{CLAIMS_DIR}/{number:010d}"
        return filesystem.write_if_absent(self.spark, place, name.encode()).decode()
