"""Sink for text documents of any length, such as report pages and audit logs."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wikiops import filesystem
from wikiops.sinks.commits import CommitLog

EDIT_FILE = "_edit.json"
# This name sorts after the numbered part files that Spark writes.
LAST_PART = "part-last.txt"


@dataclass(frozen=True)
class Text:
    """Ordered `lines` (``line_no``, ``line``) joined by `separator`, with no trailing separator."""

    lines: DataFrame
    separator: str = "\n"

    def size(self) -> int:
        """Return the length of the text in UTF-8 bytes."""
        line_count, line_bytes = self.lines.selectExpr(
            "count(*)", "sum(octet_length(line))"
        ).first()
        return (
            line_bytes + (line_count - 1) * len(self.separator.encode())
            if line_count
            else 0
        )


@dataclass(frozen=True)
class PageEdit:
    """Metadata for posting a document as the full text of `target_page`, with an edit `summary`."""

    target_page: str
    summary: str
    minor: bool = False


class Document:
    """UTF-8 text stored as part files that form the document when concatenated in filename order.

    Large documents are written by multiple tasks in parallel.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.log = CommitLog(spark, path)

    def replace(self, text: Text, edit: PageEdit) -> None:
        """Overwrite the document with `text` and store the `edit` metadata in the same commit."""
        last_line_no, last_line = text.lines.selectExpr(
            "max(line_no)", "max_by(line, line_no)"
        ).first()
        body = (
            text.lines.filter(col("line_no") < last_line_no)
            .orderBy("line_no")
            .select("line")
        )

        def write_files(commit_dir: str) -> None:
            # Spark terminates every line, so write the last line separately. Write the body last,
            # because Spark's success marker commits the directory.
            filesystem.write_bytes(
                self.spark, f"{commit_dir}/{LAST_PART}", (last_line or "").encode()
            )
            edit_json = json.dumps(asdict(edit), ensure_ascii=False)
            filesystem.write_bytes(
                self.spark, f"{commit_dir}/{EDIT_FILE}", edit_json.encode()
            )
            body.write.mode("append").text(commit_dir, lineSep=text.separator)

        self.log.commit(write_files)

    def parts(self) -> list[str]:
        """Return the URIs of the current part files, in document order."""
        return sorted(self.spark.read.text(self.log.live()).inputFiles())

    def edit(self) -> PageEdit:
        """Return the edit metadata stored with the current text."""
        [commit_dir] = self.log.live()
        return PageEdit(
            **json.loads(filesystem.read_bytes(self.spark, f"{commit_dir}/{EDIT_FILE}"))
        )
