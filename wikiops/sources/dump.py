"""Read a wiki's XML history dump: files of ``page`` elements with nested ``revision`` elements.

A single page's history can exceed a task's memory, and a single file can be too large for one task.
The closing revision tag is therefore used as the record delimiter, which makes the files splittable.
Each *fragment* is wrapped in its missing enclosing tags and parsed as a standalone document.
Only a page's first fragment contains its title, which is forward-filled into the following fragments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    from_xml,
    inline,
    last,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    split,
    struct,
    substr,
    when,
)

from wikiops.functions.titles import qualified_title, to_stored_title
from wikiops.operators.ordering import with_preceding
from wikiops.operators.tuning import broadcast_if_small, with_column_computed_once
from wikiops.scratch import MaterializedTable, materialize

ROOT = "mediawiki"
DUMP_SCHEMA = """
    siteinfo struct<namespaces struct<namespace array<struct<_key int, _VALUE string>>>>,
    page array<struct<
        title string,
        ns int,
        id bigint,
        revision array<struct<
            id bigint,
            parentid bigint,
            timestamp timestamp_ltz,
            contributor struct<username string, ip string>,
            text string
        >>
    >>,
    _corrupt_record string
"""
_PARSER_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "timeZone": "UTC",
    "mode": "PERMISSIVE",
}

# Maximum number of characters of a malformed fragment to include in the error report.
EXCERPT_LENGTH = 300

# Maximum size of a *run*: consecutive fragments from one file split that are shuffled together.
RUN_PIECES = 1_000

# Target bytes to sort per task. Each fragment adds `FRAGMENT_BYTES` of overhead to its text size.
TASK_BYTES = 128 * 2**20
FRAGMENT_BYTES = 400


class HistoryDump:
    """Reader for the plain or compressed dump files at `locations`. Folders are read recursively.

    Files are parsed once and materialized in scratch space. `revisions` is valid only if `problems`
    is empty.
    """

    def __init__(self, spark: SparkSession, locations: Sequence[str]):
        text = spark.read.text(
            list(locations), lineSep="</revision>", recursiveFileLookup=True
        )
        self._listed_files = [
            path.replace(":///", ":/", 1) for path in text.inputFiles()
        ]
        self._saved = MaterializedTable(
            _parse_fragments(text), text_bytes=F.sum(octet_length("revision.rev_text"))
        )
        self._pieces = _with_file_position(self._saved.rows)

    def problems(self) -> DataFrame:
        """Return ``file``, ``problem`` and ``excerpt`` for each case of malformed or missing data."""
        fragment_errors = self._pieces.filter("problem IS NOT NULL").select(
            "file", "problem", "excerpt"
        )
        root_tag_checks = self._pieces.groupBy("file").agg(
            expr("count_if(opens) = 1 AND min_by(opens, place) AS starts_well"),
            expr("count_if(closes) = 1 AND max_by(closes, place) AS ends_well"),
        )
        error_expr = """
            CASE WHEN starts_well IS NULL THEN 'the file is empty'
                 WHEN NOT starts_well THEN 'the file is not a single dump'
                 WHEN NOT ends_well THEN 'the file is cut off' END AS problem
        """
        file_paths = explode(split(lit("\n".join(self._listed_files) or None), "\n"))
        input_files = self._pieces.sparkSession.range(1, numPartitions=1).select(
            file_paths.alias("file")
        )
        file_checks = input_files.join(root_tag_checks, "file", "left").selectExpr(
            "file", error_expr, "NULL"
        )
        return fragment_errors.union(file_checks.filter("problem IS NOT NULL"))

    def revisions(self) -> DataFrame:
        """Return deduplicated revisions, keeping those that are adjacent in the dump together.

        Successive revisions of a page have nearly identical text, so they compress far better when
        colocated than when sorted by id, both in the shuffle and in a table.

        The columns are ``rev_id``, ``page_id``, ``page_namespace``, ``page_title``,
        ``rev_parent_id``, ``rev_timestamp``, ``user_name`` and ``rev_text``. If a revision appears
        in several files, the copy from the file whose name sorts last is kept.
        """
        duplicates = materialize(
            self._pieces.filter("rev_id IS NOT NULL")
            .groupBy(col("rev_id").alias("repeated_id"))
            .agg(
                expr("count(*) AS copies"),
                expr("max_by(serial, (file, place)) AS kept"),
            )
            .filter("copies > 1")
        )
        is_superseded = expr("rev_id = repeated_id AND serial != kept")
        return (
            self._with_stored_titles(
                self._pieces_with_pages().filter("rev_id IS NOT NULL")
            )
            .join(broadcast_if_small(duplicates), is_superseded, "left_anti")
            .select("rev_id", "page.*", "revision.*")
        )

    def discard(self) -> None:
        """Delete the parsed fragments from scratch space. Results cannot be read afterwards."""
        self._saved.discard()

    def _pieces_with_pages(self) -> DataFrame:
        """Forward-fill ``page`` within each run, falling back to the last page of an earlier run."""
        run_key = ["file", "split", "run"]
        fragments = self._pieces.withColumn("run", expr(f"place div {RUN_PIECES}"))
        last_page = expr("max_by(page, if(page IS NULL, NULL, place)) AS page")
        runs = materialize(
            fragments.groupBy(*run_key).agg(F.min("place").alias("place"), last_page)
        )
        preceding_pages = with_preceding(
            runs, ["file"], col("place"), col("page"), "earlier"
        )
        total_bytes = (
            self._saved.measures["text_bytes"] or 0
        ) + self._saved.count * FRAGMENT_BYTES
        num_partitions = max(
            fragments.sparkSession.sparkContext.defaultParallelism,
            total_bytes // TASK_BYTES + 1,
        )
        fill_window = (
            Window.partitionBy(*run_key)
            .orderBy("place")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            fragments.repartition(num_partitions, *run_key)
            .withColumn("page", last("page", ignorenulls=True).over(fill_window))
            .join(preceding_pages.select(*run_key, "earlier"), run_key, "left")
            .withColumn("page", coalesce("page", "earlier"))
        )

    def _with_stored_titles(self, fragments: DataFrame) -> DataFrame:
        """Strip each title's namespace prefix, using the file's declared prefix or else the default."""
        declared_prefixes = (
            self._pieces.select("file", inline("namespaces"))
            .groupBy(col("file").alias("declared_in"), "_key")
            .agg(expr("coalesce(max(nullif(_VALUE, '')) || ':', '') AS declared"))
        )
        prefix = coalesce("declared", qualified_title("page.ns", lit("")), lit(""))
        title = col("page.title")
        stripped_title = when(
            title.startswith(prefix), substr(title, length(prefix) + 1)
        )
        page = struct(
            col("page.id").alias("page_id"),
            col("page.ns").alias("page_namespace"),
            to_stored_title(stripped_title.otherwise(title)).alias("page_title"),
        )
        join_condition = expr("file = declared_in AND page.ns = _key")
        return fragments.join(
            broadcast(declared_prefixes), join_condition, "left"
        ).withColumn("page", page)


def _parse_fragments(text: DataFrame) -> DataFrame:
    """Parse each fragment into its source location, the ``page`` it opens and its ``revision``."""
    # "<" is always escaped in text content, so substring matching finds only real tags.
    fragments = text.select(
        "value",
        regexp_replace("_metadata.file_path", r"^(\w+):///", "$1:/").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        col("value").contains(f"<{ROOT}").alias("opens"),
        col("value").contains(f"</{ROOT}>").alias("closes"),
    )
    wrapped_xml = concat(
        expr(f"if(opens, '', '<{ROOT}><page>')"),
        col("value"),
        expr(f"if(closes, '', '</revision></page></{ROOT}>')"),
    )
    parsed_df = with_column_computed_once(
        fragments, "xml", from_xml(wrapped_xml, DUMP_SCHEMA, _PARSER_OPTIONS)
    )
    extracted_df = parsed_df.withColumns(
        {
            "opened": expr("filter(xml.page, (page, number) -> opens OR number > 0)"),
            "found": expr("flatten(array_compact(xml.page.revision))"),
        }
    ).withColumn("problem", _parse_error_reason())
    page = expr("try_element_at(opened, -1)")
    revision = expr("try_element_at(found, 1)")
    is_deleted = col("value").rlike(r"<text(?:\s[^<>]*)?\sdeleted\s*=")
    return extracted_df.select(
        *fragments.columns[1:],
        "problem",
        expr(
            f"nvl2(problem, left(make_valid_utf8(value), {EXCERPT_LENGTH}), NULL) AS excerpt"
        ),
        col("xml.siteinfo.namespaces.namespace").alias("namespaces"),
        page.dropFields("revision").alias("page"),
        revision.id.alias("rev_id"),
        struct(
            revision.parentid.alias("rev_parent_id"),
            revision.timestamp.alias("rev_timestamp"),
            coalesce(revision.contributor.username, revision.contributor.ip).alias(
                "user_name"
            ),
            when(~is_deleted, revision.text).alias("rev_text"),
        ).alias("revision"),
    )


def _parse_error_reason() -> Column:
    return expr(rf"""
        CASE WHEN NOT is_valid_utf8(value) THEN 'invalid UTF-8'
             WHEN xml._corrupt_record IS NOT NULL THEN 'malformed XML, or a value of the wrong type'
             WHEN closes AND value RLIKE r'</{ROOT}>\s*+\S' THEN 'content after the end of the dump'
             WHEN exists(opened, page -> page.id IS NULL OR page.ns IS NULL OR page.title IS NULL)
                 THEN 'a page without id, namespace or title'
             WHEN coalesce(array_size(found), 0) != if(closes, 0, 1)
                  OR exists(found, revision -> revision.id IS NULL OR revision.timestamp IS NULL)
                 THEN 'a revision without id or timestamp' END
    """)


def _with_file_position(fragments: DataFrame) -> DataFrame:
    """Add ``place``, each fragment's index in its file. The window has only one row per file split."""
    split_aggs = count("*").alias("size"), F.min("serial").alias("low")
    split_stats = fragments.groupBy("file", "split").agg(*split_aggs)
    running_count = F.sum("size").over(Window.partitionBy("file").orderBy("split"))
    offsets = split_stats.select(
        "file", "split", (running_count - expr("size + low")).alias("shift")
    )
    joined_df = fragments.join(
        broadcast_if_small(materialize(offsets)), ["file", "split"]
    )
    return joined_df.withColumn("place", expr("serial + shift")).drop("shift")
