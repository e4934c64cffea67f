"""Rank results and render them as reports, with one row per output line."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    desc,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from wikiops.functions.titles import to_display_title
from wikiops.operators.ordering import number_rows

# Wiki markup for table reports. The wiki expands the tildes when the page is saved.
SIGNATURE = "; data as of <onlyinclude>~~~~~</onlyinclude>. Updated by ~~~."
TABLE_START = '{| class="wikitable sortable" '
ROW_START = "|-"
TABLE_END = "|}"


def rank_report(counts: DataFrame, title_col: str, count_col: str) -> DataFrame:
    """Return (``pos``, `title_col`, `count_col`) ranked by descending count, with display titles.

    Ties are broken by the stored title, which sorts differently from the display title.
    """
    ranked = number_rows(
        counts.select(title_col, count_col), [desc(count_col), title_col]
    )
    return ranked.withColumn(title_col, to_display_title(title_col))


def render_table_report(
    ranked: DataFrame, intro: str, headers: Sequence[str], link_prefix: str = ""
) -> DataFrame:
    """Render the result of `rank_report` as a sortable wiki table under `intro`.

    Returns (``line_no``, ``line``). An empty report keeps its header and footer.
    """
    _, title_col, count_col = ranked.columns
    header_lines = [intro + SIGNATURE, "", TABLE_START, "! " + " !! ".join(headers)]
    link = concat(lit(f"[[{link_prefix}"), title_col, lit("]]"))
    cells = concat_ws(" ", lit("|"), link, lit("||"), count_col)
    row_end = col("pos") * 2 + len(header_lines)
    body = ranked.select(_explode_lines((row_end - 1, ROW_START), (row_end, cells)))
    last_row = ranked.agg(count("*").alias("pos"))
    header_footer = last_row.select(
        _explode_lines(*enumerate(header_lines, start=1), (row_end + 1, TABLE_END))
    )
    return body.union(header_footer)


def _explode_lines(*numbered_lines: tuple[Column | int, Column | str]) -> Column:
    """Return a generator expression that emits one (``line_no``, ``line``) row per pair."""
    structs = [
        struct(lit(line_no).cast("long").alias("line_no"), lit(text).alias("line"))
        for line_no, text in numbered_lines
    ]
    return inline(array(*structs))


def json_entries(
    df: DataFrame, fields: Mapping[str, str], order_by: Sequence[str]
) -> DataFrame:
    """Return (``pos``, ``entry``): each row serialized as compact JSON, numbered by `order_by`.

    `fields` maps JSON keys to source column names.
    """
    entry = to_json(struct(*(col(column).alias(key) for key, column in fields.items())))
    return number_rows(df.select(*order_by, entry.alias("entry")), order_by).select(
        "pos", "entry"
    )


def render_json_report(entries: DataFrame) -> DataFrame:
    """Render the result of `json_entries` as lines that form a JSON array when joined by commas."""
    total = entries.agg(count("*").alias("entries"))
    prefix = when(col("pos") == 1, "[").otherwise("")
    suffix = when(col("pos") == total.scalar(), "]").otherwise("")
    lines = entries.select(
        _explode_lines((col("pos"), concat(prefix, "entry", suffix)))
    )
    return lines.union(total.filter("entries = 0").select(_explode_lines((1, "[]"))))
