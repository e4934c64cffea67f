"""Page filters, title formatting and lookups by page name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from wikiops.conventions import MAIN, PROJECT
from wikiops.functions.titles import (
    to_display_title,
    is_page_or_subpage,
    qualified_title,
)

# Join key for looking up a page by name.
PAGE_NAME_KEY = ["page_namespace", "page_title"]


def filter_pages(
    page: DataFrame, namespaces: Sequence[int], redirect: bool | None = None
) -> DataFrame:
    """Filter pages by `namespaces` and, if `redirect` is given, by redirect status."""
    filtered = page.filter(col("page_namespace").isin(*namespaces))
    return (
        filtered
        if redirect is None
        else filtered.filter(f"page_is_redirect = {int(redirect)}")
    )


def articles(page: DataFrame) -> DataFrame:
    """Return the non-redirect pages in the main namespace."""
    return filter_pages(page, [MAIN], redirect=False)


def project_pages_under(page: DataFrame, root: str) -> DataFrame:
    """Return the project page `root` and its subpages."""
    return filter_pages(page, [PROJECT]).filter(
        is_page_or_subpage(col("page_title"), root)
    )


def with_titles(pages: DataFrame) -> DataFrame:
    """Add the display ``title`` and the namespace-qualified ``full_title``."""
    title = to_display_title("page_title")
    return pages.withColumns(
        {"title": title, "full_title": qualified_title("page_namespace", title)}
    )


def page_name_lookup(page: DataFrame) -> DataFrame:
    """Build a lookup table from page name to ``page_id`` and ``page_latest``.

    A snapshot taken during a page move can contain duplicate names. These are deduplicated by
    keeping the lowest id, so that joining on a name never multiplies rows.
    """
    return page.groupBy(*PAGE_NAME_KEY).agg(
        F.min("page_id").alias("page_id"),
        min_by("page_latest", "page_id").alias("page_latest"),
    )


def page_attribute(page: DataFrame, namespace: int, title: str, column: str) -> Column:
    """Return `column` of the given page as a scalar subquery, null if the page doesn't exist.

    Unlike a join condition, a predicate on the subquery is pushed down to the Parquet reader.
    """
    matched = filter_pages(page, [namespace]).filter(col("page_title") == title)
    return matched.select(min_by(column, "page_id")).scalar()
