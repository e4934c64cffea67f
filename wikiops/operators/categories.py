"""Category graph queries. A ``categorylinks`` row links page ``cl_from`` to category ``cl_to``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from wikiops.conventions import CATEGORY
from wikiops.functions.expressions import contains_any
from wikiops.operators.lookups import flag_listed, keep_listed
from wikiops.operators.pages import filter_pages

# Case-sensitive substrings that identify maintenance category names. Most omit the first letter
# so that they match both the capitalized and lowercase forms of a word.
MAINTENANCE_WORDS = (
    "AfC",
    "raft",
    "Pages",
    "pages",
    "edirect",
    "CS1",
    "deletion",
    "rticles",
    "emplate",
    "with",
    "tracking",
    "nfobox",
)


def exclude_substrings(
    df: DataFrame, column: str, substrings: Sequence[str] = MAINTENANCE_WORDS
) -> DataFrame:
    """Drop the rows whose `column` contains any of `substrings`."""
    return df.filter(~contains_any(col(column), substrings))


def member_ids(categorylinks: DataFrame, category: str) -> DataFrame:
    """Return the ``page_id`` of each direct member of `category`."""
    return categorylinks.filter(col("cl_to") == category).selectExpr(
        "cl_from AS page_id"
    )


def category_members(
    page: DataFrame, categorylinks: DataFrame, category: str
) -> DataFrame:
    """Keep the pages that are direct members of `category`."""
    return page.join(member_ids(categorylinks, category), "page_id", "left_semi")


def flag_members(
    pages: DataFrame, categorylinks: DataFrame, category: str, name: str
) -> DataFrame:
    """Add a boolean column `name`: whether ``page_id`` is a direct member of `category`."""
    return flag_listed(pages, "page_id", member_ids(categorylinks, category), name)


def memberships_in_namespace(
    categorylinks: DataFrame, page: DataFrame, namespace: int
) -> DataFrame:
    """Keep the memberships, of any type, whose member is a page in `namespace`."""
    members = filter_pages(page, [namespace]).selectExpr("page_id AS cl_from")
    return categorylinks.join(members, "cl_from", "left_semi")


def page_memberships(categorylinks: DataFrame) -> DataFrame:
    """Keep the memberships of ordinary pages, excluding subcategories and files."""
    return categorylinks.filter("cl_type = 'page'")


def member_titles(page: DataFrame, categorylinks: DataFrame, parent: str) -> DataFrame:
    """Return the distinct titles of the direct members of `parent` as ``cl_to``."""
    members = category_members(page, categorylinks, parent)
    return members.selectExpr("page_title AS cl_to").distinct()


def subcategory_memberships(
    categorylinks: DataFrame, page: DataFrame, parent: str
) -> DataFrame:
    """Keep the page memberships whose category matches the title of a direct member of `parent`."""
    titles = category_members(page, categorylinks, parent).select("page_title")
    return keep_listed(page_memberships(categorylinks), "cl_to", titles)


def count_members(memberships: DataFrame, name: str = "members") -> DataFrame:
    """Count memberships per category (``cl_to``)."""
    return memberships.groupBy("cl_to").agg(count("*").alias(name))


def count_by_namespace(
    categorylinks: DataFrame, page: DataFrame, **namespaces: int
) -> DataFrame:
    """Count each category's members per given namespace, using the keywords as column names."""
    members = filter_pages(page, list(namespaces.values()))
    counts = [
        count_if(col("page_namespace") == namespace).alias(name)
        for name, namespace in namespaces.items()
    ]
    return (
        categorylinks.join(members, expr("cl_from = page_id"))
        .groupBy("cl_to")
        .agg(*counts)
    )


def subcategory_links(page: DataFrame, categorylinks: DataFrame) -> DataFrame:
    """Return (``parent``, ``child``, ``child_id``) for each category-to-subcategory link."""
    return categorylinks.join(
        filter_pages(page, [CATEGORY]), expr("cl_from = page_id")
    ).selectExpr("cl_to AS parent", "page_title AS child", "page_id AS child_id")
