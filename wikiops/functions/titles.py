"""Page title helpers. Stored titles have no namespace prefix and use underscores for spaces."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    collate,
    concat,
    create_map,
    lit,
    overlay,
    regexp_replace,
    replace,
    substring,
    try_element_at,
    upper,
)

from wikiops.conventions import NAMESPACE_PREFIXES
from wikiops.functions.expressions import ColumnOrName


def to_display_title(stored_title: ColumnOrName) -> Column:
    """Convert a stored title to display form by replacing underscores with spaces."""
    return replace(stored_title, lit("_"), lit(" "))


def to_stored_title(display_title: ColumnOrName) -> Column:
    """Convert a display title to stored form by replacing spaces with underscores."""
    return replace(display_title, lit(" "), lit("_"))


def qualified_title(namespace: ColumnOrName, title: ColumnOrName) -> Column:
    """Prepend the namespace prefix to `title`, or return null for an unknown namespace."""
    prefixes = create_map(
        *(lit(item) for pair in NAMESPACE_PREFIXES.items() for item in pair)
    )
    return concat(try_element_at(prefixes, namespace), title)


def fold_title(title: ColumnOrName) -> Column:
    """Apply a case- and accent-insensitive collation to `title` for comparison and grouping.

    Spaces and punctuation remain significant, but curly and straight apostrophes compare equal.
    """
    return collate(title, "UNICODE_CI_AI")


def same_letters(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check whether two titles are equal, ignoring case and accents."""
    return fold_title(left) == fold_title(right)


def is_page_or_subpage(title: Column, root: str) -> Column:
    """Check whether a stored title is `root` or one of its subpages."""
    return (title == root) | title.startswith(f"{root}/")


def linked_title(name: Column) -> Column:
    """Normalize the spacing and initial capital of a link or template name to a stored title."""
    title = btrim(regexp_replace(name, r"[\s_]++", "_"), lit("_"))
    return overlay(title, upper(substring(title, 1, 1)), 1, 1)
