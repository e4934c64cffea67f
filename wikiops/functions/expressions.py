"""Helpers for building column expressions and regex patterns."""

import re
from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, sha2, transform, unhex, when

ColumnOrName = Column | str
Rewrite = Callable[[Column], Column]

# Regex character class contents for markup whitespace and line terminators.
WHITE_SPACE = r"\s\p{Zs}\x{2028}\x{2029}\x{FEFF}"
LINE_ENDS = r"\n\r\x{2028}\x{2029}"


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, regardless of where or how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Return the value of the first (condition, value) pair whose condition is true, else null."""
    expr = None
    for condition, value in cases:
        expr = when(condition, value) if expr is None else expr.when(condition, value)
    return lit(None).cast("string") if expr is None else expr


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether `text` contains any of `substrings` (case-sensitive)."""
    return reduce(
        or_, (text.contains(substring) for substring in substrings), lit(False)
    )


def text_digest(text: ColumnOrName) -> Column:
    """Return the SHA-256 digest of `text`, so comparisons only need to shuffle 32 bytes."""
    return unhex(sha2(text, 256))


def regex_alternation(literals: Iterable[str]) -> str:
    """Return a regex that matches any of `literals`, or never matches if there are none."""
    return "(?:" + ("|".join(map(re.escape, literals)) or "(?!)") + ")"


def escape_replacement(text: str) -> str:
    """Escape `text` for use as a literal replacement in ``regexp_replace``."""
    return text.replace("\\", "\\\\").replace("$", "\\$")
