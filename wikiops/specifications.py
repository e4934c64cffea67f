"""Reference DuckDB queries that specify each job's expected output.

A ``.sql`` file next to a job's code implements the same logic as simply as possible, ignoring
scalability. The tests compare each job's output against it. A query can reference the wiki tables
by name, as well as other queries declared as dependencies in a ``-- uses: first, second`` line.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_specification_names() -> set[str]:
    """Return the names of all SQL specifications."""
    return set(_find_sql_files())


def _load_with_dependencies(name: str) -> dict[str, str]:
    statement = _find_sql_files()[name].read_text(encoding="utf-8")
    statements = {}
    for dependencies in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
        for dependency in dependencies.split(", "):
            statements |= _load_with_dependencies(dependency)
    return statements | {name: statement}


def build_specification_query(name: str) -> str:
    """Build specification `name` as one query over the wiki tables, with dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"
