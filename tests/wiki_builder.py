"""Helpers for building small test wikis row by row. All test names and texts are synthetic."""

from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wikiops.conventions import MAIN, PROJECT, TEMPLATE, TRUSTED_LIST_PAGE, USER
from wikiops.sources.schemas import SCHEMAS

SNAPSHOT_TIME = datetime(2024, 1, 15, tzinfo=UTC)
OLD_TIMESTAMP = datetime(2023, 1, 1, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return the snapshot timestamp plus `offset`."""
    return SNAPSHOT_TIME + timedelta(**offset)


def name_list(*names: str) -> str:
    lines = ["* {{user2|" + name + "}}" for name in names]
    return "\n".join(
        ["<!-- autopatrol list start -->", *lines, "<!-- autopatrol list end -->"]
    )


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(SCHEMAS[name])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


class WikiBuilder:
    """Collect rows for all tables. IDs are unique across tables to expose incorrect join keys."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.tables = {name: [] for name in SCHEMAS}
        self.latest = {}
        self._names = {}
        self._targets = {}
        self._ids = count(2**32)

    def new_id(self) -> int:
        return next(self._ids)

    def add(self, table: str, *row) -> None:
        self.tables[table].append(row)

    def write(self, *table_names: str) -> Path:
        for name in table_names or self.tables:
            write_table(self.folder / f"{name}.parquet", name, self.tables[name])
        return self.folder

    def revision(self, page, text, time=OLD_TIMESTAMP, actor=None, parent=None) -> int:
        rev_id = self.new_id()
        self.add("revision", rev_id, page, parent, actor, time, text)
        return rev_id

    def page(
        self, title, text="", namespace=MAIN, redirect=0, categories=(), **revision
    ) -> int:
        page_id = self.new_id()
        self.latest[page_id] = self.revision(page_id, text, **revision)
        self._names[page_id] = (namespace, title)
        self.add("wiki_page", page_id, namespace, title, redirect, self.latest[page_id])
        for category in categories:
            self.categorize(page_id, category)
        return page_id

    def categorize(self, page, category, kind="page", time=OLD_TIMESTAMP) -> None:
        self.add("categorylinks", page, category, kind, time)

    def link(self, source, *targets) -> None:
        for target in targets:
            if target not in self._targets:
                self._targets[target] = self.new_id()
                self.add("linktarget", self._targets[target], *self._names[target])
            self.add("pagelinks", source, self._names[source][0], self._targets[target])

    def use_template(self, page, title) -> None:
        self.add("templatelinks", page, self._names[page][0], TEMPLATE, title)

    def editor(self, name, groups=(), global_groups=()) -> tuple[int, int]:
        """Add a registered editor and return their actor ID and user ID."""
        actor_id, user_id = self.new_id(), self.new_id()
        self.add("actor", actor_id, user_id, name)
        self.add("globaluser", self.new_id(), name, list(global_groups))
        for group in groups:
            self.add("user_groups", user_id, group)
        return actor_id, user_id

    def triage(
        self, page, status=0, reviewer=None, snippet=None, flagged=0, time=OLD_TIMESTAMP
    ) -> None:
        tags = [{"tag_id": 7, "tag_value": "12"}, {"tag_id": 9, "tag_value": snippet}]
        self.add("pagetriage_page", page, status, reviewer, time, None, flagged, tags)

    def redirect(self, title, target, actor, **triage_kwargs) -> int:
        page = self.page(title, f"#REDIRECT [[{target}]]", redirect=1, actor=actor)
        self.triage(page, snippet=f"REDIRECT {target}", **triage_kwargs)
        return page

    def trust(self, *names, **revision) -> int:
        return self.page(TRUSTED_LIST_PAGE, name_list(*names), PROJECT, **revision)

    def subscribe(self, user, schedule) -> int:
        """Subscribe `user` to reminders and return the ID of their schedule page."""
        self.use_template(self.page(user, namespace=USER), "PleaseRemindMe")
        return self.page(f"{user}/RemindMe.json", schedule, USER)

    def poll(
        self, page, stable_rev_id, pending_rev_id, size=0, time=SNAPSHOT_TIME
    ) -> None:
        self.add("pending_changes", page, stable_rev_id, pending_rev_id, size, time)

    def event(
        self,
        page,
        text=None,
        time=SNAPSHOT_TIME,
        kind="edit",
        parent=None,
        user=None,
        snippet=None,
    ) -> int | None:
        """Add a change feed event and return its revision ID, or None if it creates no revision."""
        rev_id = self.new_id() if kind in ("new", "edit") else None
        event_fields = (self.new_id(), time, kind, page, *self._names[page])
        self.add("recentchanges", *event_fields, rev_id, parent, user, snippet, text)
        return rev_id
