"""Incrementally updated tables of pages and their current text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wikiops.operators.texts import with_text
from wikiops.scratch import MaterializedTable
from wikiops.sinks.tables import REMOVED, KeyedTable


def refresh_texts(
    table: KeyedTable, pages: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Sync `table` with `pages`, adding the ``page_text`` of each ``page_latest``, and return its rows.

    The first call performs a full load. Later calls compare the non-text columns, and read and write
    text only for changed rows. This also catches up on any refresh missed by an interrupted run.
    """
    if not table.exists():
        table.replace(with_text(pages.withColumn(REMOVED, lit(False)), revisions))
        return table.read()
    stored_pages = table.read().select(pages.columns)
    changed_pages = pages.subtract(stored_pages).withColumn(REMOVED, lit(False))
    tombstones = stored_pages.join(pages, table.key, "left_anti").select(
        *table.key, lit(True).alias(REMOVED)
    )
    changes = MaterializedTable(
        changed_pages.unionByName(tombstones, allowMissingColumns=True)
    )
    if changes.count:
        table.upsert(with_text(changes.rows, revisions))
    return table.read()
