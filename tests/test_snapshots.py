import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.results import rows, read_output
from wikiops.plans.redirects.targets import resolve_redirect_chains
from wikiops.plans.snapshots.loading import load_wiki_snapshot
from wikiops.plans.snapshots.lookups import fetch_text_by_title
from wikiops.sources.schemas import SchemaError
from wikiops.sources.snapshot import Snapshot


def test_repeated_load_quarantines_invalid_rows_without_duplicates(spark, wiki, output):
    valid_page_id = wiki.page("é" * 127 + "x")
    wiki.page("é" * 128)
    wiki.page("A b", redirect=2)
    for table in ("wiki_page", "revision"):
        wiki.tables[table] *= 2

    for _ in range(2):
        summary = rows(load_wiki_snapshot(spark, wiki.write(), output))

    expected = {
        ("wiki_page", 6, 3, 2, 1),
        ("revision", 6, 3, 0, 3),
        ("actor", 0, 0, 0, 0),
    }
    assert expected < set(summary)
    assert rows(Snapshot(spark, output, verify=True).page, "page_id") == [
        (valid_page_id,)
    ]
    assert rows(
        read_output(spark, output, "quarantine/wiki_page"), "page_title", "reason"
    ) == [
        ("A b", "illegal title; unknown redirect flag"),
        ("é" * 128, "illegal title"),
    ]


def test_schema_mismatch_is_reported_before_any_write(spark, wiki, output):
    source = wiki.write()
    pq.write_table(
        pa.table({"actor_id": ["1"], "actor_user": [2]}), source / "actor.parquet"
    )

    with pytest.raises(SchemaError) as exc_info:
        load_wiki_snapshot(spark, source, output)

    expected_errors = (
        "column actor_id is string, not bigint; column actor_name is missing"
    )
    assert str(exc_info.value) == f"Table actor: {expected_errors}"
    assert not output.exists()


def test_duplicate_page_titles_do_not_cause_join_fan_out(spark, wiki):
    first_page_id = wiki.page("Oak", "first")
    wiki.page("Oak", "second")
    redirect_id = wiki.page("Oaks", "#REDIRECT [[Oak]]", redirect=1)
    wiki.link(redirect_id, first_page_id)
    source = wiki.write()

    assert rows(fetch_text_by_title(spark, source), "page_id", "page_text") == [
        (first_page_id, "first")
    ]
    assert rows(resolve_redirect_chains(spark, source)) == [
        (redirect_id, "ok", first_page_id, 1)
    ]
