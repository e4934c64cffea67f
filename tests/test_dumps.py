"""Reading XML history dumps. All of them are made up, and some are deliberately corrupt."""

import bz2
import gzip
import random
from functools import partial
from xml.sax.saxutils import escape

import pytest

from tests.results import rows, read_output, values
from tests.wiki_builder import at
from wikiops.operators import tuning
from wikiops.operators.ordering import with_preceding
from wikiops.plans.snapshots.dumps import (
    DUMPED_REVISIONS,
    MalformedDumpError,
    import_history_dump,
)
from wikiops.sources import dump as reader

TEXTS = [
    "",
    " ",
    "\n",
    " a\r\n\tb ",
    "&amp; <b> ]]>",
    "</revision><page>",
    "\U0001d11e\x85",
    None,
]


def revision(
    rev_id, text="words", editor="<contributor><username>Ada</username></contributor>"
):
    text_xml = '<text bytes="3" deleted="deleted"/>'
    if text is not None:
        text_xml = (
            f'<text xml:space="preserve">{escape(text, {chr(13): "&#13;"})}</text>'
        )
    timestamp_xml = "<timestamp>2024-01-15T00:00:00Z</timestamp>"
    return f"\n  <revision>\n<id>{rev_id}</id>{timestamp_xml}{editor}<minor/>{text_xml}<sha1/></revision>"


def page(page_id, *revisions, title="Oak", namespace=0):
    header = f"<title>{escape(title)}</title><ns>{namespace}</ns><id>{page_id}</id>"
    return f"\n<page>{header}<redirect title='Tree'/>{''.join(revisions)}\n</page>"


def build_xml_dump(*elements):
    root = '<mediawiki xmlns="urn:example:export" xml:lang="en">'
    return f'<?xml version="1.0"?>\n{root}{"".join(elements)}\n</mediawiki>\n'.encode()


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "the dump").mkdir()
    return tmp_path / "the dump"


def test_revisions_map_to_correct_page_across_file_splits(
    spark, settings, folder, monkeypatch
):
    rng = random.Random(1)
    ids = iter(range(10_000))
    expected = []
    for filename, compress in (
        ("a.xml", bytes),
        ("b.xml.bz2", bz2.compress),
        ("c.xml.gz", gzip.compress),
    ):
        pages = []
        for revision_count in (0, 1, 300, 0, 0, 2, 40, 0):
            page_id = next(ids)
            history = [(next(ids), rng.choice(TEXTS)) for _ in range(revision_count)]
            pages.append(page(page_id, *(revision(*version) for version in history)))
            expected += [(rev_id, page_id, text) for rev_id, text in history]
        (folder / filename).write_bytes(compress(build_xml_dump(*pages)))
    (folder / "no pages.xml").write_bytes(build_xml_dump())
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2999",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    monkeypatch.setattr(
        reader, "with_preceding", partial(with_preceding, block_rows=25)
    )

    imported_df = import_history_dump(spark, dump=folder)

    assert rows(imported_df, "rev_id", "page_id", "rev_text") == expected


def test_strips_declared_or_default_namespace_prefix_and_extracts_editors(
    spark, folder
):
    namespaces_xml = '<namespace key="0" case="first-letter"/><namespace key="4">Our wiki</namespace>'
    ip_editor = "<contributor><ip>::1</ip></contributor>"
    hidden_editor = '<contributor deleted="deleted"/>'
    content = build_xml_dump(
        f"<siteinfo><sitename>Ours</sitename><namespaces>{namespaces_xml}</namespaces></siteinfo>",
        page(1, revision(1), title="Talk:A b"),
        page(2, revision(2, editor=ip_editor), title="Talk:A b", namespace=1),
        page(3, revision(3, editor=hidden_editor), title="Our wiki:C", namespace=4),
        page(
            4,
            revision(4, editor="<parentid>3</parentid>"),
            title="Other:D & E",
            namespace=99,
        ),
    )
    (folder / "a.xml").write_bytes(b"\xef\xbb\xbf" + content)

    assert rows(import_history_dump(spark, dump=folder)) == [
        (1, 1, 0, "Talk:A_b", None, at(), "Ada", "words"),
        (2, 2, 1, "A_b", None, at(), "::1", "words"),
        (3, 3, 4, "C", None, at(), None, "words"),
        (4, 4, 99, "Other:D_&_E", 3, at(), None, "words"),
    ]


def test_revisions_are_clustered_by_page_and_compress_well(spark, folder, output):
    rng, pages, expected = random.Random(2), [], []
    for page_id in range(100):
        base_text = rng.randbytes(1000).hex()
        history = [(edit * 100 + page_id, f"{base_text} {edit}") for edit in range(25)]
        pages.append(page(page_id, *(revision(*version) for version in history)))
        expected += [(rev_id, page_id, text) for rev_id, text in history]
    (folder / "a.xml").write_bytes(build_xml_dump(*pages))

    imported_df = import_history_dump(spark, output, dump=folder)

    assert rows(imported_df, "rev_id", "page_id", "rev_text") == sorted(expected)
    bytes_written = sum(
        file.stat().st_size for file in (output / DUMPED_REVISIONS).rglob("*.parquet")
    )
    assert bytes_written < sum(len(text) for *_, text in expected) / 4


def test_deduplication_keeps_last_copy_when_duplicates_exceed_broadcast_limit(
    spark, settings, folder, monkeypatch
):
    older, newer = (
        [revision(rev_id, text) for rev_id in range(20)] for text in ("old", "new")
    )
    (folder / "1.xml").write_bytes(build_xml_dump(page(1, *older)))
    (folder / "2.xml").write_bytes(
        build_xml_dump(page(2, *older[5:]), page(3), page(4, *newer[10:]))
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tuning, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(reader, "RUN_PIECES", 4)

    assert rows(
        import_history_dump(spark, dump=folder), "rev_id", "page_id", "rev_text"
    ) == [
        *((rev_id, 1, "old") for rev_id in range(5)),
        *((rev_id, 2, "old") for rev_id in range(5, 10)),
        *((rev_id, 4, "new") for rev_id in range(10, 20)),
    ]


def test_reports_all_malformed_files_and_preserves_existing_table(
    spark, folder, output
):
    valid_dump = build_xml_dump(page(1, revision(1), revision(2)), page(2, revision(3)))
    (folder / "sound").write_bytes(valid_dump)
    import_history_dump(spark, output, dump=folder)
    malformed_dumps = {
        "bare ampersand": valid_dump.replace(b"words", b"a & b", 1),
        "cut after a revision": valid_dump[: valid_dump.index(b"</revision>") + 11],
        "cut inside a text": valid_dump[: valid_dump.index(b"words")],
        "empty": b"",
        "headless": valid_dump[valid_dump.index(b"</revision>") + 11 :],
        "not UTF-8": valid_dump.replace(b"words", b"\xff", 1),
        "not XML": b"id,text\n1,words\n",
        "page not closed": valid_dump.replace(b"</page>", b"", 1),
        "page without id": valid_dump.replace(b"<id>2</id><redirect", b"<redirect"),
        "revision not closed": valid_dump.replace(b"</revision>", b"", 1),
        "revision outside a page": build_xml_dump(revision(1)),
        "revision without id": valid_dump.replace(b"<id>3</id>", b""),
        "trailing page": valid_dump + b"<page/>",
        "two dumps": valid_dump + valid_dump,
        "wrong time": valid_dump.replace(b"2024-01-15T", b"yesterday ", 1),
    }
    for filename, content in malformed_dumps.items():
        (folder / filename).write_bytes(content)

    with pytest.raises(MalformedDumpError, match="ampersand: malformed XML"):
        import_history_dump(spark, output, dump=folder)

    reported_files = values(read_output(spark, output, "dump_problems"), "file")
    assert {
        file.rpartition("/")[2].replace("%20", " ") for file in reported_files
    } == set(malformed_dumps)
    assert read_output(spark, output, DUMPED_REVISIONS).count() == 3
