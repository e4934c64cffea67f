import math
import random
import re
import unicodedata
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, current_timestamp, expr, lit, struct

from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_sentence,
    words,
)
from wikiops.llm.jobs import repeated_lines
from wikiops.llm.line_dedup import deduplicate_units

PUNCTUATED_WORD_PATTERN = re.compile(
    r"""(?<!\S)["'«‘“„¿¡]*+(\S*[^\s"'»’”.,;:!?。、])\S*"""
)


def normalize(unit: bytes) -> bytes:
    casefolded = unicodedata.normalize("NFKC", unit.decode()).casefold()
    return b" ".join(PUNCTUATED_WORD_PATTERN.sub(r"\1", casefolded).encode().split())


def find_repeated_windows(texts: dict, word_count: int, size: float):
    """Yield (doc_id, start, end) for each previously seen window of `word_count` words or `size` bytes."""
    seen = set()
    for doc_id in sorted(texts):
        text = texts[doc_id].encode()
        matches = [match for match in re.finditer(rb"\S+", text) if normalize(match[0])]
        tokens = [normalize(match[0]) + b" " for match in matches]
        offsets = [match.start() for match in matches] + [len(text)]
        for i in range(len(tokens)):
            for length, window in enumerate(accumulate(tokens[i : i + word_count]), 1):
                if length == word_count or len(window) >= size:
                    if window in seen:
                        yield doc_id, offsets[i], offsets[i + length]
                    seen.add(window)
                    if len(window) - len(tokens[i]) >= size:
                        break


def reference_removed_spans(texts: dict, min_bytes: int = 0) -> dict:
    """Compute the expected removed spans by scanning sequentially for duplicate lines, then windows."""
    masks = {doc_id: bytearray(len(text.encode())) for doc_id, text in texts.items()}
    seen = set()
    for doc_id in sorted(texts):
        units, start, is_duplicate = [], 0, False
        for unit in texts[doc_id].encode().splitlines(keepends=True):
            if normalized := normalize(unit):
                is_duplicate = normalized in seen and any(
                    map(str.isalnum, normalized.decode())
                )
                seen.add(normalized)
            units.append((is_duplicate, len(unit)))
        for is_duplicate_run, run in groupby(units, lambda unit: unit[0]):
            length = sum(size for _, size in run)
            if is_duplicate_run and length >= min_bytes:
                masks[doc_id][start : start + length] = b"x" * length
            start += length
    for doc_id, start, end in find_repeated_windows(texts, 50, 150):
        masks[doc_id][start:end] = b"x" * (end - start)
    return {
        doc_id: [run.span() for run in re.finditer(b"x+", masks[doc_id])]
        for doc_id in texts
    }


def test_fully_removes_passages_that_start_and_end_mid_sentence(spark):
    # Synthetic sources: prose, single-letter words and a repeating pattern.
    rng = random.Random(3)
    sources = [
        words(300, "source"),
        rng.choices("abcdefgh", k=300),
        ["la", "di", "da"] * 100,
    ]
    texts = [" ".join(source) + "." for source in sources]
    for i in range(60):
        offset = rng.randrange(200)
        passage = sources[i % 3][offset : offset + rng.randint(51, 70)]
        prefix = words(i % 13, f"head {i}")
        suffix = words(i % 14, f"tail {i}")
        texts.append(" ".join(prefix + passage + suffix) + ".")
    spans = collect_by_id(
        deduplicate_units(create_documents_df(spark, texts)), "removed_spans"
    )

    duplicates = list(find_repeated_windows(dict(enumerate(texts)), 51, math.inf))
    assert {doc_id for doc_id, _, _ in duplicates} >= set(range(3, 63))
    for doc_id, start, end in duplicates:
        assert any(span.start <= start and end <= span.end for span in spans[doc_id])
    assert spans == reference_removed_spans(dict(enumerate(texts)))


def test_best_ranked_document_keeps_passage_regardless_of_formatting(spark):
    passage = words(51, "spelled")
    reformatted = ",\N{NO-BREAK SPACE}".join(passage).upper()
    texts = [f"one {reformatted} two", f"three {'” “'.join(passage)} four"]
    result = deduplicate_units(create_documents_df(spark, texts), rank=-col("doc_id"))
    assert collect_by_id(result, "clean_text") == {0: "one two", 1: texts[1]}


def test_removes_mid_line_passage_unless_passage_dedup_is_disabled(spark):
    passage = generate_sentence(60, "passage")
    docs = create_documents_df(
        spark, [f"It began so {passage} And went on.", f"I quote {passage} The end."]
    )
    assert collect_by_id(deduplicate_units(docs), "clean_text")[1] == "I quote The end."
    assert collect_by_id(
        deduplicate_units(docs, passage_bytes=None), "removed_spans"
    ) == {0: [], 1: []}


def test_job_matches_sequential_reference_on_sample(spark, sample, sample_texts):
    expected = reference_removed_spans(sample_texts)
    assert collect_by_id(repeated_lines(spark, sample), "removed_spans") == expected


def test_job_removes_isolated_short_duplicate_line(spark, tmp_path):
    texts = [
        "One.\nAll rights reserved.",
        "Two.\nAll rights reserved.",
        "Three.\nOne.\nFour.",
    ]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spans = collect_by_id(repeated_lines(spark, tmp_path), "removed_spans")
    assert spans == {0: [], 1: [(5, 25)], 2: [(7, 12)]}


def test_offsets_refer_to_bytes_before_normalization(spark):
    texts = ["The ﬁrst café.\nown", "né\nTHE  FIRST, CAFÉ\r\n\nlast", "twice\ntwice"]
    result = deduplicate_units(create_documents_df(spark, texts))
    assert collect_by_id(result, "removed_spans", "clean_text") == {
        0: ([], texts[0]),
        1: ([(4, 24)], "né\nlast"),
        2: ([(6, 11)], "twice\n"),
    }


def test_min_bytes_removes_short_lines_only_within_longer_duplicate_runs(spark):
    line = generate_sentence(20, 1)
    texts = [f"Yes.\n{line}", "One.\nYes.\nTwo.", f"Three.\nYes.\n{line}\nFour."]
    cleaned = collect_by_id(
        deduplicate_units(create_documents_df(spark, texts), min_bytes=50), "clean_text"
    )
    assert cleaned == {0: texts[0], 1: texts[1], 2: "Three.\nFour."}


def test_best_ranked_document_keeps_duplicate_paragraph(spark):
    texts = ["a b\nc\n\nfirst", "second\n \na\nb c", "a b c\n\nthird"]
    rank = expr("CASE doc_id WHEN 1 THEN 5 WHEN 2 THEN 5 END")
    result = deduplicate_units(create_documents_df(spark, texts), "paragraph", rank)
    assert collect_by_id(result, "clean_text") == {0: "first", 1: texts[1], 2: "third"}


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    line = generate_sentence(20, 1)
    result = deduplicate_units(
        create_documents_df(spark, [(None, line), (7, line), (7, line)])
    )
    rows = result.orderBy("doc_id").select("doc_id", "clean_text").collect()
    assert rows == [(None, ""), (7, line), (7, line)]


def test_symbols_and_intra_word_punctuation_keep_lines_distinct(spark):
    first = "Price: 150\nC#\nif (a > b) return 1;\nx = a - b\n5\nsame\n}"
    second = "Price: 1.50\nC++\nif (a < b) return -1;\nx = a b\n.5\nsame\n}"
    cleaned = collect_by_id(
        deduplicate_units(create_documents_df(spark, [first, second])), "clean_text"
    )
    assert cleaned == {0: first, 1: second.replace("same\n", "")}


def test_corpus_is_split_and_hashed_once(spark, saved_tables):
    deduplicate_units(create_documents_df(spark, [generate_sentence(60, 1)] * 2))
    plans = (
        df._jdf.queryExecution().optimizedPlan().toString() for df, _ in saved_tables
    )
    first_plan, second_plan = (plan for plan in plans if "ArrowEvalPython" in plan)
    assert "stretches" not in first_plan and "stretches" in second_plan


@pytest.mark.parametrize("batch_rows", [1, 7])
def test_result_is_independent_of_arrow_batch_size(spark, settings, batch_rows):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    source = words(120, "shared")
    texts = [
        f"{generate_sentence(9, n % 5)}\n{' '.join(source[3 * n : 3 * n + 55])}\nEnd."
        for n in range(20)
    ]
    spans = collect_by_id(
        deduplicate_units(create_documents_df(spark, texts)), "removed_spans"
    )
    assert spans == reference_removed_spans(dict(enumerate(texts)))


def test_duplicate_rows_use_their_best_rank(spark):
    text = "\n".join(generate_sentence(8, seed) for seed in range(60))
    rows = [(1, text, "a"), (2, text, "b"), (1, text, "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, crawl string")
    result = deduplicate_units(docs, rank=struct("crawl", current_timestamp()))
    assert dict(result.select("crawl", "clean_text").collect()) == {
        "a": text,
        "b": "",
        "c": text,
    }


def test_hot_line_leaves_one_unresolved_occurrence_per_range_partition(
    spark, settings, saved_tables
):
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.execution.arrow.maxBytesPerBatch": "500",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    # Document 5 appears twice, once with the best rank and once with the worst.
    ranks = [(5, -1), (5, 1000), *((doc_id, doc_id) for doc_id in range(6, 600))]
    docs = spark.createDataFrame(ranks, "doc_id bigint, age int").withColumn(
        "text", lit("Menu")
    )

    result = deduplicate_units(docs, rank=col("age"), passage_bytes=None)

    assert [row.doc_id for row in result.filter("clean_text != ''").collect()] == [5, 5]
    [verdicts_df] = [df for df, _ in saved_tables if "verdict" in df.columns]
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert 1 < verdicts_df.filter("anchor IS NOT NULL").count() <= num_partitions
