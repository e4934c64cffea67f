"""Test every operator and stage with edge-case rows, column name collisions and empty input."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, length, lit, octet_length

from corpus_pipeline import STAGES
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_sentence
from wikiops.llm.alignment import TokenAligner
from wikiops.llm.bpe import BytePairTokenizer
from wikiops.llm.decontamination import flag_contaminated
from wikiops.llm.line_dedup import deduplicate_units
from wikiops.llm.near_duplicates import similarity_classes
from wikiops.llm.quality_ranker import score_quality
from wikiops.llm.quality_rules import judge_quality
from wikiops.llm.sharding import assign_shards
from wikiops.llm.suffix_dedup import find_repeats
from wikiops.llm.token_counts import count_tokens
from wikiops.llm.toxicity import fit_toxicity, score_toxicity
from wikiops.llm.url_filter import filter_urls, fit_url_model, label_by_host_words
from wikiops.session import map_concurrently

INTERNAL_COLUMNS = """
    doc digest node bucket count start end hash rank row weight suffix page windows
""".split()
RESULT_COLUMNS = """
    kept n_links token_ids n_tokens removed_spans contaminated shard verdict groups hits
""".split()
EXTRA_COLUMNS = [*INTERNAL_COLUMNS, *RESULT_COLUMNS, "odd.name"]


def filter_texts_as_urls(docs):
    pages = docs.withColumn("url", col("text"))
    return filter_urls(
        pages, {"com/": "block"}, fit_url_model(label_by_host_words(pages))
    )


# Expected output of each operator for null or empty text.
EXPECTED_FOR_MISSING_TEXT = {
    "judge_quality": {
        "n_words": 0,
        "base_failed": True,
        "kept": False,
        "clean_text": "",
    },
    "similarity_classes": {"n_links": 0},
    "encode": {"token_ids": [], "token_offsets": []},
    "flag_contaminated": {"contaminated": False, "item_id": None, "matched_tokens": 0},
    "filter_urls": {"host": "", "path": "", "rule": None, "verdict": "allow"},
    "assign_shards": {},
    "count_tokens": {"n_bytes": 0, "n_tokens": 0},
    "find_repeats": {"removed_spans": [], "kept_bytes": b""},
    "score_quality": {"strength": 0.0},
    "deduplicate_units": {"removed_spans": [], "clean_text": ""},
    "align": {"groups": []},
    "score_toxicity": {"hits": []},
}

# IDs of the edge-case rows that each stage should retain.
EXPECTED_RETAINED_IDS = {
    "quality_rules": [5, 5, 6, 6, None, -7],
    "near_duplicates": [1, 2, 3, 4, 5, 6, 6, None, None, -7, 8, 9],
    "suffix_array_dedup": [1, 2, 3, 4, 6, 6, None, None, -7],
    "decontamination": [1, 2, 3, 4, 5, 5, None, None, -7, 8, 9],
    "byte_pair_encoding": [doc_id for doc_id, _ in edge_case_rows()],
}


@pytest.fixture(scope="module")
def steps(spark, tokenizers, tmp_path_factory):
    items = [(None, generate_sentence(60, "second")), (1, None), (2, ""), (2, "")]
    benchmark = create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    benchmark.write.parquet(f"{corpus_dir}/benchmark.parquet")
    create_documents_df(spark, edge_case_rows()).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    label_values = (
        "(5, 1), (5, 1), (9, 0), (4, 0), (4, 1), (8, NULL), (NULL, 1), (404, 0)"
    )
    labels = spark.sql(
        f"SELECT * FROM VALUES {label_values} AS labels(doc_id, quality)"
    )
    toxicity_labels = labels.toDF("doc_id", "toxic")
    tokenizer_paths = (
        tokenizers / name for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    return {
        "judge_quality": judge_quality,
        "similarity_classes": similarity_classes,
        "encode": BytePairTokenizer(spark, tokenizers / "byte_bpe_50k.tiktoken").encode,
        "flag_contaminated": lambda docs: flag_contaminated(docs, benchmark),
        "filter_urls": filter_texts_as_urls,
        "assign_shards": lambda docs: assign_shards(
            docs, octet_length("text"), ["n_chars", "lang"], col("text"), shards=2
        ),
        "count_tokens": lambda docs: count_tokens(
            docs, tokenizers / "byte_bpe_50k.json"
        ),
        "find_repeats": find_repeats,
        "score_quality": lambda docs: score_quality(docs, labels),
        "deduplicate_units": deduplicate_units,
        "align": TokenAligner(spark, *tokenizer_paths).align,
        "score_toxicity": lambda docs: score_toxicity(
            docs, fit_toxicity(docs, toxicity_labels)
        ),
    } | {
        name: lambda docs, stage=stage: stage(spark, docs, corpus_dir)
        for name, stage in STAGES
    }


def run_steps(spark, steps, rows):
    extra_columns = {name: lit("mine") for name in EXTRA_COLUMNS}
    metadata = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("bigint"),
    }
    docs = create_documents_df(spark, rows).withColumns(metadata | extra_columns)
    return dict(
        zip(
            steps,
            map_concurrently(spark, lambda step: step(docs).toArrow(), steps.values()),
        )
    )


@pytest.fixture(scope="module")
def on_odd_rows(spark, steps):
    return run_steps(spark, steps, edge_case_rows())


@pytest.fixture(scope="module")
def on_no_rows(spark, steps):
    return run_steps(spark, steps, [])


@pytest.mark.parametrize("name", EXPECTED_FOR_MISSING_TEXT)
def test_operator_returns_one_row_per_edge_case_row(on_odd_rows, name):
    rows = on_odd_rows[name].to_pylist()
    assert Counter(row["doc_id"] for row in rows) == Counter(
        doc_id for doc_id, _ in edge_case_rows()
    )
    for row in rows:
        if row["doc_id"] in (1, 2):
            assert {
                column: row[column] for column in EXPECTED_FOR_MISSING_TEXT[name]
            } == EXPECTED_FOR_MISSING_TEXT[name]


@pytest.mark.parametrize(
    "name", [name for name in EXPECTED_FOR_MISSING_TEXT if name != "score_quality"]
)
def test_operator_overwrites_result_columns_and_preserves_others(on_odd_rows, name):
    result = on_odd_rows[name]
    assert len(set(result.column_names)) == result.num_columns
    overwritten = {
        column for column in EXTRA_COLUMNS if result[column].to_pylist()[0] != "mine"
    }
    assert len(overwritten) == 1 and overwritten < set(RESULT_COLUMNS)
    assert Counter(result["text"].to_pylist()) == Counter(
        text for _, text in edge_case_rows()
    )


@pytest.mark.parametrize("name", ["score_quality", STAGES[-1][0]])
def test_step_with_fixed_output_schema_ignores_colliding_columns(on_odd_rows, name):
    result = on_odd_rows[name]
    assert result.num_columns == 4 and "mine" not in result.to_pylist()[0].values()


@pytest.mark.parametrize("name", EXPECTED_RETAINED_IDS)
def test_stage_retains_expected_edge_case_rows(on_odd_rows, name):
    result = on_odd_rows[name]
    assert Counter(result["doc_id"].to_pylist()) == Counter(EXPECTED_RETAINED_IDS[name])
    if name != STAGES[-1][0]:
        assert result.column_names == [
            "doc_id",
            "text",
            "lang",
            "n_chars",
            *EXTRA_COLUMNS,
        ]
        assert all(
            set(result[column].to_pylist()) == {"mine"} for column in EXTRA_COLUMNS
        )


@pytest.mark.parametrize("name", [*EXPECTED_FOR_MISSING_TEXT, *EXPECTED_RETAINED_IDS])
def test_empty_input_returns_empty_result_with_same_columns(
    on_no_rows, on_odd_rows, name
):
    assert on_no_rows[name].num_rows == 0
    assert on_no_rows[name].column_names == on_odd_rows[name].column_names
