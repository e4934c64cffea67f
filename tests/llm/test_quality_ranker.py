import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_sentence,
    words,
)
from wikiops.llm.jobs import quality_scores
from wikiops.llm.quality_ranker import (
    FEATURES,
    fit_weights,
    preferences_from_labels,
    score_quality,
)


@pytest.fixture(scope="module")
def scores(spark, sample):
    return quality_scores(spark, sample)


def test_held_out_accuracy_exceeds_threshold(spark, sample, sample_texts, scores):
    labels = spark.read.parquet(f"{sample}/labels.parquet")
    held_out_df = scores.filter("held_out").join(labels, "doc_id")
    assert held_out_df.selectExpr("avg(int(predicted = quality))").first()[0] > 0.97
    assert scores.filter("score BETWEEN 0 AND 1").count() == len(sample_texts)


def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, sample, scores, tmp_path
):
    flip_labels_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels = spark.read.parquet(f"{sample}/labels.parquet").selectExpr(
        "doc_id", flip_labels_expr
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{sample}/documents.parquet").select("doc_id", "text")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_id(quality_scores(spark, tmp_path), "score") == collect_by_id(
        scores, "score"
    )


def test_fit_recovers_true_weights_from_sampled_preferences(spark):
    rng = np.random.default_rng(0)
    features = rng.random((500, len(FEATURES)))
    weights = np.linspace(-3, 3, len(FEATURES))
    left, right = rng.integers(500, size=(2, 40_000))
    left_wins = rng.random(len(left)) < 1 / (
        1 + np.exp((features[right] - features[left]) @ weights)
    )
    feature_table = pa.table({"doc_id": range(500), "features": features.tolist()})
    pairs = pa.table(
        {
            "better": np.where(left_wins, left, right),
            "worse": np.where(left_wins, right, left),
        }
    )
    fitted_weights = fit_weights(
        *map(spark.createDataFrame, (feature_table, pairs)), max_pairs=25_000
    )
    assert fitted_weights == pytest.approx(weights, abs=0.25)


def test_preferences_cover_all_labeled_documents_with_fewest_pairs(spark):
    labels = spark.range(10).selectExpr("id AS doc_id", "int(id >= 3) AS quality")
    better, worse = zip(*preferences_from_labels(labels).collect())
    assert sorted(better) == list(range(3, 10)) and set(worse) == {0, 1, 2}


def test_drops_requested_fraction_of_lowest_scoring_documents(spark):
    noisy_texts = [
        generate_sentence(100 - n, 1) + "!! ".join(words(n + 1, 2))
        for n in range(0, 100, 5)
    ]
    labels = spark.range(20).selectExpr("id AS doc_id", "int(id < 10) AS quality")
    scored_df = score_quality(
        create_documents_df(spark, noisy_texts), labels, drop_share=0.25, cutoff=0.3
    )
    assert collect_by_id(scored_df, "kept") == {
        doc_id: doc_id < 15 for doc_id in range(20)
    }
    assert scored_df.filter("kept != (score >= 0.3)").count() == 0


def test_keeps_all_documents_when_labels_have_single_class(spark):
    labels = spark.range(2).selectExpr("id AS doc_id", "0 AS quality")
    assert collect_by_id(
        score_quality(create_documents_df(spark, ["a", None]), labels), "kept"
    ) == {0: True, 1: True}


def test_weights_match_reference_gradient_descent(spark):
    rng = np.random.default_rng(1)
    features, (better, worse) = rng.random((60, len(FEATURES))), rng.integers(
        60, size=(2, 400)
    )
    differences = features[better] - features[worse]
    weights = np.zeros(len(FEATURES))
    for _ in range(3000):
        gradients = differences / (1 + np.exp(differences @ weights))[:, None]
        weights += 5 * (gradients.mean(axis=0) - 1e-4 * weights)
    feature_table = pa.table({"doc_id": range(60), "features": features.tolist()})
    pairs = pa.table({"better": better, "worse": worse})
    assert fit_weights(
        *map(spark.createDataFrame, (feature_table, pairs))
    ) == pytest.approx(weights)


def test_keeps_all_documents_tied_at_threshold(spark):
    texts = [
        "!! ".join(words(40, 1)),
        *[generate_sentence(30, 2) + " !! !!"] * 6,
        *[generate_sentence(40, 3)] * 3,
    ]
    labels = spark.sql("VALUES (0, 0), (9, 1) AS labels(doc_id, quality)")
    scored_df = score_quality(create_documents_df(spark, texts), labels, drop_share=0.5)
    assert collect_by_id(scored_df, "kept") == {
        doc_id: doc_id > 0 for doc_id in range(10)
    }
