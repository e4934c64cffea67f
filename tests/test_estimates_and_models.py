"""Accuracy tests for approximate jobs and models, using exact results or held-out data."""

from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest

from tests.results import rows, run_reference_sql, read_output, count_rows, values
from tests.wiki_builder import at
from wikiops.conventions import CATEGORY, CONTAINER_CATEGORIES
from wikiops.operators.risk import choose_signals
from wikiops.plans.learning import subcategories
from wikiops.plans.learning.risks import (
    TRAINING_CUTOFF,
    learn_redirect_deletion_risk,
    learn_revert_risk,
)
from wikiops.plans.learning.subcategories import (
    evaluate_subcategory_suggestions,
    suggest_subcategories,
)
from wikiops.plans.links.exposure import approx_category_linkers
from wikiops.plans.review.statistics import approx_review_wait_quantiles
from wikiops.sources.snapshot import Snapshot


@pytest.fixture(scope="module")
def large(data_folder):
    return data_folder / "sf0.1"


@pytest.fixture(params=["large", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def area_under_roc(predictions):
    negatives = sorted(risk for _, label, risk in predictions if not label)
    positives = [risk for _, label, risk in predictions if label]
    doubled_u_statistic = sum(
        bisect_left(negatives, risk) + bisect_right(negatives, risk)
        for risk in positives
    )
    return doubled_u_statistic / 2 / len(positives) / len(negatives)


def test_linker_estimates_are_within_tolerance_and_member_counts_exact(spark, source):
    exact = sorted(count_rows(run_reference_sql(source, "exact_category_linkers")))
    estimated = rows(approx_category_linkers(spark, source))

    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_wait_quantiles_are_observed_values_within_rank_tolerance(spark, source):
    groups = run_reference_sql(source, "exact_review_waits").to_pylist()
    exact = {
        (group["created_month"], group["is_redirect"]): group["waits"]
        for group in groups
    }
    estimated = rows(approx_review_wait_quantiles(spark, source))

    assert [row[:3] for row in estimated] == sorted(
        (*key, len(exact[key])) for key in exact
    )
    for month, is_redirect, n, *quantiles in estimated:
        waits = exact[month, is_redirect]
        for probability, wait in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(bisect_left(waits, wait) + 1, bisect_right(waits, wait) + 1)
            assert any(abs(rank - probability * n) <= 0.005 * n + 1 for rank in ranks)


def test_deletion_risk_meets_holdout_auc_and_is_deterministic(
    spark, large, output, settings
):
    predictions = rows(learn_redirect_deletion_risk(spark, large, output))

    assert area_under_roc(predictions) >= 0.70
    metrics = read_output(spark, output, "quality").first()
    assert metrics["area_under_roc"] == pytest.approx(area_under_roc(predictions))
    assert metrics["examples"] == len(predictions)
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert rows(learn_redirect_deletion_risk(spark, large)) == predictions


def test_revert_risk_meets_holdout_auc_and_saved_model_is_reusable(
    spark, large, output
):
    predictions = rows(learn_revert_risk(spark, large, output))

    assert area_under_roc(predictions) >= 0.75
    all_predictions_df = learn_revert_risk(
        spark, large, cutoff=datetime(2000, 1, 1), trained=output
    )
    assert set(predictions) < set(rows(all_predictions_df))


def test_revert_labels_match_direct_text_comparison(spark, awkward):
    revisions = rows(Snapshot(spark, awkward).revision)
    texts = {rev_id: text for rev_id, *_, text in revisions}
    children = {(parent_id, text) for _, _, parent_id, *_, text in revisions}
    expected = [
        (rev_id, (rev_id, texts[parent_id]) in children, 0.0)
        for rev_id, _, parent_id, _, timestamp, text in revisions
        if text is not None
        and texts.get(parent_id) not in (None, text)
        and timestamp >= TRAINING_CUTOFF
    ]
    assert rows(learn_revert_risk(spark, awkward)) == expected


@pytest.mark.parametrize("flagged", [0, 1])
def test_single_class_training_predicts_base_rate(spark, wiki, flagged):
    actor_id, _ = wiki.editor("Ada")
    wiki.redirect("Old", "Older", actor_id, flagged=flagged)
    wiki.redirect("New", "Newer", actor_id, time=at())
    assert values(learn_redirect_deletion_risk(spark, wiki.write()), "risk") == [
        flagged
    ]


def test_suggestions_use_links_and_categories_or_fall_back_to_largest_subcategory(
    spark, wiki
):
    for container in ("Trees", "Bare"):
        wiki.page(container, namespace=CATEGORY, categories=[CONTAINER_CATEGORIES])
    for subcategory in ("Oaks", "Pines"):
        wiki.categorize(wiki.page(subcategory, namespace=CATEGORY), "Trees", "subcat")
    wiki.page("Red_oak", categories=["Oaks"])
    wiki.page("Cork_oak", categories=["Oaks"])
    stone_pine = wiki.page("Stone_pine", categories=["Pines", "Evergreens"])
    linking_page = wiki.page("Linked", categories=["Trees"])
    wiki.link(linking_page, stone_pine)
    evergreen_page = wiki.page("Evergreen", categories=["Trees", "Evergreens"])
    no_features_page = wiki.page("Clueless", categories=["Trees", "Bare"])
    subcategorized_page = wiki.page("Twice", categories=["Trees", "Oaks"])
    wiki.link(subcategorized_page, stone_pine)

    suggestions_df = suggest_subcategories(spark, wiki.write())

    assert rows(suggestions_df, "page_id", "container", "subcategory", "clues") == [
        (linking_page, "Trees", "Pines", 1),
        (evergreen_page, "Trees", "Pines", 1),
        (no_features_page, "Bare", None, 0),
        (no_features_page, "Trees", "Oaks", 0),
        (subcategorized_page, "Trees", "Oaks", 0),
    ]
    assert values(suggestions_df.filter("already_filed"), "page_id") == [
        subcategorized_page
    ]


def test_subcategory_suggestions_beat_the_baseline_on_held_out_articles(spark, large):
    [(trials, accuracy, baseline)] = rows(
        evaluate_subcategory_suggestions(spark, large)
    )
    assert trials > 1000
    assert accuracy > 1.5 * baseline > 0


@pytest.mark.parametrize("pooled", [1, 8])
def test_suggestions_use_all_memberships_and_feature_occurrences(
    spark, wiki, monkeypatch, pooled
):
    monkeypatch.setattr(subcategories, "POOLED_SUBCATEGORIES", pooled)
    for container, children in {
        "Trees": ["Pines"],
        "Countries": ["Spain", "Italy", "Peru"],
    }.items():
        wiki.page(container, namespace=CATEGORY, categories=[CONTAINER_CATEGORIES])
        for subcategory in children:
            wiki.categorize(
                wiki.page(subcategory, namespace=CATEGORY), container, "subcat"
            )
    memberships = [["Pines", "Spain", "Evergreens"]]
    memberships += (
        [["Italy", "Ports"]] * 4
        + [["Peru", "Forts"]] * 3
        + [["Spain", "Ports", "Forts"]] * 3
    )
    for i, categories in enumerate([*memberships, ["Italy"]]):
        wiki.page(f"Filed{i}", categories=categories)
    evergreen_page = wiki.page("Evergreen", categories=["Countries", "Evergreens"])
    two_features_page = wiki.page(
        "Harbour_fort", categories=["Countries", "Ports", "Forts"]
    )
    no_features_page = wiki.page("Clueless", categories=["Countries"])

    suggestions_df = suggest_subcategories(spark, wiki.write())

    spain_prior = 4 / 12
    assert rows(suggestions_df, "page_id", "subcategory", "clues", "confidence") == [
        (evergreen_page, "Spain", 1, pytest.approx((1 + spain_prior) / 2)),
        (
            two_features_page,
            "Spain",
            2,
            pytest.approx(((3 + spain_prior) / 8 + (3 + spain_prior) / 7) / 2),
        ),
        (no_features_page, "Italy", 0, pytest.approx(5 / 12)),
    ]


def test_feature_selection_drops_signal_that_degrades_validation_score(spark):
    def create_examples_df(unstable_expr):
        signals = [
            "id % 2 = 0 AND id % 10 > 0 AS steady",
            f"{unstable_expr} AND id % 3 > 0 AS fickle",
        ]
        return spark.range(300).selectExpr("id % 2 = 0 AS undone", *signals)

    train_df = create_examples_df("id % 2 = 0")
    validation_df = create_examples_df("id % 2 = 1")
    assert choose_signals(train_df, validation_df, ["steady", "fickle"], "undone") == [
        "steady"
    ]
