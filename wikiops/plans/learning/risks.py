"""Train models that predict redirect deletions and edit reverts, to prioritize manual review.

Both jobs train on the examples before a `cutoff` and score the later, held-out examples. They save
the ``model``, the scored rows as ``risks`` and a ``quality`` table. If `trained` points to the
output folder of an earlier run, they load its model instead of training.

Feature selection uses the last `VALIDATION_PERIOD` before the cutoff as the validation set and the
earlier examples as the training set.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    isnotnull,
    lit,
    ltrim,
    octet_length,
    replace,
    struct,
    substring_index,
)

from wikiops.conventions import AUTOPATROL_GROUPS, MAIN
from wikiops.functions.expressions import text_digest
from wikiops.functions.times import instant
from wikiops.functions.titles import to_stored_title
from wikiops.operators.lookups import flag_listed
from wikiops.operators.pages import filter_pages
from wikiops.operators.redirects import classify_redirects
from wikiops.operators.risk import (
    choose_signals,
    fit_risk_model,
    evaluate_risk_model,
    with_risk,
)
from wikiops.operators.tuning import prepare_for_skew_join
from wikiops.plans.redirects.triage import get_triaged_redirects
from wikiops.scratch import materialize
from wikiops.session import create_summary_df
from wikiops.sinks.output import Destination, Output
from wikiops.sources.snapshot import Snapshot, Source, open_snapshot

TRAINING_CUTOFF = datetime(2023, 12, 15, tzinfo=UTC)
VALIDATION_PERIOD = timedelta(days=30)

# Candidate features as SQL predicates. A predicate that evaluates to null is treated as false.
REDIRECT_FEATURES = {
    "target_missing": "NOT target_exists",
    "targets_section": "contains(ltrim('#', target), '#')",
    "trivial_variant": "rule IS NOT NULL",
    "similar_title": "2 * levenshtein(lower(title), lower(target)) < length(title)",
    "shares_word": "arrays_overlap(split(lower(title), ' '), split(lower(target), ' '))",
    "editor_has_group": "has_group",
    "editor_autopatrolled": "autopatrolled",
}
EDIT_FEATURES = {
    "editor_logged_out": "logged_out",
    "editor_has_group": "has_group",
    "blanks_page": "after.bytes = 0",
    "removes_half": "after.bytes < 0.5 * before.bytes",
    "removes_some": "after.bytes < before.bytes - 10",
    "tiny_change": "abs(after.bytes - before.bytes) <= 2",
    "adds_much": "after.bytes > before.bytes + 100",
    "adds_shouting": "after.exclamations > before.exclamations",
    "removes_shouting": "after.exclamations < before.exclamations",
    "adds_markup": "after.markup > before.markup",
    "removes_markup": "after.markup < before.markup",
    "page_was_bare": "before.bytes < 40",
    "leaves_page_bare": "after.bytes < 40",
}


def learn_redirect_deletion_risk(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
    trained: Destination = None,
) -> DataFrame:
    """Estimate the probability that each new redirect is nominated for deletion.

    Features are derived from the title, the target and the editor's groups. Returns ``page_id``,
    the ``flagged`` label and the predicted ``risk``.
    """
    wiki = open_snapshot(spark, source)
    target_page = to_stored_title(substring_index(ltrim("target", lit("#")), "#", 1))
    redirects = classify_redirects(get_triaged_redirects(wiki)).withColumn(
        "target_page", target_page
    )
    titles = filter_pages(wiki.page, [MAIN]).select("page_title")
    examples = (
        flag_listed(redirects, "target_page", titles, "target_exists")
        .join(_build_editor_features(wiki), "actor_id")
        .withColumns(_build_split_conditions(col("created_at"), cutoff))
    )
    return _train_and_score(
        examples,
        "page_id",
        "flagged",
        REDIRECT_FEATURES,
        Output(spark, output),
        trained,
    )


def learn_revert_risk(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
    trained: Destination = None,
) -> DataFrame:
    """Estimate the probability that each edit is reverted by the next one.

    Features are derived from the text change and the editor. Returns ``rev_id``, the ``reverted``
    label and the predicted ``risk``.
    """
    wiki = open_snapshot(spark, source)
    revisions = materialize(_extract_text_features(wiki.revision))
    parents = revisions.selectExpr("rev_id AS rev_parent_id", "profile AS before")
    children = revisions.selectExpr(
        "rev_parent_id AS followed", "profile.digest"
    ).distinct()
    examples = (
        revisions.withColumnRenamed("profile", "after")
        .join(parents, "rev_parent_id")
        .filter("after.digest != before.digest")
        .join(children, expr("rev_id = followed AND before.digest = digest"), "left")
        .join(_build_editor_features(wiki), expr("rev_actor = actor_id"), "left")
        .withColumn("reverted", isnotnull("followed"))
        .withColumns(_build_split_conditions(col("rev_timestamp"), cutoff))
    )
    return _train_and_score(
        examples, "rev_id", "reverted", EDIT_FEATURES, Output(spark, output), trained
    )


def _build_split_conditions(timestamp: Column, cutoff: datetime) -> dict[str, Column]:
    split_starts = {"held_out": cutoff, "late": cutoff - VALIDATION_PERIOD}
    return {split: timestamp >= instant(start) for split, start in split_starts.items()}


def _build_editor_features(wiki: Snapshot) -> DataFrame:
    rights = wiki.user_groups.groupBy("ug_user").agg(
        bool_or(col("ug_group").isin(*AUTOPATROL_GROUPS)).alias("autopatrolled")
    )
    return wiki.actor.join(
        prepare_for_skew_join(rights), expr("actor_user = ug_user"), "left"
    ).selectExpr(
        "actor_id",
        "actor_user IS NULL AS logged_out",
        "ug_user IS NOT NULL AS has_group",
        "autopatrolled",
    )


def _extract_text_features(revision: DataFrame) -> DataFrame:
    """Compute a digest and counts for each non-null text, to keep full texts out of the joins."""

    def count_occurrences(character: str) -> Column:
        return octet_length("rev_text") - octet_length(
            replace("rev_text", lit(character))
        )

    text_features = struct(
        text_digest("rev_text").alias("digest"),
        octet_length("rev_text").alias("bytes"),
        count_occurrences("!").alias("exclamations"),
        (count_occurrences("[") + count_occurrences("{")).alias("markup"),
    )
    return revision.filter("rev_text IS NOT NULL").select(
        "rev_id",
        "rev_parent_id",
        "rev_actor",
        "rev_timestamp",
        text_features.alias("profile"),
    )


def _train_and_score(
    examples: DataFrame,
    key_col: str,
    label_col: str,
    features: dict[str, str],
    job_output: Output,
    trained: Destination,
) -> DataFrame:
    feature_exprs = [
        f"({condition}) IS TRUE AS {name}" for name, condition in features.items()
    ]
    dataset = materialize(
        examples.selectExpr(key_col, label_col, "held_out", "late", *feature_exprs)
    )
    if trained:
        model = dict(Output(job_output.spark, trained).table("model").read().collect())
    else:
        train = dataset.filter("NOT held_out")
        selected_features = choose_signals(
            train.filter("NOT late"), train.filter("late"), list(features), label_col
        )
        model = fit_risk_model(train, selected_features, label_col)
    weights = create_summary_df(
        job_output.spark, model.items(), "signal string, weight double"
    )
    scored = with_risk(dataset.filter("held_out"), model).select(
        key_col, label_col, "risk"
    )
    tables = {
        "risks": scored,
        "model": weights,
        "quality": evaluate_risk_model(scored, label_col),
    }
    return job_output.replace_tables(tables)["risks"]
