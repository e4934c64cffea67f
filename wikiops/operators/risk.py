"""Risk models: logistic regression on a small set of boolean features."""

import math
from collections.abc import Sequence
from itertools import compress

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, lit

from wikiops.scratch import MaterializedTable

REGULARISATION = 0.001

# A model maps each feature to its log-odds coefficient, and INTERCEPT to the intercept.
RiskModel = dict[str, float]
INTERCEPT = "(intercept)"


def fit_risk_model(
    train_df: DataFrame, features: Sequence[str], label_col: str
) -> RiskModel:
    """Fit a logistic regression of the boolean `label_col` on the boolean, non-null `features`.

    The input is aggregated in one pass to a count per combination of features and label. Using
    these counts as sample weights gives the same model as fitting every row, but bounds the
    training set size. Sorting the combinations makes the model independent of input partitioning.

    If only one class is present, the model predicts it with probability 1. If the input is empty,
    the model predicts a risk of 0.
    """
    columns = [*features, label_col]
    counts = MaterializedTable(
        train_df.groupBy(*columns).count(), positive=count_if(label_col)
    )
    if counts.measures["positive"] in (0, counts.count):
        return {INTERCEPT: math.inf if counts.measures["positive"] else -math.inf}
    combinations = counts.rows.coalesce(1).sortWithinPartitions(*columns)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    assembled = assembler.transform(combinations).withColumn(
        "label", col(label_col).cast("double")
    )
    model = LogisticRegression(weightCol="count", regParam=REGULARISATION).fit(
        assembled
    )
    return {
        INTERCEPT: model.intercept,
        **dict(zip(features, map(float, model.coefficients))),
    }


def choose_signals(
    train_df: DataFrame,
    validation_df: DataFrame,
    features: Sequence[str],
    label_col: str,
) -> list[str]:
    """Select from `features` by fitting on `train_df` and ablating each one on `validation_df`.

    A feature is dropped if replacing it with its mean reduces the log loss. All features are kept
    if there is too little data to evaluate them, or if none would remain.
    """
    model = fit_risk_model(train_df, features, label_col)
    counts = validation_df.groupBy(*features, label_col).count().collect()
    if len(model) == 1 or not counts:
        return list(features)
    data = np.array(counts, float)
    coefficients = np.array([model[name] for name in features])
    feature_matrix = data[:, :-2]
    signs = 1 - 2 * data[:, -2]
    weights = data[:, -1]
    log_odds = model[INTERCEPT] + feature_matrix @ coefficients
    effects = coefficients * (
        feature_matrix - np.average(feature_matrix, axis=0, weights=weights)
    )

    def log_loss(logits: np.ndarray) -> float:
        return weights @ np.logaddexp(0, signs * logits)

    keep_mask = [
        log_loss(log_odds - effect) >= log_loss(log_odds) for effect in effects.T
    ]
    return list(compress(features, keep_mask)) or list(features)


def with_risk(df: DataFrame, model: RiskModel) -> DataFrame:
    """Score each row with `model` and add the predicted probability as ``risk``."""
    features = sorted(model.keys() - {INTERCEPT})
    terms = (col(feature).cast("double") * model[feature] for feature in features)
    log_odds = sum(terms, lit(model[INTERCEPT]))
    return df.withColumn("risk", 1 / (1 + exp(-log_odds)))


def evaluate_risk_model(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return one row of metrics evaluating ``risk`` against `label_col`.

    The columns are ``examples``, ``positives``, ``area_under_roc`` (null unless both classes are
    present) and ``brier_score``. The unpartitioned window processes one row per distinct risk
    score, so at most one per feature combination.
    """
    risk_window = Window.orderBy("risk").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        predictions.groupBy("risk")
        .agg(
            count_if(label_col).alias("hits"), count_if(~col(label_col)).alias("misses")
        )
        .withColumn("outranked", F.sum("misses").over(risk_window) - col("misses") / 2)
        .selectExpr(
            "coalesce(sum(hits + misses), 0) AS examples",
            "coalesce(sum(hits), 0) AS positives",
            "try_divide(sum(hits * outranked), double(sum(hits)) * sum(misses)) AS area_under_roc",
            "sum(hits * pow(1 - risk, 2) + misses * pow(risk, 2)) / sum(hits + misses)"
            " AS brier_score",
        )
    )
