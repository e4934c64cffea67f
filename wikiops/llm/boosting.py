"""Gradient-boosted trees for binary classification, implemented with DataFrame operations only.

Features are bucketized at their quantiles. Each tree level then takes a single aggregation, which
computes gradient histograms by node, feature and bin. Only histograms are collected to the driver,
and their size doesn't grow with the training set. A fitted model is a SQL expression over the raw
features, so scoring is compiled into the scan like any other projection.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from heapq import nlargest
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    log2,
    sign,
)

from wikiops.scratch import MaterializedTable

# Each feature has at most 2**8 bins. Quantiles are estimated from a log-scale histogram with
# `_CELLS_PER_DOUBLING` cells per power of two.
_BIN_BITS, _CELLS_PER_DOUBLING = 8, 1024

# Gradients are summed in fixed point so that the model doesn't depend on row order.
_FIXED_POINT_UNIT = 2**-20

Histogram = list[tuple[int, float, float]]


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters: tree count, depth, learning rate, L2 penalty and maximum step per leaf."""

    trees: int = 10
    depth: int = 3
    learning_rate: float = 0.5
    penalty: float = 1.0
    max_step: float = 4.0


@dataclass
class Tree:
    """A binary decision tree rooted at node 1.

    Node ``n`` routes rows at or below its threshold to ``2n`` and the rest to ``2n + 1``.
    """

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    outputs: dict[int, float] = field(default_factory=lambda: {1: 0.0})

    def sql(self, leaf_exprs: dict[int, str], node: int = 1) -> str:
        """Return a SQL expression that evaluates to the `leaf_exprs` entry for a row's leaf."""
        if node not in self.splits:
            return leaf_exprs[node]
        feature, threshold = self.splits[node]
        left = self.sql(leaf_exprs, 2 * node)
        right = self.sql(leaf_exprs, 2 * node + 1)
        return f"if(`{feature}` > {threshold!r}D, {right}, {left})"


@dataclass
class BoostedTrees:
    """A fitted model whose predicted log odds are `base` plus the outputs of the `trees`."""

    base: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        """Return the positive-class probability, computed from the model's feature columns."""
        terms = [
            t.sql({node: f"{out!r}D" for node, out in t.outputs.items()})
            for t in self.trees
        ]
        return expr(f"1 / (1 + exp(-({' + '.join([f'{self.base!r}D', *terms])})))")


def fit_trees(
    train_df: DataFrame,
    features: Sequence[str],
    label: Column,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Fit a model on the rows of `train_df` whose boolean `label` is not null.

    The `features` must be finite numbers; nulls are treated as the lowest value. With no training
    rows, the model always predicts a probability of 0.5.
    """
    label_counts = MaterializedTable(
        train_df.filter(label.isNotNull())
        .groupBy(*features)
        .agg(count("*").alias("_rows"), count_if(label).alias("_positive")),
        rows_in_all=coalesce(F.sum("_rows"), lit(0)),
        positive=coalesce(F.sum("_positive"), lit(0)),
    )
    num_rows = label_counts.measures["rows_in_all"]
    num_positive = label_counts.measures["positive"]
    model = BoostedTrees(math.log((num_positive + 1) / (num_rows - num_positive + 1)))
    if 0 < num_positive < num_rows:
        bin_edges = _compute_bin_edges(label_counts.rows, features)
        binned = MaterializedTable(_bucketize(label_counts.rows, bin_edges))
        for _ in range(config.trees):
            scored_df = binned.rows.withColumn("_chance", model.probability())
            model.trees.append(_grow_tree(scored_df, features, config))
        binned.discard()
        for tree in model.trees:
            tree.splits = {
                n: (name, bin_edges[name][i]) for n, (name, i) in tree.splits.items()
            }
    label_counts.discard()
    return model


def _compute_bin_edges(
    df: DataFrame, features: Sequence[str]
) -> dict[str, list[float]]:
    """Return each feature's bin edges: between all values at low cardinality, else at quantiles.

    Quantile edges are supplemented by the same number of edges in the widest gaps, so that a sparse
    tail doesn't end up in a single bin.
    """
    features_sql = ", ".join(f"double(`{name}`)" for name in features)
    histogram_df = (
        df.selectExpr("_rows", f"posexplode(array({features_sql})) AS (feature, value)")
        .dropna()
        .groupBy(
            "feature", sign("value"), floor(log2(F.abs("value")) * _CELLS_PER_DOUBLING)
        )
        .agg(
            *map(
                expr, ["min(value) AS low", "max(value) AS high", "sum(_rows) AS size"]
            )
        )
        .select("feature", "low", "high", "size")
    )
    histograms, bin_edges = defaultdict(list), {}
    for cell in sorted(histogram_df.collect()):
        histograms[features[cell.feature]].append(cell)
    quantiles = [step / 2 ** (_BIN_BITS - 1) for step in range(1, 2 ** (_BIN_BITS - 1))]
    for name in features:
        cells = histograms[name]
        cut_points = set(range(len(cells) - 1))
        if len(cells) > 2**_BIN_BITS:
            cum_counts = list(accumulate(cell.size for cell in cells))
            gaps = [upper.low - lower.high for lower, upper in pairwise(cells)]
            widest = nlargest(len(quantiles), sorted(cut_points), key=gaps.__getitem__)
            cut_points &= {
                *widest,
                *(bisect_left(cum_counts, q * cum_counts[-1]) for q in quantiles),
            }
        bin_edges[name] = [
            cells[i].high / 2 + cells[i + 1].low / 2 for i in sorted(cut_points)
        ]
    return bin_edges


def _bucketize(df: DataFrame, bin_edges: dict[str, list[float]]) -> DataFrame:
    """Replace each feature value with its bin index, counting edges below it by binary search."""
    edges_sql = {
        name: f"from_json('{edges}', 'array<double>')"
        for name, edges in bin_edges.items()
    }
    binned_df = df.withColumns({f"{name} bin": lit(0) for name in bin_edges})
    for step in (2**bit for bit in reversed(range(_BIN_BITS))):
        conditions = {
            f"{name} bin": f"`{name}` > get({edges_sql[name]}, `{name} bin` + {step - 1})"
            for name in bin_edges
            if step <= len(bin_edges[name])
        }
        binned_df = binned_df.withColumns(
            {c: expr(f"`{c}` + if({conditions[c]}, {step}, 0)") for c in conditions}
        )
    bin_cols = (col(f"`{name} bin`").alias(name) for name in bin_edges)
    return binned_df.groupBy(*bin_cols).agg(
        *(F.sum(name).alias(name) for name in ("_rows", "_positive"))
    )


def _grow_tree(
    scored_df: DataFrame, features: Sequence[str], config: BoostingConfig
) -> Tree:
    """Grow one tree level by level, using Newton steps on the logistic loss."""

    def compute_leaf_value(gradient: float, hessian: float) -> float:
        step = -gradient / (hessian + config.penalty)
        return config.learning_rate * max(-config.max_step, min(config.max_step, step))

    tree, frontier = Tree(), [1]
    for _ in range(config.depth):
        histograms, parents, frontier = (
            _compute_histograms(scored_df, tree, features),
            frontier,
            [],
        )
        for node in parents:
            candidates = (
                (*split, name)
                for name in features
                for split in _iter_candidate_splits(
                    histograms[node, name], config.penalty
                )
            )
            best_split = max(candidates, key=lambda split: split[0], default=None)
            if best_split and best_split[0] > 0:
                _, threshold, left, right, name = best_split
                tree.splits[node] = name, threshold
                tree.outputs |= {
                    2 * node: compute_leaf_value(*left),
                    2 * node + 1: compute_leaf_value(*right),
                }
                frontier += [2 * node, 2 * node + 1]
        if not frontier:
            break
    return tree


def _compute_histograms(
    scored_df: DataFrame, tree: Tree, features: Sequence[str]
) -> dict[tuple[int, str], Histogram]:
    features_sql = ", ".join(f"`{name}`" for name in features)
    histogram_df = (
        scored_df.selectExpr(
            f"{tree.sql({node: str(node) for node in tree.outputs})} AS node",
            f"bigint((_chance * _rows - _positive) / {_FIXED_POINT_UNIT!r}D) AS gradient",
            f"bigint(_chance * (1 - _chance) * _rows / {_FIXED_POINT_UNIT!r}D) AS curvature",
            f"array({features_sql}) AS values",
        )
        .selectExpr(
            "node", "gradient", "curvature", "posexplode(values) AS (feature, value)"
        )
        .groupBy("node", "feature", "value")
        .sum("gradient", "curvature")
    )
    histograms = defaultdict(list)
    for node, feature_idx, bin_idx, gradient, hessian in sorted(histogram_df.collect()):
        histograms[node, features[feature_idx]].append(
            (bin_idx, gradient * _FIXED_POINT_UNIT, hessian * _FIXED_POINT_UNIT)
        )
    return histograms


def _iter_candidate_splits(histogram: Histogram, l2_penalty: float):
    """Yield each split's gain, threshold, and left and right (gradient, hessian) sums."""

    def score_node(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + l2_penalty)

    total = sum(cell[1] for cell in histogram), sum(cell[2] for cell in histogram)
    left = 0.0, 0.0
    for (bin_idx, gradient, hessian), (next_bin_idx, *_) in zip(
        histogram, histogram[1:]
    ):
        left = left[0] + gradient, left[1] + hessian
        right = total[0] - left[0], total[1] - left[1]
        yield score_node(*left) + score_node(*right) - score_node(*total), (
            bin_idx + next_bin_idx
        ) // 2, left, right
