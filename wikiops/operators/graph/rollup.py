"""Aggregations over the distinct members of the nodes reachable from each root."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from wikiops.operators.graph.reach import Reachability
from wikiops.operators.tuning import prepare_for_skew_join
from wikiops.scratch import materialize


def sum_per_root(
    reachability: Reachability, members: DataFrame, weights: Sequence[str]
) -> DataFrame:
    """Join the `sum_over_reach` totals, computed once per class, to the roots of `reachability`."""
    class_members = members.join(reachability.classes, "node").selectExpr(
        "class AS node", "member", *weights
    )
    sums = sum_over_reach(reachability.closure, class_members.distinct(), weights)
    class_sums = prepare_for_skew_join(sums.withColumnRenamed("root", "class"))
    return prepare_for_skew_join(
        reachability.roots.join(class_sums, "class", "left").fillna(0, list(weights))
    )


def sum_over_reach(
    closure: DataFrame, members: DataFrame, weights: Sequence[str]
) -> DataFrame:
    """Sum `weights` per ``root`` over the distinct members of its reachable nodes.

    `closure` contains distinct (``root``, ``node``) pairs. `members` contains distinct
    (``node``, ``member``) pairs with the member's `weights`.

    A member's primary node (``home``) is the one reachable from the most roots. Members are
    pre-aggregated by primary node, so a large node under many roots produces one row per root
    instead of one per member and root. Member-level rows are only needed for roots that reach a
    member but not its primary node.
    """
    root_counts = closure.groupBy("node").agg(count("*").alias("roots"))
    memberships = materialize(members.join(prepare_for_skew_join(root_counts), "node"))
    primary_nodes = memberships.groupBy("member", *weights).agg(
        expr("max_by(node, (roots, node)) AS home")
    )
    primary_roots = closure.selectExpr("root", "node AS home")
    sum_exprs = [F.sum(weight).alias(weight) for weight in weights]
    primary_sums = prepare_for_skew_join(
        primary_nodes.groupBy("home").agg(*sum_exprs)
    ).join(primary_roots, "home")
    remaining_members = (
        memberships.select("node", "member")
        .join(primary_nodes, "member")
        .filter("node != home")
        .join(closure, "node")
        .join(primary_roots, ["root", "home"], "left_anti")
        .select("root", "member", *weights)
        .distinct()
    )
    combined = primary_sums.select("root", *weights).union(
        remaining_members.select("root", *weights)
    )
    return combined.groupBy("root").agg(*sum_exprs)
