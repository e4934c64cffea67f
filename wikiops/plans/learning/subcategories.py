"""Suggest subcategories for pages that are direct members of a container category.

A page's features (the ``clue`` column) are its other categories and the pages it links to or is
linked from. Articles already in a container's subcategories are the training data. Each feature of
a page has one vote, split among the subcategories by co-occurrence count. For smoothing, part of
the vote is distributed by subcategory size (the prior); the rarer the feature, the larger the part.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from wikiops.conventions import CONTAINER_CATEGORIES
from wikiops.operators.categories import page_memberships, subcategory_links
from wikiops.operators.links import links_to
from wikiops.operators.lookups import keep_listed, shared_items
from wikiops.operators.pages import articles
from wikiops.operators.pruning import bloom_filter
from wikiops.operators.tuning import prepare_for_skew_join
from wikiops.scratch import materialize
from wikiops.sources.snapshot import Snapshot, Source, open_snapshot

PLACEMENT_KEY = ["page_id", "container"]

# Articles in more subcategories than this are counted per page rather than per subcategory, to avoid
# an early fan-out of categories by subcategories. This affects the query plan, not the counts.
POOLED_SUBCATEGORIES = 8

# Votes are decimals so that sums, and therefore ties, don't depend on row order.
VOTE_TYPE = "decimal(13, 12)"


def suggest_subcategories(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest a subcategory for each page that is a direct member of a container category.

    Returns ``page_id``, ``container``, the ``subcategory``, its vote share as ``confidence``, the
    number of supporting features as ``clues``, and ``already_filed``: whether the page is already
    in that subcategory and only needs removing from the container. Without usable features, falls
    back to the container's largest subcategory, with its share of the categorized articles as
    confidence. If no subcategory contains an article, the suggestion is null.
    """
    wiki = open_snapshot(spark, source)
    containers, subcategories = _get_containers_and_subcategories(wiki)
    direct_members = materialize(
        page_memberships(wiki.categorylinks)
        .selectExpr("cl_from AS page_id", "cl_to AS container")
        .join(containers, "container", "left_semi")
    )
    already_assigned = materialize(
        keep_listed(_get_memberships(wiki), "page_id", direct_members.select("page_id"))
        .join(subcategories, "subcategory")
        .groupBy(*PLACEMENT_KEY)
        .agg(F.min("subcategory").alias("present"))
    )
    unassigned = direct_members.join(already_assigned, PLACEMENT_KEY, "left_anti")
    suggestions = _predict_subcategories(
        wiki, unassigned, subcategories, _get_categorized_articles(wiki, subcategories)
    )
    return (
        direct_members.join(suggestions, PLACEMENT_KEY, "left")
        .join(already_assigned, PLACEMENT_KEY, "left")
        .selectExpr(
            "page_id",
            "container",
            "coalesce(present, subcategory) AS subcategory",
            "nvl2(present, 1D, confidence) AS confidence",
            "nvl2(present, 0, coalesce(clues, 0)) AS clues",
            "present IS NOT NULL AS already_filed",
        )
    )


def evaluate_subcategory_suggestions(
    spark: SparkSession, source: Source, *, held_out_share: float = 0.2
) -> DataFrame:
    """Evaluate the suggestions on a held-out set of already categorized articles.

    Returns one row: the number of ``trials`` (article-container pairs), the ``accuracy``, and the
    ``baseline`` accuracy of always predicting a container's largest subcategory.
    """
    wiki = open_snapshot(spark, source)
    _, subcategories = _get_containers_and_subcategories(wiki)
    labeled = _get_categorized_articles(wiki, subcategories)
    is_held_out = shiftrightunsigned(xxhash64("page_id"), 11) / 2**53 < held_out_share
    train = labeled.filter(~is_held_out)
    test = labeled.filter(is_held_out).join(subcategories, "subcategory")
    test_pairs = materialize(test.select(*PLACEMENT_KEY).distinct())
    largest_subcategories = _get_largest_subcategories(
        _compute_priors(train, subcategories)
    )

    def compute_accuracy(predictions: DataFrame) -> Column:
        correct = predictions.join(test, [*PLACEMENT_KEY, "subcategory"], "left_semi")
        return try_divide(correct.select(count("*")).scalar(), "trials")

    return test_pairs.select(count("*").alias("trials")).select(
        "trials",
        compute_accuracy(
            _predict_subcategories(wiki, test_pairs, subcategories, train)
        ).alias("accuracy"),
        compute_accuracy(test_pairs.join(largest_subcategories, "container")).alias(
            "baseline"
        ),
    )


def _get_containers_and_subcategories(wiki: Snapshot) -> tuple[DataFrame, DataFrame]:
    """Return the container categories and their distinct (``container``, ``subcategory``) pairs."""
    links = materialize(
        subcategory_links(wiki.page, wiki.categorylinks).select("parent", "child")
    )
    container_links = links.filter(col("parent") == CONTAINER_CATEGORIES)
    containers = container_links.selectExpr("child AS container")
    subcategories = links.filter("parent != child").toDF("container", "subcategory")
    return containers, materialize(
        subcategories.join(containers, "container", "left_semi").distinct()
    )


def _get_memberships(wiki: Snapshot) -> DataFrame:
    return wiki.categorylinks.selectExpr("cl_from AS page_id", "cl_to AS subcategory")


def _get_categorized_articles(wiki: Snapshot, subcategories: DataFrame) -> DataFrame:
    memberships = keep_listed(
        _get_memberships(wiki), "subcategory", subcategories.select("subcategory")
    )
    return materialize(memberships.join(articles(wiki.page), "page_id", "left_semi"))


def _extract_category_features(wiki: Snapshot) -> DataFrame:
    return wiki.categorylinks.selectExpr(
        "cl_from AS page_id", "concat('category:', cl_to) AS clue"
    )


def _extract_link_features(wiki: Snapshot, page_ids: DataFrame) -> DataFrame:
    """Return incoming and outgoing link features for `page_ids`; may include other pages too."""
    filtered_links = bloom_filter(wiki.pagelinks, "pl_from", page_ids)
    outgoing = links_to(
        articles(wiki.page), wiki.linktarget, filtered_links, selective=False
    )
    incoming = links_to(
        bloom_filter(wiki.page, "page_id", page_ids), wiki.linktarget, wiki.pagelinks
    )
    neighbours = outgoing.union(incoming.select("dst", "src")).filter("src != dst")
    return neighbours.selectExpr("src AS page_id", "concat('page:', dst) AS clue")


def _compute_priors(labeled: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Return each ``container`` and ``subcategory`` with its share of the articles as ``prior``."""
    sizes = subcategories.join(
        prepare_for_skew_join(labeled.groupBy("subcategory").count()), "subcategory"
    )
    totals = prepare_for_skew_join(
        sizes.groupBy("container").agg(F.sum("count").alias("total"))
    )
    with_totals = sizes.join(totals, "container")
    return prepare_for_skew_join(
        with_totals.selectExpr("container", "subcategory", "count / total AS prior")
    )


def _get_largest_subcategories(priors: DataFrame) -> DataFrame:
    largest = expr("min_by(subcategory, (-prior, subcategory)) AS subcategory")
    return prepare_for_skew_join(priors.groupBy("container").agg(largest))


def _count_feature_occurrences(
    wiki: Snapshot, query_pairs: DataFrame, subcategories: DataFrame, labeled: DataFrame
) -> DataFrame:
    """Count the articles per feature and subcategory, restricted to `query_pairs`.

    `query_pairs` holds distinct (``container``, ``clue``) pairs. Counts are pre-aggregated by a
    grouping key (``witness``, usually a subcategory) so they aren't duplicated for each parent
    container. Only the groups shared by a container and a feature are expanded to subcategories.
    """
    subcategory_counts = prepare_for_skew_join(labeled.groupBy("page_id").count())
    group_key = (
        f"if(count > {POOLED_SUBCATEGORIES}, 'page:' || page_id, 'in:' || subcategory)"
    )
    examples = materialize(
        labeled.join(subcategory_counts, "page_id").withColumn(
            "witness", expr(group_key)
        )
    )
    page_groups = examples.select("page_id", "witness").distinct()
    category_features = _extract_category_features(wiki).join(
        prepare_for_skew_join(page_groups), "page_id"
    )
    page_id_features = page_groups.selectExpr("'page:' || page_id AS clue", "witness")
    features = bloom_filter(
        category_features.drop("page_id").union(page_id_features),
        "clue",
        query_pairs.select("clue"),
    )
    feature_counts = materialize(features.groupBy("clue", "witness").count())
    group_subcategories = materialize(
        examples.select("subcategory", "witness")
        .distinct()
        .join(subcategories, "subcategory")
    )
    container_groups = group_subcategories.select("container", "witness").distinct()
    return (
        shared_items(
            query_pairs, container_groups, feature_counts.select("clue", "witness")
        )
        .withColumnRenamed("item", "witness")
        .join(feature_counts, ["clue", "witness"])
        .join(group_subcategories, ["container", "witness"])
        .groupBy("container", "clue", "subcategory")
        .agg(F.sum("count").alias("count"))
    )


def _build_page_features(
    wiki: Snapshot, pages: DataFrame, subcategories: DataFrame
) -> DataFrame:
    """Return one row per page, container and feature (``clue``) for the given `pages`."""
    page_ids = pages.select("page_id")
    all_features = _extract_category_features(wiki).union(
        _extract_link_features(wiki, page_ids)
    )
    # Exclude membership of the container (the input) and of its subcategories (label leakage).
    excluded = subcategories.selectExpr(
        "container",
        "explode(array('category:' || container, 'category:' || subcategory)) AS clue",
    )
    features = prepare_for_skew_join(
        bloom_filter(all_features, "page_id", page_ids).distinct()
    )
    return pages.join(features, "page_id").join(
        excluded.distinct(), ["container", "clue"], "left_anti"
    )


def _predict_subcategories(
    wiki: Snapshot, pages: DataFrame, subcategories: DataFrame, labeled: DataFrame
) -> DataFrame:
    """Train on `labeled` and predict a subcategory for each page and container in `pages`."""
    priors = materialize(_compute_priors(labeled, subcategories))
    # Among subcategories with no supporting features, only the largest can rank first.
    fallbacks = materialize(
        pages.select(*PLACEMENT_KEY).join(
            _get_largest_subcategories(priors), "container"
        )
    )
    page_features = materialize(
        _build_page_features(wiki, fallbacks.select(*PLACEMENT_KEY), subcategories)
    )
    feature_key = ["container", "clue"]
    occurrences = materialize(
        _count_feature_occurrences(
            wiki, page_features.select(feature_key).distinct(), subcategories, labeled
        )
    )
    weights = occurrences.groupBy(feature_key).agg(
        expr(f"CAST(1 / (sum(count) + 1) AS {VOTE_TYPE}) AS share")
    )
    weighted_features = prepare_for_skew_join(
        page_features.join(prepare_for_skew_join(weights), feature_key)
    )
    feature_totals = weighted_features.groupBy(*PLACEMENT_KEY).agg(
        count("*").alias("voters"), F.sum("share").alias("undecided")
    )
    votes = weighted_features.join(occurrences, feature_key).selectExpr(
        *PLACEMENT_KEY, "subcategory", "count * share AS vote"
    )
    score_expr = "double(coalesce(votes, 0)) + prior * coalesce(undecided, 1)"
    top_prediction_expr = (
        "min(struct(-confidence, subcategory, confidence, clues)) AS winner"
    )
    return (
        votes.unionByName(fallbacks, allowMissingColumns=True)
        .groupBy(*PLACEMENT_KEY, "subcategory")
        .agg(F.sum("vote").alias("votes"), count("vote").alias("clues"))
        .join(prepare_for_skew_join(feature_totals), PLACEMENT_KEY, "left")
        .join(priors, ["container", "subcategory"])
        .withColumn(
            "confidence", expr(f"least(({score_expr}) / coalesce(voters, 1), 1D)")
        )
        .groupBy(*PLACEMENT_KEY)
        .agg(expr(top_prediction_expr))
        .select(
            *PLACEMENT_KEY, "winner.subcategory", "winner.confidence", "winner.clues"
        )
    )
