import math
import random
from collections import Counter
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import avg, col, expr

from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_sentence,
    words,
)
from wikiops.llm import hot_keys
from wikiops.llm.boosting import BoostingConfig, fit_trees
from wikiops.llm.jobs import URL_RULES, url_verdicts
from wikiops.llm.url_filter import (
    filter_urls,
    fit_url_model,
    label_by_content,
    label_by_host_words,
    url_features,
)

# All URLs are synthetic test data.
URL_RULE_CASES = {
    "http://Example.COM/en/a?x=/1#y": (
        "example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    "https://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "https://awww.example.com/en/": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "https://example.com?to=/en/": ("example.com", "", None, "allow"),
    "https://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "x\n://É.net/fr/\n://b.com/": ("É.net", "/fr/\n://b.com/", "net/fr/", "block"),
    "https://a.net/es": ("a.net", "/es", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def pages(spark, urls):
    return create_documents_df(spark, urls).withColumnRenamed("text", "url")


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(label_by_host_words(pages(spark, [])))


def test_longest_matching_rule_takes_precedence(spark, untrained):
    verdicts_df = filter_urls(pages(spark, URL_RULE_CASES), URL_RULES, untrained)
    assert collect_by_id(verdicts_df, "host", "path", "rule", "verdict") == dict(
        enumerate(URL_RULE_CASES.values())
    )


def test_rejects_malformed_rule(spark, untrained):
    with pytest.raises(ValueError, match="example.org"):
        filter_urls(pages(spark, []), {"example.org": "block"}, untrained)


def test_host_labeling_matches_whole_words_only(spark):
    urls = ["http://free-bets24.example/", "http://alphabets.example/casino"]
    assert dict(label_by_host_words(pages(spark, urls)).collect()) == dict(
        zip(urls, (True, False))
    )


def test_trees_learn_xor_feature_interaction(spark):
    grid_df = spark.range(900).selectExpr("id % 30 AS x", "id DIV 30 AS y")
    label = expr("(x > 9) != (y > 19)")
    model = fit_trees(grid_df, ["x", "y"], label, BoostingConfig(trees=2, depth=2))
    assert grid_df.filter((model.probability() > 0.5) != label).count() == 0


def test_model_generalizes_to_unseen_hosts(spark):
    rng, urls = random.Random(5), []
    for i in range(1200):
        name, *path = words(rng.randint(2, 4), i)
        url_variants = [
            f"{name}.example/{'/'.join(path)}",
            f"{name}{rng.getrandbits(30)}.example/{path[0]}",
            f"www.{name}.test/{path[0]}/{i}?page=2",
            f"{name}.test/{path[0]}?a=1&b=2&c=3&d={i}",
            f"{name}.test/{path[0]}.html",
            f"{name}.invalid/{'/'.join(path)}",
        ]
        urls.append(f"https://{url_variants[i % 6]}")
    labeled_df = pages(spark, urls).withColumn("blocked", expr("doc_id % 2 = 1"))
    model = fit_url_model(labeled_df.filter("doc_id % 5 > 0"))
    verdicts_df = filter_urls(labeled_df.filter("doc_id % 5 = 0"), {}, model)
    assert (
        verdicts_df.selectExpr("avg(int(blocked = (verdict = 'block')))").first()[0]
        > 0.97
    )


def test_rare_suffix_is_classified_by_its_own_labels(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    suffix = "CASE WHEN id < 30 THEN 'qx' WHEN id < 60 THEN 'qy' ELSE 'qz' END"
    labeled_df = spark.range(40_000).selectExpr(
        f"concat('https://site.', {suffix}) AS url", "id < 30 AS blocked"
    )
    model = fit_url_model(
        labeled_df, BoostingConfig(trees=6, depth=1, learning_rate=1.0)
    )
    urls = [f"https://site.{suffix}" for suffix in ("qx", "qy", "qz", "qw")]
    verdicts_df = filter_urls(pages(spark, urls), {}, model).select("doc_id", "verdict")
    assert sorted(verdicts_df.collect()) == [
        (0, "block"),
        (1, "allow"),
        (2, "allow"),
        (3, "allow"),
    ]


def test_job_classifies_every_page_without_python_udfs(spark, sample):
    verdicts_df = url_verdicts(spark, sample)
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "hashpartitioning" not in plan
    assert (
        verdicts_df.count() == spark.read.parquet(str(sample / "pages.parquet")).count()
    )
    folds = dict(
        verdicts_df.groupBy("host").agg(avg(col("held_out").cast("int"))).collect()
    )
    assert set(folds.values()) == {0, 1}


def test_job_trains_on_content_labels_to_block_unseen_hosts(spark, tmp_path):
    bodies = [
        f"<p>{generate_sentence(80, 1)}</p>",
        "<p>Buy</p>",
        f"<p>{generate_sentence(80, 2)}</p>",
        "$$$ win! " * 60,
    ]
    boilerplate = f"<head><title>{generate_sentence(60, 3)}</title></head><nav>{'a | ' * 30}</nav>&#33;"
    page_rows = [
        (
            n,
            f"https://{words(1, n)[0]}{f'-{n * 7919}' * (n % 2)}.test/a",
            boilerplate + bodies[n % 4],
        )
        for n in range(400)
    ]
    pages_df = spark.createDataFrame(
        page_rows, "page_id bigint, url string, html string"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")

    verdicts_df = url_verdicts(spark, tmp_path).filter("held_out")

    outcomes_df = verdicts_df.selectExpr("page_id % 2", "is_junk", "verdict").distinct()
    assert sorted(outcomes_df.collect()) == [(0, False, "allow"), (1, True, "block")]
    assert (
        label_by_content(spark.sql("SELECT string(NULL) AS html")).first().blocked
        is None
    )


@pytest.mark.parametrize("as_if_large", [False, True])
def test_rule_table_matches_compiled_rules(spark, untrained, monkeypatch, as_if_large):
    rules = URL_RULES | {
        f"site{n}.example.com/{'x' * (n % 9)}": "block" for n in range(5000)
    }
    if as_if_large:
        monkeypatch.setattr(hot_keys, "MAX_BROADCAST_ENTRIES", 0)
        monkeypatch.setattr(hot_keys, "MIN_ROWS_PER_SALT", 2)
        rules = spark.createDataFrame(
            list(rules.items()), "rule string, verdict string"
        )
    blocked_row = "a.site10.example.com", "/xy", "site10.example.com/x", "block"
    expected = URL_RULE_CASES | {"http://a.SITE10.example.com/xy": blocked_row}
    verdicts_df = filter_urls(pages(spark, expected), rules, untrained)
    assert collect_by_id(verdicts_df, "host", "path", "rule", "verdict") == dict(
        enumerate(expected.values())
    )


def test_model_separates_rare_very_long_urls_from_other_long_urls(spark):
    length_expr = (
        "CASE WHEN id < 12 THEN 3000 + id WHEN id < 24 THEN 1000 + id ELSE id % 300 END"
    )
    labeled_df = spark.range(5000).selectExpr(
        f"concat('https://a.test/', repeat('x', int({length_expr}))) AS url",
        "id < 12 AS blocked",
    )
    verdicts_df = filter_urls(
        labeled_df, {}, fit_url_model(labeled_df, BoostingConfig(trees=5, depth=1))
    )
    assert verdicts_df.filter("verdict = 'block' AND NOT blocked").count() == 0
    assert verdicts_df.filter("verdict = 'block'").count() == 12


def test_url_features_match_reference_implementation(spark):
    urls = [
        "https://My-1.a.test/x/22/é.html?a=1&&b=2#c&d",
        "ftp://b.test",
        "http://c.invalid/a.b/",
    ]
    labeled_df = pages(spark, urls).withColumn("blocked", expr("doc_id = 0"))
    features_df = url_features(
        labeled_df, fit_url_model(labeled_df, BoostingConfig(trees=0))
    )

    def compute_lexical_features(prefix, text):
        frequencies = [count / len(text) for count in Counter(text).values()]
        entropy = -sum(p * math.log2(p) for p in frequencies)
        digits = sum(map(str.isdigit, text))
        features = {
            "length": len(text),
            "digits": digits / len(text),
            "entropy": entropy,
        }
        return {f"{prefix}_{feature}": value for feature, value in features.items()}

    for row in features_df.collect():
        parts = urlsplit(row.url)
        host_labels = parts.hostname.split(".")
        suffix_count, blocked_count = (2, 1) if host_labels[-1] == "test" else (1, 0)
        expected = {
            **compute_lexical_features("url", row.url),
            **compute_lexical_features("host", parts.hostname),
            "path_length": len(parts.path),
            "host_depth": len(host_labels) - 1,
            "path_depth": parts.path.count("/"),
            "host_hyphens": parts.hostname.count("-"),
            "parameters": sum(map(bool, parts.query.split("&"))),
            "extension_length": len(parts.path.split("/")[-1].partition(".")[2]),
            "suffix_length": len(host_labels[-1]),
            "suffix_share": suffix_count / 3,
            "suffix_blocked": (blocked_count + 20 / 3) / (suffix_count + 20),
        }
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def reference_tree_outputs(rows, depth):
    """Fit an exact greedy tree to (features, gradient, hessian) rows; return each point's output."""

    def score_node(node_rows):
        return sum(row[1] for row in node_rows) ** 2 / (
            sum(row[2] for row in node_rows) + 1
        )

    thresholds = (
        {(feature, value) for row in rows for feature, value in enumerate(row[0])}
        if depth
        else ()
    )
    splits = [
        [[r for r in rows if (r[0][f] > v) == side] for side in (0, 1)]
        for f, v in thresholds
    ]
    best_split = max(
        splits, key=lambda children: sum(map(score_node, children)), default=[rows]
    )
    if sum(map(score_node, best_split)) > score_node(rows):
        return reference_tree_outputs(
            best_split[0], depth - 1
        ) | reference_tree_outputs(best_split[1], depth - 1)
    leaf_weight = -sum(row[1] for row in rows) / (sum(row[2] for row in rows) + 1)
    return {row[0]: leaf_weight / 2 for row in rows}


def test_trees_match_exact_greedy_reference(spark):
    rng = random.Random(7)
    points = [
        (rng.randrange(40) * 500.0, rng.randrange(-20, 20) / 997) for _ in range(300)
    ]
    examples = [
        (point, rng.random() < point[0] / 40_000 + 15 * abs(point[1]))
        for point in points
    ]
    positive_count = sum(label for _, label in examples)
    logits = dict.fromkeys(
        points, math.log((positive_count + 1) / (301 - positive_count))
    )
    for _ in range(3):
        probs = {point: 1 / (1 + math.exp(-logits[point])) for point in points}
        rows = [
            (x, probs[x] - label, probs[x] * (1 - probs[x])) for x, label in examples
        ]
        logits = {
            point: logits[point] + delta
            for point, delta in reference_tree_outputs(rows, 2).items()
        }

    train_df = spark.createDataFrame(
        [(*x, y) for x, y in examples], "a double, b double, y boolean"
    )
    model = fit_trees(train_df, ["a", "b"], col("y"), BoostingConfig(trees=3, depth=2))
    predictions = {
        (a, b): p
        for a, b, p in train_df.select("a", "b", model.probability()).collect()
    }
    assert predictions == pytest.approx(
        {x: 1 / (1 + math.exp(-logits[x])) for x in points}, abs=1e-4
    )
