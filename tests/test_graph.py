"""Test the graph algorithms against in-memory reference implementations."""

import random
from itertools import pairwise

import pytest

from tests.results import rows, run_reference_sql, count_rows
from wikiops.operators.graph import pagerank as pagerank_module
from wikiops.operators.graph import search
from wikiops.operators.graph.components import connected_components, cyclic_components
from wikiops.operators.graph.reach import compute_reachability as graph_reach
from wikiops.operators.graph.rollup import sum_over_reach
from wikiops.plans.links.connectivity import article_link_rank
from wikiops.scratch import materialize


def table(spark, data, schema="src long, dst long"):
    return materialize(spark.createDataFrame(list(data), schema).coalesce(1))


def random_edges(seed, num_nodes, num_samples):
    rng = random.Random(seed)
    return {
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_samples)
    }


def find_reachable_nodes(edges, root):
    distances, frontier, distance = {root: 0}, {root}, 0
    while frontier := {
        dst for src, dst in edges if src in frontier and dst not in distances
    }:
        distance += 1
        distances |= dict.fromkeys(frontier, distance)
    return distances


def test_shortest_distances_use_nearest_source(spark, monkeypatch):
    monkeypatch.setattr(search, "MAX_OPEN_LEVELS", 3)
    edges = random_edges(1, 30, 70) | set(pairwise(range(100, 109))) | {(108, 101)}
    roots = [0, 5, 100, 999]

    result_df = search.shortest_distances(
        table(spark, edges), table(spark, zip(roots), "root long")
    )

    distances = find_reachable_nodes(edges | {(-1, root) for root in roots}, -1)
    assert rows(result_df) == sorted(
        (node, hops - 1) for node, hops in distances.items() if hops
    )


def test_reachability_with_more_roots_than_fit_in_one_bitmask(spark):
    edges = random_edges(2, 150, 260)
    roots = [*range(0, 150, 2), 999]

    result = graph_reach(table(spark, edges), table(spark, zip(roots), "root long"))

    classes = dict(rows(result.classes))
    closure = set(rows(result.closure))
    root_rows = rows(result.roots, "root", "class", "depth")
    assert [root for root, _, _ in root_rows] == roots
    for root, root_class, depth in root_rows:
        expected = find_reachable_nodes(edges, root)
        assert {
            node for node in classes if (root_class, classes[node]) in closure
        } == set(expected)
        assert depth == max(expected.values())


def test_strongly_connected_roots_avoid_quadratic_storage(spark, saved_tables):
    num_nodes = 1000
    edges = [edge for node in range(1, num_nodes) for edge in ((0, node), (node, 0))]

    result = graph_reach(table(spark, edges), spark.range(num_nodes))

    assert result.closure.count() == 1
    assert rows(result.roots.groupBy("depth").count()) == [(1, 1), (2, num_nodes - 1)]
    assert max(count for _, count in saved_tables) < num_nodes * num_nodes / 50


def test_follow_chains_handles_long_chains_dead_ends_and_cycles(spark):
    chain = [(n, n + 1, n == 299) for n in range(300)]
    dead_end = [(400, 401, False), (401, None, True)]
    cycles = [
        (500, 500, False),
        (600, 601, False),
        (601, 602, False),
        (602, 601, False),
    ]
    steps_df = table(
        spark, chain + dead_end + cycles, "node long, next long, ended boolean"
    )

    result_df = search.follow_chains(steps_df)

    endpoints = rows(result_df.filter("ended"), "node", "next", "hops")
    assert endpoints == [(n, 300, 300 - n) for n in range(300)] + [
        (400, None, 2),
        (401, None, 1),
    ]
    assert rows(result_df.filter("NOT ended"), "node") == [
        (500,),
        (600,),
        (601,),
        (602,),
    ]


def test_connected_components_with_long_path_and_hub(spark):
    path = set(pairwise(range(100, 400)))
    star = {(n, 400) for n in range(401, 450)}
    edges = random_edges(2, 100, 60) | path | star
    undirected_edges = edges | {(dst, src) for src, dst in edges}
    expected = {}
    for node in range(455):
        if node not in expected:
            members = find_reachable_nodes(undirected_edges, node)
            expected |= {
                member: (member, node, len(members), node == 100) for member in members
            }

    components_df = connected_components(spark.range(455), table(spark, edges))

    assert rows(components_df) == sorted(expected.values())


def test_cyclic_components_with_long_cycle_and_bridges(spark):
    ring = {*pairwise(range(100, 160)), (159, 100)}
    bridged = {
        (200, 201),
        (201, 200),
        (201, 202),
        (202, 203),
        (203, 204),
        (204, 204),
        (100, 200),
    }
    edges = random_edges(3, 60, 85) | ring | bridged
    reachable = {src: find_reachable_nodes(edges, src) for src, _ in edges}
    expected = []
    for node in sorted(reachable):
        component = [
            other for other in reachable[node] if node in reachable.get(other, ())
        ]
        if len(component) > 1 or (node, node) in edges:
            expected.append((node, min(component), len(component)))

    assert rows(cyclic_components(table(spark, edges))) == expected


def test_rollup_counts_each_member_once_per_root(spark):
    reachable = random_edges(4, 8, 25)
    members = {(n % 10, m) for n, m in random_edges(5, 40, 60)}
    by_root = {
        root: {m for n, m in members if (root, n) in reachable} for root, _ in reachable
    }

    sums_df = sum_over_reach(
        table(spark, reachable, "root long, node long"),
        table(
            spark,
            [(n, m, m * m) for n, m in members],
            "node long, member long, weight long",
        ),
        ["weight"],
    )

    expected = {
        root: sum(m * m for m in by_root[root]) for root in by_root if by_root[root]
    }
    assert rows(sums_df) == sorted(expected.items())


def test_article_rank_matches_reference_power_iteration(spark, awkward, monkeypatch):
    monkeypatch.setattr(pagerank_module, "LINKS_PER_ROW", 2)
    monkeypatch.setattr(pagerank_module, "LINKS_PER_PARTITION", 3)
    tagged = {
        page: tag for page, _, tag in count_rows(run_reference_sql(awkward, "articles"))
    }
    edges = list(count_rows(run_reference_sql(awkward, "article_links")))
    targets = {
        page: [dst for src, dst in edges if src == page] or tagged for page in tagged
    }
    scores = dict.fromkeys(tagged, 1.0)
    for _ in range(20):
        previous_scores = scores
        scores = dict.fromkeys(tagged, 0.15)
        for page, outlinks in targets.items():
            for target in outlinks:
                scores[target] += 0.85 * previous_scores[page] / len(outlinks)

    ranked_df = article_link_rank(spark, awkward)

    assert dict(rows(ranked_df, "page_id", "score")) == pytest.approx(scores, abs=1e-8)
    assert dict(rows(ranked_df, "page_id", "tagged")) == tagged


def test_unlinked_articles_keep_average_rank(spark, wiki):
    pages = [wiki.page("A"), wiki.page("B")]
    wiki.link(pages[0], pages[0])
    ranked_df = article_link_rank(spark, wiki.write(), iterations=2)
    assert rows(ranked_df) == [(page, 1.0, False) for page in pages]
