"""Test connected components, PageRank and hop counts against reference implementations on small graphs."""

import random
from collections import Counter

import pytest

from airstate.functions import kernels
from airstate.operators import graph
from airstate.queries.network import ROUTE_COUNTS_SQL
from tests.support import assert_rows_equal, connect_duckdb, collect_tuples


def reference_components(edges: list[tuple]) -> list[tuple]:
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


def reference_page_rank(weights: dict[tuple, int], iterations: int = 20) -> dict:
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for (source, target), weight in weights.items():
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        scores = next_scores
    return scores


def reference_hop_counts(edges, start) -> dict:
    hops = dict.fromkeys(node for edge in edges for node in edge)
    frontier, depth = {start}, 0
    while frontier:
        hops.update(dict.fromkeys(frontier, depth))
        frontier = {
            target
            for source, target in edges
            if source in frontier and hops[target] is None
        }
        depth += 1
    return hops


def make_mixed_graph_edges() -> list[tuple]:
    rng = random.Random(5)
    chain_nodes = rng.sample(range(60), 60)
    star_edges = [(199, leaf) for leaf in range(100, 140)]
    random_edges = [
        (rng.randrange(200, 280), rng.randrange(200, 280)) for _ in range(50)
    ]
    return [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        *star_edges,
        *random_edges,
        (300, 300),
    ]


def test_connected_components_match_reference_implementation(spark):
    edges = [
        (f"n{source}", f"n{target}") for source, target in make_mixed_graph_edges()
    ]
    actual = graph.connected_components(
        spark.createDataFrame(edges, ["a", "b"]), "a", "b"
    )
    assert_rows_equal(actual, reference_components(edges))


def test_connected_components_converge_without_partition_local_shortcutting(
    spark, monkeypatch
):
    monkeypatch.setattr(kernels, "shortcut_links", lambda batches: batches)
    edges = make_mixed_graph_edges()
    actual = graph.connected_components(
        spark.createDataFrame(edges, ["a", "b"]), "a", "b"
    )
    assert_rows_equal(actual, reference_components(edges))


@pytest.mark.parametrize("length", [5, 12])
def test_hop_counts_follow_edge_direction_with_no_depth_limit(spark, length):
    edges = [(node, node + 1) for node in range(length)] + [
        (length, 2),
        (50, 0),
        (60, 61),
    ]
    start_df = spark.createDataFrame([(0,)], ["node"])
    actual = graph.hop_counts(
        spark.createDataFrame(edges, ["source", "target"]), start_df
    )
    assert_rows_equal(actual, reference_hop_counts(edges, 0).items())


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_hub_queries_match_reference_implementations(request, results, tables):
    input_dir = request.getfixturevalue(tables)
    with connect_duckdb(input_dir) as connection:
        routes = connection.sql(ROUTE_COUNTS_SQL).fetchall()
    weights = {
        (route[0:2], route[2:4]): route[4]
        for route in routes
        if route[0:2] != route[2:4]
    }
    departures = Counter(source for (source, _), n in weights.items() for _ in range(n))
    busiest_hub = min(departures, key=lambda node: (-departures[node], node))

    for name, expected in (
        ("rank_hubs", reference_page_rank(weights)),
        ("hops_from_busiest_hub", reference_hop_counts(weights, busiest_hub)),
    ):
        expected_rows = [(*node, value) for node, value in expected.items()]
        assert_rows_equal(collect_tuples(results.table(name, input_dir)), expected_rows)


@pytest.mark.parametrize("links_per_outlet", [graph.LINKS_PER_OUTLET, 2, 1])
def test_page_rank_redistributes_dangling_node_scores(
    spark, monkeypatch, links_per_outlet
):
    monkeypatch.setattr(graph, "LINKS_PER_OUTLET", links_per_outlet)
    weights = {(0, 1): 3, (0, 2): 1, (1, 2): 1, (3, 0): 2, (1, 4): 5}
    rows = [(*edge, weight) for edge, weight in weights.items()]
    scores = graph.page_rank(
        spark.createDataFrame(rows, ["source", "target", "weight"]), 3
    )
    assert_rows_equal(scores, reference_page_rank(weights, 3).items())
