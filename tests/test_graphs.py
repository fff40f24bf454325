"""Tests that compare the graph jobs with pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from stockroom.operators import graphs
from stockroom.plans.baskets.popularity import product_rank
from stockroom.plans.history.recall import batch_recall_trace
from stockroom.sql import expand_sql_template
from tests.support import assert_rows_equal, query, rows_of, make_df


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(1000), 1000)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(2001, 2100)),
        (3000, 3001),
        (3001, 3002),
        (3002, 3000),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in rows_of(
        graphs.connected_components(make_df(spark, "a int, b int", edges))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(chain),
        set(range(2000, 2100)),
        {3000, 3001, 3002},
    ]


def test_bfs_traverses_full_chain_and_breaks_ties_by_smallest_source(spark):
    chain = [(node, group) for group in range(8) for node in (group, group + 1)]
    memberships = make_df(
        spark,
        "node int, group int",
        [*chain, (9, 8), (4, 8), (50, 50), (51, 50), (60, 60)],
    )
    visited = graphs.breadth_first_search(
        make_df(spark, "node int", [(8,), (0,), (60,)]), memberships
    )
    expected_chain_rows = [
        (node, min(node, 8 - node), 0 if node <= 4 else 8) for node in range(9)
    ]
    assert rows_of(visited) == [*expected_chain_rows, (9, 5, 0), (60, 0, 60)]


@pytest.mark.parametrize("tables", ["shop", "awkward_shop"])
def test_recall_trace_matches_reference_bfs(request, spark, tables):
    dataset_dir = request.getfixturevalue(tables)
    sql = """WITH {{feed_reports}}
        SELECT batch_number, inventory_id, damaged_stock FROM reports WHERE batch_number <> ''"""
    records, batches, frontier = defaultdict(set), defaultdict(set), {}
    for batch, record, damaged in rows_of(query(dataset_dir, expand_sql_template(sql))):
        records[batch].add(record)
        batches[record].add(batch)
        if damaged >= 25:
            frontier[batch] = batch
    visited, hops = {}, 0
    while frontier:
        visited |= {
            batch: (batch, hops, source, len(records[batch]))
            for batch, source in frontier.items()
        }
        candidates = [
            (s, adj)
            for b, s in frontier.items()
            for r in records[b]
            for adj in batches[r] - visited.keys()
        ]
        frontier, hops = {
            adj: source for source, adj in sorted(candidates, reverse=True)
        }, hops + 1
    assert rows_of(batch_recall_trace(spark, dataset_dir)) == sorted(visited.values())


def test_product_rank_matches_twenty_power_iterations(
    sliced_spark, awkward_shop, monkeypatch
):
    monkeypatch.setattr(graphs, "LINKS_PER_TASK", 4)
    sql = "WITH {{distinct_adds}} SELECT cart_id, added_at, add_id, product_id FROM adds WHERE product_id <> ''"
    adds = rows_of(query(awkward_shop, expand_sql_template(sql)))
    edges = Counter(
        (a[3], b[3]) for a, b in pairwise(adds) if a[0] == b[0] and a[3] != b[3]
    )
    scores = reference_pagerank({add[3] for add in adds}, edges, 20)
    in_weights = {
        product: sum(n for (_, target), n in edges.items() if target == product)
        for product in scores
    }
    expected = sorted(
        (product, score, in_weights[product]) for product, score in scores.items()
    )
    assert_rows_equal(rows_of(product_rank(sliced_spark, awkward_shop)), expected)


@pytest.mark.parametrize(
    "links", [{}, {("a", "b"): 3, ("a", "c"): 1, ("b", "c"): 1, ("d", "a"): 2}]
)
def test_page_rank_redistributes_dangling_node_scores_uniformly(spark, links):
    nodes = make_df(spark, "node string", [(node,) for node in "abcde"])
    edges = make_df(
        spark,
        "source string, target string, weight bigint",
        [(*pair, n) for pair, n in links.items()],
    )
    expected = sorted(reference_pagerank(set("abcde"), links, 3).items())
    assert_rows_equal(rows_of(graphs.page_rank(nodes, edges, 3, 0.85)), expected)


def reference_pagerank(nodes: set, edges: dict, iterations: int) -> dict:
    out_weights = {
        node: sum(n for (source, _), n in edges.items() if source == node)
        for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for (source, target), weight in edges.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores
