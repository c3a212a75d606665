"""Test frequent pairs, frequent itemsets and basket PageRank against brute-force enumeration."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.builders import (
    make_df,
    collect_operator_row_counts,
    collect_sorted_rows,
    make_star,
)
from tillstar.analytics.products import centrality
from tillstar.operators.baskets import Baskets
from tillstar.operators.centrality import _Graph, basket_pagerank

random = Random(1)
BASKET_SIZES = [1] * 10 + [2, 3, 4] * 20 + [6, 7, 9] * 4 + [14]
BASKET_ITEMS = [sorted(random.sample(range(22), size)) for size in BASKET_SIZES] + [
    [99],
    [100, 101],
]


def make_baskets(spark):
    """Build test baskets. Those over five lines count as large and are split into tiles of three."""
    lines = [
        (visit, item)
        for visit, items in enumerate(BASKET_ITEMS)
        for item in (*items, items[0])
    ]
    # Duplicate lines for a single product create a large basket with no edges.
    lines += [(BASKET_ITEMS.index([99]), 99)] * 5
    lines_df = make_df(spark, "visit int, product int", [*lines, (None, 1), (1, None)])
    return Baskets(lines_df, ["visit"], "product", small_basket=5, tile_size=3)


def count_itemsets(basket_items, sizes):
    return Counter(
        itemset
        for items in basket_items
        for n in sizes
        for itemset in combinations(items, n)
    )


def assert_matches_pagerank(scores, basket_items):
    pair_counts = count_itemsets(basket_items, [2])
    items = sorted({item for pair in pair_counts for item in pair})
    weights = np.array(
        [[pair_counts[a, b] + pair_counts[b, a] for a in items] for b in items]
    )
    coefficients = np.eye(len(items)) - 0.85 * weights / weights.sum(axis=0)
    expected_scores = np.linalg.solve(
        coefficients, np.full(len(items), 0.15 / len(items))
    )
    assert collect_sorted_rows(scores) == [
        (item, np.count_nonzero(row), pytest.approx(score, rel=1e-3))
        for item, row, score in zip(items, weights, expected_scores)
    ]


@pytest.fixture(scope="module")
def baskets(spark):
    return make_baskets(spark)


def test_baskets_and_items_are_counted_once(baskets):
    assert baskets.count == len(BASKET_ITEMS)
    expected = {
        item: count for (item,), count in count_itemsets(BASKET_ITEMS, [1]).items()
    }
    assert dict(baskets.item_counts.collect()) == expected


@pytest.mark.parametrize("min_count", [1, 4])
def test_frequent_pairs(baskets, min_count):
    counts = count_itemsets(BASKET_ITEMS, [2])
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_count
    )
    assert collect_sorted_rows(baskets.frequent_pairs(min_count)) == expected


def test_large_basket_shuffle_is_bounded_by_input_plus_output_rows(cluster):
    basket_items = [
        sorted(Random(visit).sample(range(3000), 400)) for visit in range(12)
    ]
    lines = [
        (visit, item) for visit, items in enumerate(basket_items) for item in items
    ]
    baskets = Baskets(
        make_df(cluster, "visit int, product int", lines), ["visit"], "product"
    )
    pairs_df = baskets.frequent_pairs(3)
    expected = sorted(
        (*pair, n) for pair, n in count_itemsets(basket_items, [2]).items() if n >= 3
    )
    assert max(count for _, count in collect_operator_row_counts(pairs_df)) <= len(
        lines
    ) + len(expected)
    assert collect_sorted_rows(pairs_df) == expected


def test_frequent_itemsets_of_any_size(baskets):
    expected = {
        itemset: n
        for itemset, n in count_itemsets(BASKET_ITEMS, range(2, 10)).items()
        if n >= 3
    }
    assert max(map(len, expected)) >= 4
    assert {
        tuple(items): count for items, count in baskets.frequent_sets(3).collect()
    } == expected


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_pagerank_matches_exact_solution(request, session):
    assert_matches_pagerank(
        basket_pagerank(make_baskets(request.getfixturevalue(session))), BASKET_ITEMS
    )


def test_pagerank_iteration_shuffles_node_rates_but_not_edges(cluster, monkeypatch):
    shuffle_row_counts = []
    original_inflows = _Graph.inflows

    def spy_inflows(graph, scores):
        operator_counts = collect_operator_row_counts(original_inflows(graph, scores))
        shuffle_row_counts.append(
            [count for name, count in operator_counts if name == "Exchange"]
        )
        return original_inflows(graph, scores)

    monkeypatch.setattr(_Graph, "inflows", spy_inflows)
    lines_df = make_df(
        cluster, "visit int, product int", [(1, item) for item in range(30)]
    )
    scores = basket_pagerank(Baskets(lines_df, ["visit"], "product"))
    assert shuffle_row_counts and all(counts == [30] for counts in shuffle_row_counts)
    assert_matches_pagerank(scores, [range(30)])


def test_splitting_hub_edges_preserves_pagerank(cluster, monkeypatch):
    monkeypatch.setattr("tillstar.operators.centrality._LINKS_PER_PART", 4)
    basket_items = [[0, item, item + 1] for item in range(1, 20)]
    lines = [
        (visit, item) for visit, items in enumerate(basket_items) for item in items
    ]
    baskets = Baskets(
        make_df(cluster, "visit int, product int", lines), ["visit"], "product"
    )
    get_cached_rdds = cluster.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    assert_matches_pagerank(basket_pagerank(baskets), basket_items)
    assert set(get_cached_rdds()) <= cached_before


def test_centrality_on_star_schema_with_only_small_baskets(spark):
    facts = [
        {"sale_customer_id": customer, "date_key": 20230101, "sale_product_id": product}
        for customer, products in enumerate(BASKET_ITEMS)
        for product in products
    ]
    assert_matches_pagerank(centrality(make_star(spark, facts)), BASKET_ITEMS)


def test_centrality_excludes_isolated_products(spark):
    visit = {"sale_customer_id": 1, "store_key": 1, "date_key": 20230101}
    overrides = [{}, {"sale_customer_id": 2}, {"store_key": 2}, {"date_key": 20230102}]
    overrides += [{"date_key": None}, {"sale_customer_id": None}] * 2
    facts = [
        visit | override | {"sale_product_id": n}
        for n, override in enumerate(overrides)
    ]
    assert centrality(make_star(spark, facts)).collect() == []
