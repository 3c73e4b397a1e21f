"""Graph and approximate queries against brute-force answers computed in plain Python."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.operators import approx, categories, graph
from bazaar.operators.categories import lines_with_category
from bazaar.sources import load_dataset
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(spark, request):
    return load_dataset(spark, os.path.join(data_root(), request.param))


def test_components_match_union_find(tables):
    t = tables
    edges = [tuple(r) for r in graph.buyer_seller_edges(t.customers, t.orders, t.items).collect()]
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for person, seller in edges:
        parent[find(("p", person))] = find(("s", seller))
    members: dict = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    expected = {}
    for group in members.values():
        label = min(n[1] for n in group if n[0] == "s")
        for kind, node_id in group:
            expected[("person" if kind == "p" else "seller", node_id)] = (label, len(group))
    got = {(r.node_type, r.node_id): (r.component_id, r.component_size)
           for r in graph.buyer_seller_components(t.customers, t.orders, t.items).collect()}
    assert got == expected


def test_pagerank_solves_the_linear_system(tables):
    t = tables
    pairs = [tuple(r) for r in categories.category_pairs_bought_together(t.items, t.products, t.categories).collect()]
    nodes = sorted({a for a, _, _ in pairs} | {b for _, b, _ in pairs})
    index = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, k in pairs:
        w[index[a], index[b]] += k
        w[index[b], index[a]] += k
    transition = (w / w.sum(axis=1, keepdims=True)).T
    exact = np.linalg.solve(np.eye(n) - 0.85 * transition, np.full(n, 0.15 / n))
    got = {r.category: (r.pagerank, r.degree)
           for r in graph.category_copurchase_pagerank(t.items, t.products, t.categories).collect()}
    assert set(got) == set(nodes)
    for c in nodes:
        assert math.isclose(got[c][0], exact[index[c]], rel_tol=1e-8)
        assert got[c][1] == int((w[index[c]] > 0).sum())
    assert math.isclose(sum(v for v, _ in got.values()), 1.0, rel_tol=1e-9)


def test_quantiles_within_rank_error(tables):
    t = tables
    prices = {}
    for r in lines_with_category(t.items, t.products, t.categories, "price").filter(F.col("price").isNotNull()).collect():
        prices.setdefault(r.category, []).append(r.price)
    for r in approx.approx_price_quantiles_by_category(t.items, t.products, t.categories).collect():
        values = sorted(prices[r.category])
        n = len(values)
        assert r.num_items == n
        assert r.p50 <= r.p90 <= r.p99
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_distinct_people_and_frequent_products(tables):
    t = tables
    people = {}
    for r in t.customers.select("customer_state", "customer_unique_id").collect():
        people.setdefault(r.customer_state, set()).add(r.customer_unique_id)
    for r in approx.approx_distinct_customers_by_state(t.customers).collect():
        exact = len(people[r.customer_state] - {None})
        assert abs(r.approx_customers - exact) <= math.ceil(0.02 * exact)
    counts = {}
    rows = t.items.select("product_id").collect()
    for r in rows:
        counts[r.product_id] = counts.get(r.product_id, 0) + 1
    n = len(rows)
    got = {r.product_id: r.approx_rows for r in approx.approx_top_products_by_item_rows(t.items).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.005 * n and abs(c - counts[p]) <= 0.001 * n for p, c in got.items())
