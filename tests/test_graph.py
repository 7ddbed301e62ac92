"""Graph jobs against brute-force answers computed in plain Python and numpy."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np

from paymart import schemas
from paymart.operators import graph
from paymart.sources import tables


def _union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {v: find(v) for v in vertices}
    members = {}
    for v, c in comp.items():
        members.setdefault(c, []).append(v)
    return {v: (min(members[c]), len(members[c])) for v, c in comp.items()}


def _payments(spark, pairs):
    """Made-up transfers between account numbers, one operation each."""
    t = dt.datetime(2025, 3, 1)
    return spark.createDataFrame(
        [(f"op{i}", a, b, Decimal(410), "x", "done", "t", 1, t) for i, (a, b) in enumerate(pairs)],
        schemas.TRANSACTIONS)


def test_components_on_a_chain_and_isolated_accounts(spark):
    # a long chain, a self transfer, an account only paired with a non-positive one
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, 100), (200, -1), (300, 301), (None, 5)]
    got = {r[0]: (r[1], r[2]) for r in graph.connected_components(_payments(spark, pairs))
           .collect()}
    assert got[40] == (1, 40) and got[17] == (1, 40)
    assert got[100] == (100, 1) and got[200] == (200, 1)
    assert got[301] == (300, 2) and got[5] == (1, 40)


def test_components_match_union_find(spark, small_dir):
    payments = tables.payments(spark, small_dir)
    rows = payments.select("account_number_from", "account_number_to").collect()
    vertices = {v for r in rows for v in r if v is not None and v > 0}
    edges = [(a, b) for a, b in rows if a is not None and b is not None and a > 0 and b > 0]
    expected = _union_find(vertices, edges)
    got = {r[0]: (r[1], r[2]) for r in graph.connected_components(payments).collect()}
    assert got == expected


def test_pagerank_matches_exact_solution(spark, small_dir):
    payments = tables.payments(spark, small_dir)
    rows = (payments.where("account_number_from > 0 AND account_number_to > 0 "
                           "AND account_number_from <> account_number_to "
                           "AND operation_id IS NOT NULL")
            .select("account_number_from", "account_number_to", "operation_id")
            .distinct().collect())
    weights = {}
    for a, b, _ in rows:
        weights[(a, b)] = weights.get((a, b), 0) + 1
    nodes = sorted({v for k in weights for v in k})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for (a, b), w in weights.items():
        m[idx[b], idx[a]] += w
        out[idx[a]] += w
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    m[:, dangling] = 1.0 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = {r[0]: r[1] for r in graph.pagerank(payments).collect()}
    assert len(got) == n
    for v, i in idx.items():
        assert abs(got[v] - exact[i]) <= 1e-4 * exact[i]
    assert abs(sum(got.values()) - 1.0) < 1e-6


def _chain(order):
    return list(zip(order, order[1:]))


def test_components_of_chains_in_any_order_take_few_rounds(spark, caplog):
    n = 150
    shuffled = [int(x) for x in np.random.default_rng(5).permutation(1000) + 1000]
    edges = _chain([1, *range(n, 1, -1)]) + _chain(shuffled)
    df = spark.createDataFrame(edges, "src long, dst long")
    with caplog.at_level("INFO", logger="paymart.operators.graph"):
        rows = graph.component_roots(df).collect()
    assert len(caplog.records) < 20
    roots = {r.v: r.root for r in rows}
    assert len(roots) == n + 1000
    assert len({roots[v] for v in range(1, n + 1)}) == 1
    assert len({roots[v] for v in shuffled}) == 1 and roots[1] != roots[1000]


def test_components_of_no_edges_are_empty(spark):
    df = spark.createDataFrame([(3, 3)], "src long, dst long")
    assert graph.component_roots(df).collect() == []


def test_components_of_a_hub_take_few_rounds_and_keep_a_real_size(spark, caplog):
    edges = [(1, i) for i in range(2, 2000)] + _chain(range(5000, 5300))
    df = spark.createDataFrame(edges, "src long, dst long")
    with caplog.at_level("INFO", logger="paymart.operators.graph"):
        roots = graph.component_roots(df)
    assert len(caplog.records) < 8
    assert roots.select("root").distinct().count() == 2
    # the planner's estimate is that of the rows, not a product over all rounds
    assert int(str(roots._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 10**6


def test_a_pagerank_round_moves_ranks_but_no_edges(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_PART", 1)
    w = spark.createDataFrame([(1, 2, 3), (1, 3, 1), (2, 3, 2)], "src long, dst long, w long")
    ranks = spark.createDataFrame([(1, 4, 0.4), (2, 2, 0.2), (3, None, 0.4)],
                                  "v long, out_w long, rank double")
    edges = graph.spread_by_sender(w)
    flow = graph.inflow(edges, ranks)
    moves = [df._jdf.queryExecution().executedPlan().toString().count("Exchange ")
             for df in (edges, flow)]
    assert moves[1] - moves[0] == 2  # the ranks and the sums
    got = {r.v: r.inflow for r in flow.collect()}
    edges.unpersist()
    assert abs(got[2] - 0.3) < 1e-12 and abs(got[3] - 0.3) < 1e-12
