"""Graph jobs against brute force on small made-up graphs; estimates within their bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from ledgerflow.operators import graph

FACT = "NAME_ORIG string, NAME_DEST string, TYPE string, AMOUNT double, STEP int, IS_FRAUD boolean"


def test_components_match_union_find(spark):
    # A made-up graph: a chain, a star around a hub, and a lone pair.
    rows = [("C5", "C3", "TRANSFER", 1.0, 1, False), ("C3", "C9", "CASH_OUT", 2.0, 1, False),
            ("C9", "C1", "TRANSFER", 3.0, 2, False), ("H", "A1", "CASH_OUT", 1.0, 1, False),
            ("A2", "H", "CASH_OUT", 1.0, 1, False), ("A3", "H", "CASH_OUT", 1.0, 1, False),
            ("P", "Q", "TRANSFER", 5.0, 1, False), ("X", "Y", "PAYMENT", 5.0, 1, False),
            ("Z", "W", "TRANSFER", 0.0, 1, False)]
    fact = spark.createDataFrame(rows, FACT)
    got = {r.ACCOUNT: (r.COMPONENT, r.COMPONENT_SIZE) for r in graph.connected_components(graph.transfer_edges(fact)).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b, t, amt, *_ in rows:
        if t in ("TRANSFER", "CASH_OUT") and amt > 0:
            parent[find(a)] = find(b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    assert got == want


def test_pagerank_matches_power_iteration(spark):
    rows = [("A", "B", "TRANSFER", 2.0, 1, False), ("A", "C", "TRANSFER", 1.0, 1, False),
            ("B", "C", "PAYMENT", 1.0, 1, False), ("C", "A", "CASH_OUT", 4.0, 1, False),
            ("C", "D", "TRANSFER", 1.0, 1, False), ("A", "B", "TRANSFER", 1.0, 2, False)]
    fact = spark.createDataFrame(rows, FACT)
    got = {r.ACCOUNT: r.RANK for r in graph.pagerank(graph.weighted_edges(fact)).collect()}
    nodes = sorted({x for r in rows for x in r[:2]})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, _, amt, *_ in rows:
        w[idx[a], idx[b]] += amt
    n = len(nodes)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        out = w.sum(axis=1)
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * w[i] / out[i]
        dangling = r[out == 0].sum()
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(new - r).sum() < 1e-12:
            break
        r = new
    for name in nodes:
        assert got[name] == pytest.approx(r[idx[name]], abs=1e-8)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_pagerank_ends_with_the_longest_path(spark):
    """A made-up chain of payments without a way back: ranks are final once they have passed along it."""
    edges = spark.createDataFrame([("A", "B", 1.0), ("B", "C", 2.0), ("C", "D", 1.0), ("E", "D", 3.0)], "src string, dst string, w double")
    got = {r.ACCOUNT: r.RANK for r in graph.pagerank(edges, max_iterations=4).collect()}
    scores = {"A": 1.0, "E": 1.0, "B": 1.85, "C": 1 + 0.85 * 1.85}
    scores["D"] = 1 + 0.85 * (scores["C"] + 1)
    assert got == pytest.approx({a: s / sum(scores.values()) for a, s in scores.items()})


def test_reach_respects_time_order(spark):
    rows = [("F", "A", "TRANSFER", 5.0, 10, True), ("A", "B", "TRANSFER", 5.0, 12, False),
            ("A", "C", "TRANSFER", 5.0, 9, False), ("B", "D", "CASH_OUT", 5.0, 13, False),
            ("D", "E", "TRANSFER", 5.0, 14, False), ("E", "G", "TRANSFER", 5.0, 15, False)]
    got = {r.ACCOUNT: (r.HOPS, r.FIRST_STEP) for r in graph.reach_within_hops(spark.createDataFrame(rows, FACT), 3).collect()}
    assert got == {"F": (0, 10), "A": (1, 10), "B": (2, 12), "D": (3, 13)}
