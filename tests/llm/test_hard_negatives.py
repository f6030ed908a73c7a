import math
import random

import numpy as np
import pytest
from corpus import in_order

from ledgerflow.llm import hard_negatives as hard

ROW = "vec_id long, label int, embedding array<double>"


def test_products_are_exact_for_any_shape_and_size():
    rng = np.random.default_rng(1)
    for m, k, n in [(1, 1, 1), (33, 70, 41), (130, 64, 67), (40, 0, 50), (65, 129, 33)]:
        for most in (300, 2**40):
            a, b = rng.integers(-most, most, (m, k)), rng.integers(-most, most, (k, n))
            exact = a.astype(object) @ b.astype(object) if k else np.zeros((m, n), object)
            wrapped = np.array([[(int(x) + 2**63) % 2**64 - 2**63 for x in r] for r in exact], np.int64)
            assert (hard.product(a, b) == wrapped).all(), (m, k, n, most)


def brute_force(rows, every, positives, negatives, low, high):
    """Scores every anchor against every row in plain Python."""
    usable = {i: (l, [math.floor(256 * x) for x in v]) for i, l, v in rows if None not in (i, l, v) and all(x is not None and math.isfinite(x) for x in v)}
    for a, (label, v) in usable.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, l) for i, (l, w) in usable.items() if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and low * -p <= 100 * -s[0] <= high * -p][:negatives]
            yield from ((a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(near, 1))


def vectors(n, size, seed=4):
    rng = random.Random(seed)
    rows = [(i, rng.randrange(3), [rng.gauss(0.2, 0.4) for _ in range(size)]) for i in range(n)]
    same = [(n + i, i % 3, rows[5][2]) for i in range(12)]  # equal vectors, so equal scores
    odd = [(None, 1, [1.0]), (900, None, [1.0]), (901, 1, None), (902, 1, [None, 1.0]), (903, 1, [math.nan]), (904, 1, [math.inf]), (905, 1, [])]
    return rows + same + odd + [(910, 1, [0.5, 0.5]), (920, 2, [-1e3] * size)]


@pytest.mark.parametrize("every,block", [(10, 8192), (5, 7)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, every, block):
    monkeypatch.setattr(hard, "BLOCK", block)
    rows = vectors(120, 40)
    df = spark.createDataFrame(rows + rows[:9], ROW).selectExpr("*", "'x' AS slot", "1 AS score").repartition(5)
    got = in_order(hard.hard_negatives(df, every, 3, 4), "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    assert got == sorted(brute_force(rows, every, 3, 4, 30, 90), key=repr) and len(got) > 50


def test_tables_without_usable_rows_give_nothing(spark):
    for rows in ([], [(None, None, None)], [(7, 1, [1.0])], [(100, 1, [1.0])]):
        assert hard.hard_negatives(spark.createDataFrame(rows, ROW)).count() == 0
