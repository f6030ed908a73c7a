"""Round trips of money, against a plain search over every way on graphs made up for the tests."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerflow.operators import round_trips

FACT = "FILE_NAME string, LINE_NO int, STEP int, TYPE string, AMOUNT double, NAME_ORIG string, NAME_DEST string"
SENT = "transfer_id long, agent string, step int, receiver string, amount decimal(20,2)"


def made_up_payments(seed, accounts, busy):
    """Random payments; ``busy`` accounts take part in half of them. Some rows are unusable."""
    rng = random.Random(seed)
    names = [f"C{i}" for i in range(accounts)]
    pick = lambda: rng.choice(names[:busy] if busy and rng.random() < 0.35 else names)
    step = lambda: rng.choice([None, *range(1, 12), *range(1, 12)])
    rows = [("f", i, step(), rng.choice(["TRANSFER", "CASH_OUT", "CASH_OUT", "PAYMENT"]), rng.choice([5.0, 5.0, 5.0, 0.0, float("nan"), float("inf")]), pick(), rng.choice([pick(), pick(), pick(), None])) for i in range(200)]
    sent = [(i, pick(), step(), pick(), rng.choice([Decimal(1), Decimal(1), None])) for i in range(90)]
    return rows, sent


def expected_trips(rows, sent, most):
    usable = [r for r in rows if r[3] != "PAYMENT" and 0 < r[4] < float("inf")]
    out = defaultdict(set)
    for a, b, step in [(r[5], r[6], r[2]) for r in usable] + [(t[1], t[3], t[2]) for t in sent if t[4]]:
        if None not in (a, b, step) and a != b:
            out[a].add((b, step))

    def ends(way, step):
        for b, s in out[way[-1]]:
            if s >= step and b == way[0]:
                yield len(way), s
            elif s >= step and b not in way and len(way) < most:
                yield from ends([*way, b], s)

    found = []
    for f, line, step, _, _, a, b in usable:
        trips = list(ends([a, b], step)) if None not in (b, step) and a != b else []
        if trips:
            found.append((f, line, a, step, min(n for n, _ in trips), min(s for _, s in trips)))
    return sorted(found)


@pytest.mark.parametrize("seed,accounts,busy,most", [(2, 25, 0, 4), (2, 40, 2, 4), (2, 25, 1, 3), (2, 12, 0, 2)])
def test_round_trips_match_a_plain_search(spark, seed, accounts, busy, most):
    rows, sent = made_up_payments(seed, accounts, busy)
    got = round_trips.money_round_trips(spark.createDataFrame(rows, FACT), spark.createDataFrame(sent + sent[:5], SENT), most)
    want = expected_trips(rows, sent, most)
    assert sorted(map(tuple, got.collect())) == want and len({t[4] for t in want}) == most - 1


def test_both_plans_find_the_same_ways(spark):
    rows, sent = made_up_payments(6, 30, 2)
    pairs = spark.createDataFrame([(r[5], r[6], r[2]) for r in rows if None not in r and r[5] != r[6]], "a string, b string, step int")
    pairs = pairs.groupBy("a", "b").agg({"step": "collect_set"}).toDF("a", "b", "steps")
    starts = pairs.select("a", "b")

    def best(ways):
        """Of each payment and step, the shortest way back and the earliest end."""
        got = defaultdict(list)
        for a, b, hops, leaves, arrives in ways.collect():
            for step in range(1, leaves + 1):
                got[a, b, step].append((hops, arrives))
        return {k: (min(h for h, _ in v), min(s for _, s in v)) for k, v in got.items()}

    assert best(round_trips._from_both_ends(starts, pairs, 4)) == best(round_trips._backwards(starts, pairs, 4)) != {}


def test_no_payments_give_no_round_trips(spark):
    assert round_trips.money_round_trips(spark.createDataFrame([], FACT), spark.createDataFrame([], SENT)).isEmpty()
    with pytest.raises(ValueError):
        round_trips.money_round_trips(spark.createDataFrame([], FACT), spark.createDataFrame([], SENT), 5)
