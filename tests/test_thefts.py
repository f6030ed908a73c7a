"""Thefts in pieces and what agents pass on, against plain loops over made-up transfers."""

import random
from decimal import Decimal

from ledgerflow.operators import thefts

FACT = """FILE_NAME string, LINE_NO int, STEP int, TYPE string, AMOUNT double, NAME_ORIG string, NAME_DEST string,
          OLD_BALANCE_ORIG double, NEW_BALANCE_ORIG double, IS_FRAUD boolean, IS_FLAGGED_FRAUD boolean"""


def made_up_thefts(seed=5):
    """Balances that leave in pieces, some pieces stopped, some lines of other kinds in between."""
    rng, rows = random.Random(seed), []
    for file in ("a", "b"):
        for step in (3, 3, 4, None):
            for _ in range(6):
                left = rng.choice([0.0, 100.1, 300.3, float("inf"), None])
                for _ in range(rng.randrange(1, 4)):
                    now = left if left in (None, 0.0) else max(0.0, round(left - 100.1, 2)) if left < 1e9 else 5.0
                    kind = rng.choice(["TRANSFER"] * 5 + ["PAYMENT"])
                    rows.append((file, len(rows), step, kind, 100.1, "C1", "C2", left, now, rng.random() < 0.9, rng.choice([True, False, None])))
                    left = now
    return rows


def expected_thefts(rows):
    runs, last = [], {}
    for file, line, step, kind, _, _, _, old, new, fraud, stopped in rows:
        if kind != "TRANSFER" or not fraud or step is None or None in (old, new) or old == float("inf"):
            continue
        run = last.get((file, step))
        if run and old > 0 and run["new"] == old:
            run.update(new=new, n=run["n"] + 1, stopped=run["stopped"] + (stopped is True))
        else:
            last[file, step] = {"at": (file, line, step), "old": old, "new": new, "n": 1, "stopped": int(stopped is True)}
            runs.append(last[file, step])
    return sorted((*r["at"], r["old"], r["new"], round(r["old"] - r["new"], 2), r["n"], r["stopped"]) for r in runs)


def test_pieces_are_put_together_as_in_a_plain_loop(spark):
    rows = made_up_thefts()
    got = sorted(map(tuple, thefts.reassembled_thefts(spark.createDataFrame(rows, FACT).repartition(3)).collect()))
    assert got == expected_thefts(rows) and max(r[6] for r in got) > 1


def test_following_transfers_match_a_plain_search(spark):
    rng = random.Random(3)
    agents, receivers = ["A", "A ", "B", None], ["x", "y", "z", None]
    sent = [(rng.choice(agents), rng.choice([None, *range(60)]), rng.choice(receivers), rng.choice([None, Decimal("1.10"), Decimal("2.05")])) for _ in range(150)]
    sent += [("A", 2**31 - 1, "x", None), ("D", 5, None, None)]
    points = [(a, s) for a in ["A", "A ", "B", "C", "D", None] for s in [None, 2**31 - 2, *range(-3, 64, 2)]]
    want = []
    for agent, at in points:
        near = [t for t in sent if None not in (agent, at, t[1]) and t[0] == agent and at < t[1] <= at + 10]
        if None not in (agent, at):
            money = [t[3] for t in near if t[3] is not None]
            want.append((agent, at, len(near), sum(money) if money else None, len({t[2] for t in near} - {None}), min((t[1] for t in near), default=None)))
    transfers = spark.createDataFrame(sent, "agent string, step int, receiver string, amount decimal(20,2)")
    asked = spark.createDataFrame(points + points[:5], "AGENT string, STEP int")
    assert sorted(map(tuple, thefts.following_transfers(asked, transfers, hours=10).collect())) == sorted(want)


def test_stopped_transfers_start_no_chain_and_pairs_follow_line_order(spark):
    row = lambda line, kind, dest, stopped=False: ("f", line, 5, kind, 70.0, f"C{line}", dest, 70.0, 0.0, True, stopped)
    rows = [row(2, "TRANSFER", "C9"), row(3, "TRANSFER", "C9", True), row(4, "CASH_OUT", "A"), row(5, "TRANSFER", "C9", None), row(6, "CASH_OUT", None), row(7, "TRANSFER", "C9")]
    transfers = spark.createDataFrame([(1, "A", 6, "x", Decimal(1)), (1, "A", 6, "x", Decimal(1))], "transfer_id long, agent string, step int, receiver string, amount decimal(20,2)")
    got = thefts.fraud_pair_chains(spark.createDataFrame(rows, FACT), transfers).orderBy("LINE_NO").select("LINE_NO", "CASHED_OUT", "AGENT", "N_NEXT", "AMOUNT_NEXT")
    assert [tuple(r) for r in got.collect()] == [(2, True, "A", 1, Decimal(1)), (5, True, None, 0, None), (7, False, None, 0, None)]


def expected_traces(cash, sent):
    """Each transfer's share of stolen cash, from queues that transfers empty from the front."""
    queues, traced = {}, {}
    events = [(step, 0, file, line, agent, money, fraud, None) for file, line, step, agent, money, fraud in cash]
    events += [(step, 1, "", number, agent, money, None, receiver) for number, agent, step, receiver, money in set(sent)]
    for step, kind, _, number, agent, money, fraud, _ in sorted(e for e in events if None not in (e[0], e[4], e[5]) and e[5] > 0):
        queue = queues.setdefault(agent, [])
        if kind == 0:
            queue.append([money, fraud is True])
            continue
        while money and queue:
            part = min(money, queue[0][0])
            money, queue[0][0] = money - part, queue[0][0] - part
            if queue[0][1]:
                traced[number] = traced.get(number, 0) + part
            if not queue[0][0]:
                queue.pop(0)
    return traced


def test_stolen_cash_is_traced_as_by_plain_queues(spark):
    rng = random.Random(8)
    agents = ["A"] * 6 + ["B", "B ", None]
    cents = lambda: Decimal(rng.randrange(0, 900)) / 100
    cash = [(f"f{i % 3}", i, rng.choice([None, *range(1, 30)]), rng.choice(agents), cents(), rng.choice([True, False, False, None])) for i in range(300)]
    sent = [(i, rng.choice(agents), rng.choice([None, *range(1, 30)]), rng.choice(["x", "y"]), cents()) for i in range(200)]
    rows = [(f, n, step, "CASH_OUT", float(money), "C1", agent, 0.0, 0.0, fraud, False) for f, n, step, agent, money, fraud in cash]
    rows += [("f0", 900, 1, "CASH_OUT", float("inf"), "C1", "A", 0.0, 0.0, True, False), ("f0", 901, 1, "PAYMENT", 5.0, "C1", "A", 0.0, 0.0, True, False)]
    transfers = spark.createDataFrame(sent + sent[:9], "transfer_id long, agent string, step int, receiver string, amount decimal(20,2)")
    got = thefts.stolen_cash_traces(spark.createDataFrame(rows, FACT).repartition(3), transfers).collect()
    assert {r.TRANSFER_ID: r.STOLEN for r in got} == expected_traces(cash, sent) and len(got) > 40
    assert {(r.TRANSFER_ID, r.AGENT, r.STEP, r.RECEIVER, r.AMOUNT) for r in got} <= set(sent)
    assert thefts.stolen_cash_traces(spark.createDataFrame([], FACT), transfers).isEmpty()
