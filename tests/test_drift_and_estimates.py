"""Drift between days, and estimates from stored day summaries, on rows made up for the tests."""

import bisect
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.jobs.common import fact
from ledgerflow.operators import drift, estimates

FACT = """TRANS_ID string, FILE_DAY int, STEP int, TYPE string, AMOUNT double, NAME_ORIG string, OLD_BALANCE_ORIG double, NEW_BALANCE_ORIG double,
          NAME_DEST string, OLD_BALANCE_DEST double, NEW_BALANCE_DEST double, IS_FRAUD boolean, IS_FLAGGED_FRAUD boolean"""


def rows_of(spark, days):
    """Fact rows of made-up days, given as the amounts of their payments."""
    rows = [("x", day, 5, "PAYMENT", a, "C1", 10.0, 10.0, "M1", 0.0, 0.0, False, False) for day, amounts in days.items() for a in amounts]
    return spark.createDataFrame(rows, FACT)


def test_equal_days_do_not_drift_and_disjoint_ones_drift_fully(spark):
    days = {1: [5.0, 500.0], 24: [5.0, 500.0, None, float("nan")], 25: [5.0, 500.0] * 4 + [None, float("nan")] * 2, 26: [5e6, float("inf")], 27: [5.0, 5e6]}
    got = {(r.DAY, r.FEATURE): (r.N_ROWS, round(r.DRIFT, 6)) for r in drift.feature_drift(rows_of(spark, days)).collect()}
    assert got[25, "LOG_AMOUNT"] == (12, 0.0) and got[26, "LOG_AMOUNT"] == (2, 1.0)
    assert got[27, "LOG_AMOUNT"] == (2, round((abs(1 / 2 - 1 / 3) + 1 / 2 + 1 / 3 + 1 / 6 + 1 / 6) / 2, 6))
    assert got[25, "HOUR"] == (12, 0.0) and {d for d, _ in got} == {25, 26, 27}


def test_without_training_days_there_is_no_drift_to_tell(spark):
    got = drift.feature_drift(rows_of(spark, {25: [1.0], 40: [1.0]})).collect()
    assert {(r.DAY, r.DRIFT) for r in got} == {(25, None)}


@pytest.mark.parametrize("source", ["feed", "made up"])
def test_ranges_are_estimated_within_their_bounds(spark, data_root, source):
    if source == "feed":
        rows = fact(spark, f"{data_root}/sf0.1").withColumn("DAY", F.ceil(F.col("STEP") / 24)).where("DAY BETWEEN 1 AND 6")
    else:  # a day without amounts, one with few, one missing, one amount that fills half a day
        rng = random.Random(1)
        data = [(1, f"C{i}", "C0", None) for i in range(9)] + [(2, None, "C1", 5.0), (2, "C1", None, float("inf"))]
        data += [(4, f"C{i}", "M", rng.choice([7.0, rng.random()])) for i in range(30_000)]
        rows = spark.createDataFrame(data, "DAY int, NAME_ORIG string, NAME_DEST string, AMOUNT double")
    summaries = estimates.day_summaries(rows, "DAY")
    got = {(r.FIRST_DAY, r.LAST_DAY): r for r in estimates.range_estimates(summaries, 1, 6).collect()}
    assert len(got) == 21
    data = rows.select("DAY", "NAME_ORIG", "NAME_DEST", "AMOUNT").collect()
    for (first, last), r in got.items():
        own = [x for x in data if first <= x.DAY <= last]
        accounts = {a for x in own for a in (x.NAME_ORIG, x.NAME_DEST)} - {None}
        amounts = sorted(x.AMOUNT for x in own if x.AMOUNT is not None and abs(x.AMOUNT) < float("inf"))
        assert r.N_ROWS == len(own) and abs(r.N_ACCOUNTS - len(accounts)) <= 0.05 * len(accounts)
        for q, value in ((0.5, r.P50), (0.99, r.P99)):
            if not amounts:
                assert value is None
                continue
            low, high = bisect.bisect_left(amounts, value) + 1, bisect.bisect_right(amounts, value)
            slack = max(1, 0.01 * len(amounts))
            assert low <= high and low - slack <= q * len(amounts) <= high + slack


def test_summaries_are_small_whatever_the_day(spark):
    day = spark.range(300_000).selectExpr("1 AS DAY", "concat('C', id) AS NAME_ORIG", "'M' AS NAME_DEST", "rand(1) AS AMOUNT")
    row = estimates.day_summaries(day, "DAY").first()
    assert sum(len(row[c]) for c in ("SENDERS", "RECEIVERS", "AMOUNTS")) < 100_000
