"""Features and checks on a few made-up rows with results worked out by hand."""

import datetime as dt

import pytest

from ledgerflow.operators import  quality, summaries

FACT = """TRANS_ID string, STEP int, TYPE string, AMOUNT double, NAME_ORIG string, OLD_BALANCE_ORIG double,
    NEW_BALANCE_ORIG double, NAME_DEST string, OLD_BALANCE_DEST double, NEW_BALANCE_DEST double, IS_FRAUD boolean,
    IS_FLAGGED_FRAUD boolean, INGESTION_TIMESTAMP timestamp, FILE_NAME string, LINE_NO int, FILE_DAY int"""


@pytest.fixture(scope="module")
def fact(spark):
    # Made-up rows: an emptied account and its cash-out, a payment, a broken amount, a late line.
    now = dt.datetime(2025, 1, 1)
    rows = [
        ("a", 1, "TRANSFER", 50.0, "C1", 50.0, 0.0, "C2", 0.0, 0.0, True, False, now, "f1", 2, 1),
        ("b", 1, "CASH_OUT", 50.0, "C2", 50.0, 0.0, "C3", 10.0, 60.0, True, False, now, "f1", 3, 1),
        ("c", 26, "PAYMENT", 5.0, "C4", 9.0, 3.5, "M1", 0.0, 0.0, False, False, now, "f1", 4, 2),
        ("d", 27, "PAYMENT", None, "C4", 3.5, 3.5, "M1", 0.0, 0.0, False, False, now, "f1", 5, 2),
        ("e", 2, None, -4.0, "C4", 1.0, 5.0, "M1", None, 0.0, None, False, now, "f2", 2, 3),
        ("e", 2, None, -4.0, "C4", 1.0, 5.0, "M1", None, 0.0, None, False, now, "f2", 3, 3),
        ("c", 26, "PAYMENT", 5.0, "C7", 9.0, 4.0, "M1", 0.0, 0.0, False, False, now, "f2", 4, 3),
    ]
    return spark.createDataFrame(rows, FACT)


def test_collisions_tell_replays_from_clashes(fact):
    got = {r.TRANS_ID: (r.N_ROWS, r.N_PAYLOADS, r.KIND) for r in quality.trans_id_collisions(fact).collect()}
    assert got == {"e": (2, 1, "replay"), "c": (2, 2, "collision")}


def test_missing_days_are_listed_or_not(spark):
    lines = spark.createDataFrame([("mm_00001_day01.csv",), ("mm_00002_day02.csv",)], "file_name string")
    log = spark.createDataFrame([("mm_00001_day02.csv", 1)], "file_name string, source_id long")
    got = sorted(tuple(r) for r in quality.missing_days(lines, log, 1, 2).collect())
    assert got == [(1, 2, True), (2, 1, False)]


def test_late_lines_restate_only_their_own_days(fact):
    parts = summaries.day_totals(fact)
    on_time = parts.where("NOT LATE").select("EVENT_DAY", "N")
    late = parts.where("LATE").select("EVENT_DAY", "N")
    assert {tuple(r) for r in on_time.collect()} == {(1, 2), (2, 2)}
    assert {tuple(r) for r in summaries.restate_days(on_time, late).collect()} == {(1, 4), (2, 3)}
    assert summaries.restate_days(on_time, late.where("EVENT_DAY = 2")).count() == 1
