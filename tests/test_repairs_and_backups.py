"""Repairs of quarantined lines and day-wise backups, on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.quality import split_clean
from ledgerflow.plans import repairs
from ledgerflow.plans.merge import VersionedTable
from ledgerflow.schema import  FEED_LINE_COLUMNS, RAW_FIELDS
from ledgerflow.sources.tables import read_fact

GOOD = dict(step="7", type="PAYMENT", amount="5.0", nameOrig="C1", oldbalanceOrg="5.0", newbalanceOrig="0.0", nameDest="M1", oldbalanceDest="0.0", newbalanceDest="0.0", isFraud="0", isFlaggedFraud="0")

# A changed field of an otherwise good line (deliberately damaged), its repaired text if there is one, and the rules still broken.
DAMAGE = [
    ("type", " cash_out\t", "CASH_OUT", []),
    ("type", "CASHOUT", None, ["unknown_type"]),
    ("amount", "1,250.00", "1250.00", []),
    ("amount", "-1,250.00", "-1250.00", ["negative_amount"]),
    ("amount", "12,50.00", None, ["bad_number"]),
    ("amount", "1250,000", None, ["bad_number"]),
    ("amount", " 1,250", None, ["bad_number"]),
    ("amount", "1,250\n", None, ["bad_number"]),
    ("newbalanceDest", "12,000,000", "12000000", []),
    ("isFraud", "Yes", "1", []),
    ("isFraud", "2.5", "1", []),
    ("isFraud", "0.0", "0", []),
    ("isFraud", "NaN", None, ["bad_flag"]),
    ("isFlaggedFraud", "F", "0", []),
    ("isFlaggedFraud", "f ", None, ["bad_flag"]),
    ("nameOrig", None, None, ["missing_field"]),
    ("step", "1e3", None, ["bad_step"]),
]


def test_only_safe_repairs_are_loaded_and_only_once(spark, tmp_path):
    rows = [("f", n, *{**GOOD, field: text}.values()) for n, (field, text, _, _) in enumerate(DAMAGE)]
    lines = spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c == 'line_no' else 'string'}" for c in FEED_LINE_COLUMNS))
    types = spark.createDataFrame([("CASH_OUT",), ("PAYMENT",)], "type_code string")
    quarantine, sink = VersionedTable(spark, str(tmp_path / "quarantine")), str(tmp_path / "fact")
    quarantine.write(split_clean(lines)[1])
    report = {r.LINE_NO: (r.REPAIRED, r.ERRORS_LEFT) for r in repairs.reload_repaired(quarantine, types, sink).collect()}
    assert report == {n: ([field] if new else [], left) for n, (field, _, new, left) in enumerate(DAMAGE)}

    kept = {r.LINE_NO: r for r in quarantine.read().collect()}
    assert {n: (r[field], r.ERRORS) for n, r in kept.items() for field in [DAMAGE[n][0]]} == {n: (text, left) for n, (_, text, _, left) in enumerate(DAMAGE) if left}
    assert quarantine.read().columns == ["FILE_NAME", "LINE_NO", "ERRORS", *RAW_FIELDS]
    loaded = read_fact(spark, sink)
    assert loaded.count() == len(DAMAGE) - len(kept) and {r.AMOUNT for r in loaded.collect()} == {5.0, 1250.0}
    assert {tuple(r.ERRORS_LEFT) for r in repairs.reload_repaired(quarantine, types, sink).collect()} == {tuple(r.ERRORS) for r in kept.values()}
    assert read_fact(spark, sink).count() == loaded.count() and quarantine.read().count() == len(kept)
