"""Headed day files read with Spark's own inference, typed step by step into fact rows."""

import datetime as dt
import hashlib

import pytest

from ledgerflow.operators.transforms import to_fact_typed, with_trans_id
from ledgerflow.schema import FACT_COLUMNS, RAW_FIELDS
from ledgerflow.sources.feed import read_transactions

HEADER = ",".join(RAW_FIELDS)


def md5(s):
    return hashlib.md5(s.encode()).hexdigest()


def write(path, lines):
    path.write_text(HEADER + "\n" + "\n".join(lines) + "\n", encoding="utf-8")


def test_inferred_file_keys_and_types(spark, tmp_path):
    # Made-up lines in the feed's layout.
    write(tmp_path / "mm_00001_day02.csv", [
        "25,CASH_IN,64.5,C11,100.5,165.0,C90,900.0,835.5,0,0",
        "26,TRANSFER,20000000.0,C12,20000000.0,0.0,C91,0.0,20000000.0,1,1",
        "48,DEBIT,0.0,C13,7.0,7.0,C92,3.0,3.0,0,0",
    ])
    at = dt.datetime(2025, 2, 1, 3, 4, 5)
    fact = to_fact_typed(read_transactions(spark, str(tmp_path / "mm_00001_day02.csv")), at)
    assert fact.columns == FACT_COLUMNS
    rows = {r.TRANS_ID: r for r in fact.collect()}
    assert set(rows) == {md5("25-C11-64.5"), md5("26-C12-2.0E7"), md5("48-C13-0.0")}
    r = rows[md5("26-C12-2.0E7")]
    assert r.IS_FRAUD is True and r.IS_FLAGGED_FRAUD is True and r.INGESTION_TIMESTAMP == at
    assert dict(fact.dtypes)["STEP"] == "int" and dict(fact.dtypes)["IS_FRAUD"] == "boolean"


def test_integer_amounts_hash_without_fraction(spark, tmp_path):
    write(tmp_path / "x_day01.csv", ["1,PAYMENT,100,C1,0,0,M1,0,0,0,0"])
    df = read_transactions(spark, str(tmp_path / "x_day01.csv")).transform(with_trans_id)
    assert df.first().TRANS_ID == md5("1-C1-100")
