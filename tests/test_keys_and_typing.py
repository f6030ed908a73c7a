"""Transaction keys, field typing and per-file inference on small hand-made lines."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.keys import trans_id
from ledgerflow.functions.parse import double_of, int32_of, label_of
from ledgerflow.operators.quality import errors_column
from ledgerflow.operators.typing import file_schema_report, infer_file_types, inferred_trans_id, to_fact
from ledgerflow.schema import FACT_COLUMNS, RAW_FIELDS

LINE = "file_name string, line_no int, " + ", ".join(f"{f} string" for f in RAW_FIELDS)


def md5(s):
    return hashlib.md5(s.encode()).hexdigest()


def make_lines(spark, rows):
    full = [tuple(r) + (None,) * (13 - len(r)) for r in rows]
    return spark.createDataFrame(full, LINE)


@pytest.mark.parametrize(
    "step,name,amount,text",
    [
        (1, "C1", 100.0, "1-C1-100.0"),
        (50, "C22", 64.5, "50-C22-64.5"),
        (51, "C23", 10000000.0, "51-C23-1.0E7"),
        (52, "C24", 0.0, "52-C24-0.0"),
        (1, None, 100.0, "1-100.0"),
        (None, None, None, ""),
        (5, "C9", 12345678.9, "5-C9-1.23456789E7"),
    ],
)
def test_key_hashes_jvm_text(spark, step, name, amount, text):
    df = spark.createDataFrame([(step, name, amount)], "s int, n string, a double")
    assert df.select(trans_id("s", "n", "a")).first()[0] == md5(text)


def test_fact_typing_of_odd_values(spark):
    # Made-up lines with the malformed values a sending system can deliver.
    lines = make_lines(
        spark,
        [
            ("f_day01", 2, "12.5", "PAYMENT", "1,250.00", "C1", "NaN", "Infinity", "M1", "0.0", "0.0", "2", "-1"),
            ("f_day01", 3, "2147483648", "CASH_IN", "1e3", "C2", "#VALUE!", "-Infinity", "C3", "5.", ".5", "0", "00"),
            ("f_day01", 4, "+7", "TRANSFER", "-3.25"),
        ],
    )
    rows = {r.LINE_NO: r for r in to_fact(lines, lineage=True).collect()}
    assert rows[2].STEP is None and rows[2].AMOUNT is None and rows[2].IS_FRAUD is True and rows[2].IS_FLAGGED_FRAUD is True
    assert rows[2].NEW_BALANCE_ORIG == float("inf")
    assert rows[3].STEP is None and rows[3].AMOUNT == 1000.0 and rows[3].OLD_BALANCE_DEST == 5.0
    assert rows[3].IS_FRAUD is False and rows[3].IS_FLAGGED_FRAUD is False
    assert rows[4].STEP == 7 and rows[4].AMOUNT == -3.25 and rows[4].NAME_DEST is None
    assert rows[4].TRANS_ID == md5("7--3.25")
    assert to_fact(lines).columns == FACT_COLUMNS


def test_parsers_never_fail(spark):
    df = spark.createDataFrame([(v,) for v in ["abc", "N/A", "--", "12.5.1", "1e3", " 5", None, "seven"]], "v string")
    out = df.select(int32_of("v").alias("i"), double_of("v").alias("d"), label_of("v").alias("l")).collect()
    assert [r.d for r in out] == [None, None, None, None, 1000.0, None, None, None]
    assert all(r.i is None for r in out)


def test_inference_per_file_changes_keys(spark):
    lines = make_lines(
        spark,
        [
            ("a_day01", 2, "1", "PAYMENT", "100", "C1"),
            ("a_day01", 3, "1", "PAYMENT", "50", "C1"),
            ("b_day01", 2, "1", "PAYMENT", "100", "C1"),
            ("b_day01", 3, "1", "PAYMENT", "abc", "C1"),
            ("c_day01", 2, "1", "PAYMENT", "100.0", "C1"),
        ],
    )
    types = {r.file_name: r for r in infer_file_types(lines).collect()}
    assert types["a_day01"].amount__type == "int"
    assert types["b_day01"].amount__type == "string"
    assert types["c_day01"].amount__type == "double"
    keyed = lines.join(infer_file_types(lines), "file_name").select("file_name", "line_no", inferred_trans_id().alias("k"))
    keys = {(r.file_name, r.line_no): r.k for r in keyed.collect()}
    assert keys[("a_day01", 2)] == md5("1-C1-100")
    assert keys[("b_day01", 2)] == md5("1-C1-100")
    assert keys[("c_day01", 2)] == md5("1-C1-100.0")
    report = file_schema_report(lines)
    assert report.count() == 3 * 11
    assert report.where((F.col("FIELD") == "nameDest")).select("INFERRED_TYPE").distinct().first()[0] == "string"


def test_validation_rules_in_order(spark):
    # Made-up lines that each break some of the rules.
    lines = make_lines(
        spark,
        [
            ("f_day01", 2, "1", "PAYMENT", "9.5", "C1", "0.0", "0.0", "M1", "0.0", "0.0", "0", "0"),
            ("f_day01", 3, "0", "REFUND", "-1.0", "C1", "0.0", "0.0", "M1", "0.0", "0.0", "2", "0"),
            ("f_day01", 4, "5", "PAYMENT", "abc", "C1", "0.0", "0.0", None, "NaN", "0.0", "0", "1"),
        ],
    )
    errs = {r.line_no: r.E for r in lines.select("line_no", errors_column().alias("E")).collect()}
    assert errs[2] == []
    assert errs[3] == ["negative_amount", "unknown_type", "bad_flag", "bad_step"]
    assert errs[4] == ["missing_field", "bad_number"]


def test_account_name_faults_and_repairs(spark):
    from ledgerflow.operators.quality import account_name_anomalies

    # Made-up account names with the faults a sending system can introduce.
    names = [" C12", "c34", "С56", "C７８", "C1" + "0" * 25, "C12x", "M99", None]
    lines = make_lines(spark, [("f_day01", i + 2, "1", "PAYMENT", "1.0", n, "0", "0", "M1") for i, n in enumerate(names)])
    got = {r.NAME: (r.ISSUE, r.REPAIRED) for r in account_name_anomalies(lines).where("FIELD = 'nameOrig'").collect()}
    assert got == {
        " C12": ("whitespace", "C12"),
        "c34": ("lowercase_prefix", "C34"),
        "С56": ("non_ascii", None),
        "C７８": ("non_ascii", "C78"),
        "C1" + "0" * 25: ("too_long", None),
        "C12x": ("bad_chars", None),
    }
