"""Reading and writing day files: text kept as written, headers checked, partitions replaced."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.schema import RAW_FIELDS
from ledgerflow.sources.feed import distinct_lines, read_raw_strings, read_transactions, split_copies
from ledgerflow.sources.tables import append_fact, export_csv, resize

HEADER = ",".join(RAW_FIELDS)
LINE = "file_name string, line_no int, " + ", ".join(f"{f} string" for f in RAW_FIELDS)


def write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_inferred_read_binds_by_name_and_pads(spark, tmp_path):
    p = tmp_path / "day.csv"
    reordered = ["amount"] + [f for f in RAW_FIELDS if f != "amount"] + ["extra"]
    write(p, ",".join(reordered) + "\n" + "5.5,1,PAYMENT,C1,0.0,0.0,M1,0.0,0.0,0,0,x\n" + "6.5,2,PAYMENT\n")
    df = read_transactions(spark, str(p))
    rows = df.orderBy("step").collect()
    assert rows[0]["amount"] == 5.5 and rows[0]["step"] == 1
    assert rows[1]["nameOrig"] is None


def test_declared_read_rejects_reordered_header(spark, tmp_path):
    p = tmp_path / "day.csv"
    swapped = [RAW_FIELDS[1], RAW_FIELDS[0]] + RAW_FIELDS[2:]
    write(p, ",".join(swapped) + "\nPAYMENT,1,5.5,C1,0,0,M1,0,0,0,0\n")
    with pytest.raises(Exception):
        read_raw_strings(spark, str(p)).collect()


def test_header_only_file_gives_no_rows(spark, tmp_path):
    p = tmp_path / "day.csv"
    write(p, HEADER + "\n")
    assert read_raw_strings(spark, str(p)).count() == 0


def test_append_twice_and_export_overwrite(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    target = str(tmp_path / "t")
    append_fact(df, target)
    append_fact(df, target)
    assert spark.read.parquet(target).count() == 2
    out = str(tmp_path / "csv")
    export_csv(spark.createDataFrame([(i, "x") for i in range(5)], "k int, v string"), out)
    export_csv(df, out)
    assert spark.read.option("header", "true").csv(out).count() == 1


def test_resize_keeps_rows_and_bounds_files(spark, tmp_path):
    df = spark.range(1000).withColumn("x", F.col("id") * 2)
    out = str(tmp_path / "r")
    resize(df, 3).write.parquet(out)
    files = [f for f in os.listdir(out) if f.endswith(".parquet")]
    assert len(files) <= 3
    back = spark.read.parquet(out)
    assert back.count() == 1000 and back.agg(F.sum("x")).first()[0] == df.agg(F.sum("x")).first()[0]
    with pytest.raises(ValueError):
        resize(df, 0)


def test_only_files_with_copies_are_gathered(spark):
    """Made-up lines: file a came twice, b has gaps and a line number beyond one word of bits, c repeats one line only."""
    numbers = {"a": [2, 3, 2, 3], "b": [2, 66, 130, 3], "c": [2, 3, 4, 4]}
    rows = [(f, n, *["x"] * len(RAW_FIELDS)) for f, ns in numbers.items() for n in ns]
    lines = spark.createDataFrame(rows, LINE)
    single, copied = split_copies(lines)
    assert sorted(r.line_no for r in single.collect()) == [2, 3, 66, 130]
    assert {r.file_name for r in copied.collect()} == {"a", "c"}
    kept = sorted((r.file_name, r.line_no) for r in distinct_lines(lines).collect())
    assert kept == sorted({(f, n) for f, ns in numbers.items() for n in ns})
