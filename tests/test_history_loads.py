"""CSV day files, loads typed by inference, gated loads and compaction, on files made up for the tests."""

import os

import pytest
from helpers import assert_same_rows, duck_over
from pyspark.sql import functions as F
from ledgerflow.jobs import fields, loading
from ledgerflow.jobs.common import fact
from ledgerflow.operators.typing import to_fact
from ledgerflow.schema import FEED_LINE_COLUMNS, RAW_FIELDS
from ledgerflow.sources import day_files
from ledgerflow.sources.tables import read_fact

ODD_TEXTS = ["a,b", 'q"uo"te', '"', "line\nbreak", "cr\rx", "crlf\r\nx", " lead", "trail ", "\t", "\n", "a\\b", "é漢😀", None, "''", "5\n", "#x"]


def feed_of(spark, files):
    """Lines of made-up files, given as lists of (type, amount)."""
    rows = [
        (name, n, "7", kind, amount, f"C{n}", "10.0", "0.0", "M1", "0.0", "0.0", "0", "0")
        for name, lines in files.items()
        for n, (kind, amount) in enumerate(lines, 2)
    ]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c == 'line_no' else 'string'}" for c in FEED_LINE_COLUMNS))


def test_any_field_text_survives_a_day_file(spark, tmp_path):
    feed = feed_of(spark, {"mm_00001_day01.csv": [(t, "1.5") for t in ODD_TEXTS], "mm_00002_day01.csv": [(t, "2.5") for t in ODD_TEXTS]})
    day_files.write_day_files(feed.union(feed), str(tmp_path / "files"))
    assert all(len([f for f in os.listdir(tmp_path / "files" / d) if f.endswith(".csv")]) == 1 for d in os.listdir(tmp_path / "files") if "=" in d)
    got = day_files.read_day_files(spark, str(tmp_path / "files"))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, feed.select("file_name", *RAW_FIELDS).collect()))


def test_columns_follow_each_header(spark, tmp_path):
    swapped = RAW_FIELDS[::-1] + ["more"]
    for name, header in {"a.csv": RAW_FIELDS, "b.csv": swapped}.items():
        folder = tmp_path / "files" / f"file_name={name}"
        folder.mkdir(parents=True)
        (folder / "x.csv").write_text(",".join(header) + "\n" + ",".join(f"{c} of {name}" for c in header) + "\n")
    for row in day_files.read_day_files(spark, str(tmp_path / "files")).collect():
        assert [row[f] for f in RAW_FIELDS] == [f"{f} of {row.file_name}" for f in RAW_FIELDS]
    (tmp_path / "files" / "file_name=c.csv").mkdir()
    (tmp_path / "files" / "file_name=c.csv" / "x.csv").write_text("step,kind\n1,2\n")
    with pytest.raises(ValueError, match="c.csv"):
        day_files.read_day_files(spark, str(tmp_path / "files"))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_history_is_loaded_as_day_by_day(spark, data_root, folder):
    rows = loading.csv_history_backfill(spark, f"{data_root}/{folder}")
    assert rows.select("INGESTION_TIMESTAMP").distinct().count() == 1
    assert_same_rows(rows.drop("INGESTION_TIMESTAMP"), duck_over(f"{data_root}/{folder}"), fields.CSV_HISTORY_ROWS_SQL)


def test_compaction_reports_every_day(spark, data_root):
    days = loading.fact_table_compaction(spark, f"{data_root}/odd")
    assert_same_rows(days.drop("FILES_BEFORE", "FILES_AFTER"), duck_over(f"{data_root}/odd"), loading.COMPACTED_DAYS_SQL)
    assert days.where("FILES_AFTER != 1 OR FILES_BEFORE < 1").count() == 0


def test_texts_that_end_in_a_line_feed_are_no_values(spark):
    lines = feed_of(spark, {"mm_00001_day01.csv": [("PAYMENT", "100\n")]}).withColumns({"step": F.lit("5\n"), "isFraud": F.lit("1\n")})
    row = to_fact(lines).first()
    assert (row.STEP, row.AMOUNT, row.IS_FRAUD) == (None, None, None)
    from ledgerflow.operators.quality import account_name_anomalies, validate

    assert validate(lines).first().ERRORS == ["bad_number", "bad_flag", "bad_step"]
    assert [r.ISSUE for r in account_name_anomalies(lines.withColumn("nameOrig", F.lit("C12\n"))).collect()] == ["whitespace"]
