"""Load plans: one instant per load, reruns, multiset reloads, missing days, narrow loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.jobs import common, loading
from ledgerflow.plans import merge


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_multi_day_load_is_the_fact_rows_with_one_instant(spark, small):
    loaded = loading.multi_day_load(spark, small)
    assert loaded.select("INGESTION_TIMESTAMP").distinct().count() == 1
    expected = common.fact(spark, small).drop("INGESTION_TIMESTAMP")
    got = loaded.drop("INGESTION_TIMESTAMP")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_rerun_appends_again(spark, small):
    table = loading.warehouse_append(spark, small)
    n = common.fact(spark, small).count()
    assert table.count() == 2 * n
    assert table.select("INGESTION_TIMESTAMP").distinct().count() == 2


def test_fact_typing_has_no_python(spark, small):
    plan = common.fact(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_archive_twice_keeps_one_copy(spark, small):
    archived = loading.archive_processed(spark, small)
    assert archived.count() == common.fact(spark, small).count()
    assert set(archived.columns) >= {"DAY", "TRANS_ID"}


def test_quarantine_and_clean_partition_the_lines(spark, small):
    from ledgerflow.operators.quality import split_clean

    clean, bad = split_clean(common.lines(spark, small))
    assert clean.count() + bad.count() == common.lines(spark, small).count()
    assert bad.where(F.size("ERRORS") == 0).count() == 0


# Days whose files infer differently: text steps and labels (4), double steps (2), text amounts (12),
# 64-bit steps (15), text fraud labels (20), and many drifting files at once (sf0.1, day 1).
@pytest.mark.parametrize("folder,day", [("odd", 2), ("odd", 4), ("odd", 12), ("odd", 15), ("odd", 20), ("sf0.1", 1)])
def test_process_day_types_each_file_by_inference(spark, data_root, folder, day):
    from helpers import duck_over
    from helpers import assert_same_rows
    from ledgerflow.jobs.fields import day_rows_sql

    d = f"{data_root}/{folder}"
    rows = loading.process_day(spark, d, day)
    assert rows.select("INGESTION_TIMESTAMP").distinct().count() == 1
    assert_same_rows(rows.drop("INGESTION_TIMESTAMP"), duck_over(d), day_rows_sql(day))


def test_upsert_merges_read_the_bucketed_table_in_place(spark, data_root):
    odd = f"{data_root}/odd"
    one_go = loading.account_balance_upsert(spark, odd, day_batches=[list(range(1, 32))])
    # Three buckets against eight shuffle partitions, days merged in uneven groups.
    grouped = loading.account_balance_upsert(
        spark, odd, day_batches=[[1], [2, 3], list(range(4, 20)), list(range(20, 32))], buckets=3
    )
    assert grouped.exceptAll(one_go).count() == 0 and one_go.exceptAll(grouped).count() == 0
    assert one_go.count() == one_go.select("NAME_ORIG").distinct().count()


def test_bucketed_merge_shuffles_only_the_incoming_side(spark, tmp_path):
    table = merge.BucketedTable(spark, str(tmp_path / "t"), ["k"])
    table.write(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"))
    incoming = spark.createDataFrame([("b", 5), ("c", 7)], "k string, v int").groupBy("k").agg(F.max("v").alias("v"))
    joined = table.read().alias("t").join(incoming.alias("d"), "k", "full")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    table.write(joined.select("k", F.coalesce("d.v", "t.v").alias("v")))
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 1), ("b", 5), ("c", 7)]
