"""Small stored summaries of days that answer questions about any range of days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.parse import finite

#: Two to this power registers in a day's account sketch: about 1 % standard error, 8 KB.
ACCOUNT_REGISTERS = 13
#: Size of a day's amount sketch: its ranks are off by about 0.2 % of the amounts.
AMOUNT_SIZE = 1500


def day_summaries(rows: DataFrame, day: str) -> DataFrame:
    """One small row per day: its exact row count and mergeable sketches of its accounts and finite amounts.

    A day's sketches have a fixed size, whatever its rows, and are built where the rows are, so a
    day that holds most of a table is no larger task than others.
    """
    amount = F.when(finite("AMOUNT"), F.col("AMOUNT"))
    return rows.groupBy(F.col(day).alias("DAY")).agg(
        F.count(F.lit(1)).alias("N_ROWS"),
        F.count(amount).alias("N_AMOUNTS"),
        F.hll_sketch_agg("NAME_ORIG", ACCOUNT_REGISTERS).alias("SENDERS"),
        F.hll_sketch_agg("NAME_DEST", ACCOUNT_REGISTERS).alias("RECEIVERS"),
        F.kll_sketch_agg_double(amount, AMOUNT_SIZE).alias("AMOUNTS"),
    )


def range_estimates(summaries: DataFrame, first: int, last: int) -> DataFrame:
    """FIRST_DAY, LAST_DAY, N_ROWS, N_ACCOUNTS, P50 and P99 of every range of days within ``first`` to ``last``.

    Reads the stored summaries alone. N_ROWS is exact. N_ACCOUNTS estimates the distinct accounts on
    either side; P50 and P99 are amounts that occur, close to the wanted rank. A range without rows
    has 0 rows and accounts, and one without finite amounts has null percentiles.
    """
    spark = summaries.sparkSession
    ranges = spark.range(first, last + 1).select(F.col("id").cast("int").alias("FIRST_DAY"))
    ranges = ranges.select("FIRST_DAY", F.explode(F.sequence("FIRST_DAY", F.lit(last))).alias("LAST_DAY"))
    days = summaries.where(F.col("DAY").between(first, last))
    days = days.withColumn("FIRST_DAY", F.explode(F.sequence(F.lit(first), "DAY"))).withColumn("LAST_DAY", F.explode(F.sequence("DAY", F.lit(last))))
    merged = days.groupBy("FIRST_DAY", "LAST_DAY").agg(
        F.sum("N_ROWS").alias("rows"),
        F.sum("N_AMOUNTS").alias("amounts"),
        F.hll_sketch_estimate(F.hll_union(F.hll_union_agg("SENDERS"), F.hll_union_agg("RECEIVERS"))).alias("accounts"),
        F.kll_merge_agg_double("AMOUNTS", AMOUNT_SIZE).alias("sketch"),
    )
    quantile = lambda q: F.when(F.col("amounts") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q)))
    return ranges.join(merged, ["FIRST_DAY", "LAST_DAY"], "left").select(
        "FIRST_DAY",
        "LAST_DAY",
        F.coalesce("rows", F.lit(0)).alias("N_ROWS"),
        F.coalesce("accounts", F.lit(0)).alias("N_ACCOUNTS"),
        quantile(0.5).alias("P50"),
        quantile(0.99).alias("P99"),
    )
