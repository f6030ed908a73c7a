"""How far days move from earlier ones: model features against the training days, feeds against their last day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.functions.calendar import file_day, file_source
from ledgerflow.operators.features import feature_table
from ledgerflow.operators.quality import errors_column
from ledgerflow.operators.typing import infer_file_types
from ledgerflow.schema import RAW_FIELDS

#: Money features, grouped by sign and order of magnitude.
MOVEMENTS = ["ORIG_DELTA", "DEST_DELTA", "ORIG_ERROR", "DEST_ERROR"]


def _group(feature: str) -> Column:
    """The group of a feature's value as text; NULL, NaN and the infinities are groups of their own."""
    c = F.col(feature).cast("double")
    special = F.isnull(c) | F.isnan(c) | (F.abs(c) == float("inf"))
    if feature == "LOG_AMOUNT":
        plain = F.floor(c).cast("string")
    elif feature in MOVEMENTS:
        plain = F.concat(F.signum(c).cast("int").cast("string"), F.lit(" "), F.floor(F.log1p(F.abs(c))).cast("string"))
    else:
        plain = c.cast("string")
    return F.coalesce(F.when(special, c.cast("string")).otherwise(plain), F.lit("NULL"))


def feature_drift(fact_with_lineage: DataFrame, last_training_day: int = 24, last_day: int = 31) -> DataFrame:
    """DAY, FEATURE, N_ROWS and DRIFT for each later file day: 0 for equal shares of all groups, 1 for none in common.

    DRIFT is the total variation distance between a day's groups and those of the training days.
    One aggregation turns the rows into counts per day, feature and group, of which there are few.
    A group that a day lacks adds its whole share in the training days, so no grid of groups is built.
    """
    rows = feature_table(fact_with_lineage.where(F.col("FILE_DAY").between(1, last_day)), keep=["FILE_DAY"])
    features = [c for c in rows.columns if c not in ("FILE_DAY", "TRANS_ID")]
    day = F.when(F.col("FILE_DAY") > last_training_day, F.col("FILE_DAY")).alias("DAY")
    values = rows.select(day, F.explode(F.array(*[F.struct(F.lit(f).alias("FEATURE"), _group(f).alias("value")) for f in features])).alias("v"))
    counts = values.groupBy("DAY", "v.FEATURE", "v.value").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("DAY", "FEATURE"))
    shares = counts.select("*", total.alias("N_ROWS"), (F.col("n") / total).alias("share"))
    before = shares.where("DAY IS NULL").select("FEATURE", "value", F.col("share").alias("usual"))
    trained = before.select("FEATURE").distinct().withColumn("trained", F.lit(True))
    usual = F.coalesce("usual", F.lit(0.0))
    drift = (F.sum(F.abs(F.col("share") - usual)) + 1 - F.sum(usual)) / 2
    return (
        shares.where("DAY IS NOT NULL")
        .join(before, ["FEATURE", "value"], "left")
        .groupBy("DAY", "FEATURE", "N_ROWS")
        .agg(drift.alias("drift"))
        .join(trained, "FEATURE", "left")
        .select("DAY", "FEATURE", "N_ROWS", F.when(F.col("trained"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), "drift"))).alias("DRIFT"))
    )


def source_drift(lines: DataFrame) -> DataFrame:
    """Per source and day: its bad lines and inferred types against the source's last earlier day with lines.

    One aggregation gives a row per file; the comparison is a window over a source's days.
    """
    checked = lines.withColumn("bad", F.size(errors_column()) > 0)
    files = infer_file_types(checked, also=[F.count(F.lit(1)).alias("N_LINES"), F.count_if("bad").alias("n_bad")])
    days = files.select(
        file_source("file_name").alias("SOURCE_ID"),
        file_day("file_name").alias("DAY"),
        "N_LINES",
        (F.col("n_bad") / F.col("N_LINES")).alias("BAD_RATE"),
        F.array(*[F.col(f"{f}__type") for f in RAW_FIELDS]).alias("types"),
    )
    last = lambda c: F.lag(c).over(Window.partitionBy("SOURCE_ID").orderBy("DAY"))
    days = days.select("*", last("DAY").alias("PREV_DAY"), last("BAD_RATE").alias("prev_rate"), last("types").alias("prev_types"))
    changes = [
        F.when(F.col("prev_types")[i] != F.col("types")[i], F.concat(F.lit(f"{f}:"), F.col("prev_types")[i], F.lit(">"), F.col("types")[i]))
        for i, f in enumerate(RAW_FIELDS)
    ]
    return days.select(
        "SOURCE_ID",
        "DAY",
        "N_LINES",
        "BAD_RATE",
        "PREV_DAY",
        (F.col("BAD_RATE") - F.col("prev_rate")).alias("BAD_RATE_CHANGE"),
        F.when(F.col("PREV_DAY").isNotNull(), F.array_compact(F.array(*changes))).alias("TYPE_CHANGES"),
    )
