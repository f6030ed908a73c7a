"""Aggregate reports over fact rows: volume, money and fraud by type, day and hour.

Every report is one ``groupBy`` whose partial aggregates combine map-side, so each
task ships one small row per group it saw; hot groups (one type or one day holding a
third of the rows) cost no more than cold ones. Money is summed exactly in cents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.functions.calendar import day_of_step, hour_of_step
from ledgerflow.functions.money import cents, cents_sum, to_money
from ledgerflow.functions.parse import finite
from ledgerflow.operators.features import INDICATORS, indicator_columns
from ledgerflow.schema import TYPE_CODES


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _volume_measures() -> list:
    return [
        F.count(F.lit(1)).alias("N_TXN"),
        F.count_if(F.col("IS_FRAUD")).alias("N_FRAUD"),
        F.count_if(F.col("IS_FLAGGED_FRAUD")).alias("N_FLAGGED"),
        cents_sum("AMOUNT").alias("TOTAL_CENTS"),
    ]


def _finish_volume(df: DataFrame, keys: list) -> DataFrame:
    return df.select(
        *keys,
        "N_TXN",
        "N_FRAUD",
        "N_FLAGGED",
        to_money("TOTAL_CENTS").alias("TOTAL_AMOUNT"),
        _ratio(F.col("N_FRAUD"), F.col("N_TXN")).alias("FRAUD_RATE"),
    )


def fraud_summary(fact: DataFrame, by=("TYPE",)) -> DataFrame:
    """Rows, fraud, flagged, exact total amount and fraud rate per group (NULL is a group)."""
    by = list(by)
    return _finish_volume(fact.groupBy(*by).agg(*_volume_measures()), by)


def fraud_summary_rollup(fact: DataFrame) -> DataFrame:
    """fraud_summary per (DAY, TYPE), per DAY and overall, with LEVEL naming the grouping.

    One ``rollup`` aggregation; ``grouping_id`` tells a rolled-up NULL from a NULL
    day or type in the data.
    """
    agg = (
        fact.withColumn("DAY", day_of_step("STEP"))
        .rollup("DAY", "TYPE")
        .agg(*_volume_measures(), F.grouping_id().alias("_gid"))
    )
    level = F.when(F.col("_gid") == 0, "day_type").when(F.col("_gid") == 1, "day").otherwise("all")
    return _finish_volume(agg.withColumn("LEVEL", level), ["LEVEL", "DAY", "TYPE"])


def fraud_by_hour(fact: DataFrame) -> DataFrame:
    """Rows, fraud rows, fraud money and fraud rate per hour of day (NULL steps left out)."""
    fraud_cents = F.sum(F.when(F.col("IS_FRAUD"), cents("AMOUNT")))
    agg = (
        fact.where(F.col("STEP").isNotNull())
        .groupBy(hour_of_step("STEP").alias("HOUR"))
        .agg(F.count(F.lit(1)).alias("N_TXN"), F.count_if(F.col("IS_FRAUD")).alias("N_FRAUD"), fraud_cents.alias("FC"))
    )
    return agg.select(
        "HOUR",
        "N_TXN",
        "N_FRAUD",
        to_money(F.coalesce(F.col("FC"), F.lit(0).cast("decimal(38,2)"))).alias("FRAUD_AMOUNT"),
        _ratio(F.col("N_FRAUD"), F.col("N_TXN")).alias("FRAUD_RATE"),
    )


def daily_type_mix(fact: DataFrame) -> DataFrame:
    """Daily row counts pivoted to one column per type code, plus OTHER and TOTAL.

    The pivot is written as conditional counts over a fixed list of codes, so it
    needs no extra pass to discover the pivot values.
    """
    t = F.col("TYPE")
    counts = [F.count_if(t == code).alias(code) for code in TYPE_CODES]
    other = F.count_if(t.isNull() | ~t.isin(TYPE_CODES)).alias("OTHER")
    return (
        fact.where(F.col("STEP").isNotNull())
        .groupBy(day_of_step("STEP").alias("DAY"))
        .agg(*counts, other, F.count(F.lit(1)).alias("TOTAL"))
    )


def daily_cash_flow(fact: DataFrame) -> DataFrame:
    """Money in (CASH_IN) and out (CASH_OUT, DEBIT) per day, the net and its running total.

    The running total is a window over the per-day aggregate, which has one row
    per day, so the unpartitioned window sees at most a few thousand rows.
    """
    amount = cents("AMOUNT")
    t = F.col("TYPE")
    zero = F.lit(0).cast("decimal(38,2)")
    daily = (
        fact.where(F.col("STEP").isNotNull() & amount.isNotNull())
        .groupBy(day_of_step("STEP").alias("DAY"))
        .agg(
            F.coalesce(F.sum(F.when(t == "CASH_IN", amount)), zero).alias("IN_C"),
            F.coalesce(F.sum(F.when(t.isin("CASH_OUT", "DEBIT"), amount)), zero).alias("OUT_C"),
        )
        .withColumn("NET_C", F.col("IN_C") - F.col("OUT_C"))
    )
    running = Window.orderBy("DAY").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "DAY",
        to_money("IN_C").alias("CASH_IN_AMOUNT"),
        to_money("OUT_C").alias("CASH_OUT_AMOUNT"),
        to_money("NET_C").alias("NET"),
        to_money(F.sum("NET_C").over(running)).alias("CUMULATIVE_NET"),
    )


def balance_consistency_by_type(fact: DataFrame) -> DataFrame:
    """Per type: rows and how many break each balance rule, with mismatch rates."""
    flags = indicator_columns()
    agg = fact.groupBy("TYPE").agg(
        F.count(F.lit(1)).alias("N_TXN"),
        F.count_if(flags["ORIG_MISMATCH"]).alias("N_ORIG_MISMATCH"),
        F.count_if(flags["DEST_MISMATCH"]).alias("N_DEST_MISMATCH"),
        F.count_if(flags["DEST_UNTRACKED"]).alias("N_DEST_UNTRACKED"),
        F.count_if(flags["ORIG_DRAINED"]).alias("N_ORIG_DRAINED"),
    )
    return agg.withColumns(
        {
            "ORIG_MISMATCH_RATE": _ratio(F.col("N_ORIG_MISMATCH"), F.col("N_TXN")),
            "DEST_MISMATCH_RATE": _ratio(F.col("N_DEST_MISMATCH"), F.col("N_TXN")),
        }
    )


def _confusion(pred: Column, label: Column) -> list:
    return [
        F.count_if(pred & label).alias("TP"),
        F.count_if(pred & ~label).alias("FP"),
        F.count_if(~pred & label).alias("FN"),
        F.count_if(~pred & ~label).alias("TN"),
    ]


def _with_precision_recall(df: DataFrame) -> DataFrame:
    tp, fp, fn = F.col("TP"), F.col("FP"), F.col("FN")
    return df.withColumns({"PRECISION": _ratio(tp, tp + fp), "RECALL": _ratio(tp, tp + fn)})


def flag_rule_confusion(fact: DataFrame) -> DataFrame:
    """Confusion counts of the operator's flag against the fraud label, per type and overall.

    One ``rollup`` over TYPE: the rolled-up row (TYPE NULL) covers every row, and
    the rows of NULL type are counted only there.
    """
    labelled = fact.where(F.col("IS_FRAUD").isNotNull() & F.col("IS_FLAGGED_FRAUD").isNotNull())
    agg = labelled.rollup("TYPE").agg(
        *_confusion(F.col("IS_FLAGGED_FRAUD"), F.col("IS_FRAUD")), F.grouping_id().alias("_gid")
    )
    agg = agg.where((F.col("_gid") == 1) | F.col("TYPE").isNotNull()).drop("_gid")
    return _with_precision_recall(agg)


def indicator_rule_quality(fact: DataFrame) -> DataFrame:
    """Each warning flag scored as a fraud rule: rows fired, true positives, precision, recall.

    One pass computes all six flags' counts; ``stack`` turns the single result row
    into one row per flag.
    """
    flags = indicator_columns()
    fraud = F.col("IS_FRAUD")
    aggs = [F.count_if(fraud).alias("N_POS")]
    for name in INDICATORS:
        aggs += [F.count_if(flags[name]).alias(f"{name}__n"), F.count_if(flags[name] & fraud).alias(f"{name}__tp")]
    one = fact.where(fraud.isNotNull()).agg(*aggs)
    pairs = ", ".join(f"'{n}', `{n}__n`, `{n}__tp`" for n in INDICATORS)
    stacked = one.selectExpr("N_POS", f"stack({len(INDICATORS)}, {pairs}) AS (INDICATOR, N_FIRED, TP)")
    return stacked.select(
        "INDICATOR",
        "N_FIRED",
        "TP",
        _ratio(F.col("TP"), F.col("N_FIRED")).alias("PRECISION"),
        _ratio(F.col("TP"), F.col("N_POS")).alias("RECALL"),
    )


def event_day_rows(fact: DataFrame) -> DataFrame:
    """Fact rows with a known step of 1 or more, with their EVENT_DAY."""
    return fact.where(F.col("STEP") >= 1).withColumn("EVENT_DAY", day_of_step("STEP"))


def type_day_over_day(fact: DataFrame, first_day: int = 1, last_day: int = 31) -> DataFrame:
    """Per type code and day of the range: rows and money, the day before's rows and the change.

    The daily aggregate is joined onto the grid of five codes and the days of
    the range (a few hundred rows), so empty days show as zero; the lag
    window runs per type over at most one row per day.
    """
    spark = fact.sparkSession
    daily = (
        event_day_rows(fact)
        .where(F.col("EVENT_DAY").between(first_day, last_day) & F.col("TYPE").isin(TYPE_CODES))
        .groupBy("TYPE", "EVENT_DAY")
        .agg(F.count(F.lit(1)).alias("N"), cents_sum("AMOUNT").alias("C"))
    )
    grid = spark.createDataFrame([(t,) for t in TYPE_CODES], "TYPE string").select(
        "TYPE", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("EVENT_DAY")
    )
    full = grid.join(daily, ["TYPE", "EVENT_DAY"], "left").select(
        "TYPE",
        "EVENT_DAY",
        F.coalesce(F.col("N"), F.lit(0)).cast("bigint").alias("N_TXN"),
        to_money(F.coalesce(F.col("C"), F.lit(0).cast("decimal(38,2)"))).alias("AMOUNT"),
    )
    prev = F.lag("N_TXN").over(Window.partitionBy("TYPE").orderBy("EVENT_DAY"))
    full = full.withColumn("PREV_N_TXN", prev)
    change = F.when(
        F.col("PREV_N_TXN") != 0, F.lit(100.0) * (F.col("N_TXN") - F.col("PREV_N_TXN")) / F.col("PREV_N_TXN")
    )
    return full.withColumn("CHANGE_PCT", change)


def day_totals(fact_with_lineage: DataFrame) -> DataFrame:
    """Per event day (from STEP), and apart for lines in a later day's file (LATE): rows N and cents C."""
    late = F.coalesce(F.col("FILE_DAY") > F.col("EVENT_DAY"), F.lit(False))
    rows = event_day_rows(fact_with_lineage)
    return rows.groupBy("EVENT_DAY", late.alias("LATE")).agg(F.count(F.lit(1)).alias("N"), cents_sum("AMOUNT").alias("C"))


def restate_days(totals: DataFrame, late: DataFrame) -> DataFrame:
    """New rows for the days of ``totals`` that ``late`` adds to, and for days that only ``late`` has."""
    touched = totals.join(late.select("EVENT_DAY"), "EVENT_DAY", "left_semi")
    columns = [c for c in late.columns if c != "EVENT_DAY"]
    return touched.unionByName(late).groupBy("EVENT_DAY").agg(*[F.sum(c).alias(c) for c in columns])


def amount_bucket(amount: Column) -> Column:
    """A coarse order-preserving bucket of an amount: 100 buckets per decade, sign-aware."""
    mag = F.floor(F.log10(F.abs(amount)) * F.lit(100)).cast("bigint") + F.lit(1_000_000)
    return F.when(amount > 0, mag).when(amount < 0, -mag).otherwise(F.lit(0))


def exact_quantiles(rows: DataFrame, group: str, value: str, probs) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per ``group`` (position p * (N - 1)).

    No task holds a whole group's values. Values are counted per (group, value),
    those counts are summed per coarse value bucket, and a window over the buckets
    (a few thousand per group) gives each bucket's first rank. Only the buckets
    holding a wanted rank are then ordered value by value.
    """
    probs = list(probs)
    per_value = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c")).withColumn("_b", amount_bucket(F.col(value)))
    per_bucket = per_value.groupBy(group, "_b").agg(F.sum("_c").alias("_bc"))
    before = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = per_bucket.withColumn("_off", F.coalesce(F.sum("_bc").over(before), F.lit(0)))
    sizes = per_bucket.groupBy(group).agg(F.sum("_bc").alias("N"))
    wanted = F.array(
        *[
            F.struct(F.lit(i).alias("i"), F.lit(p).alias("p"), F.lit(side).alias("side"))
            for i, p in enumerate(probs)
            for side in ("lo", "hi")
        ]
    )
    targets = sizes.select(group, "N", F.explode(wanted).alias("t")).select(
        group, "N", "t.i", "t.p", "t.side", (F.col("t.p") * (F.col("N") - 1)).alias("_pos")
    )
    targets = targets.withColumn(
        "_rank", F.when(F.col("side") == "lo", F.floor("_pos")).otherwise(F.ceil("_pos")).cast("bigint")
    )
    located = targets.join(buckets, group).where(
        (F.col("_rank") >= F.col("_off")) & (F.col("_rank") < F.col("_off") + F.col("_bc"))
    ).select(group, "N", "i", "side", "_pos", "_rank", "_b", "_off")
    needed = located.select(group, "_b").distinct()
    within = Window.partitionBy(group, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_value.join(needed, [group, "_b"], "left_semi").join(buckets.select(group, "_b", "_off"), [group, "_b"])
    ranked = ranked.withColumn("_last", F.col("_off") + F.sum("_c").over(within) - 1).withColumn(
        "_first", F.col("_last") - F.col("_c") + 1
    )
    hits = located.join(ranked.select(group, "_b", value, "_first", "_last"), [group, "_b"]).where(
        F.col("_rank").between(F.col("_first"), F.col("_last"))
    )
    per_target = hits.groupBy(group, "N", "i").agg(
        F.max(F.when(F.col("side") == "lo", F.col(value))).alias("_vlo"),
        F.max(F.when(F.col("side") == "hi", F.col(value))).alias("_vhi"),
        F.max("_pos").alias("_pos"),
    )
    frac = F.col("_pos") - F.floor("_pos")
    interp = F.when(frac == 0, F.col("_vlo")).otherwise(F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo")))
    per_target = per_target.withColumn("_q", interp)
    return per_target.groupBy(group, "N").pivot("i", list(range(len(probs)))).agg(F.first("_q"))


def exact_amount_quartiles(fact: DataFrame) -> DataFrame:
    """Exact Q1, median and Q3 of finite amounts per non-NULL type (linear interpolation)."""
    rows = fact.where(F.col("TYPE").isNotNull() & finite("AMOUNT")).select("TYPE", "AMOUNT")
    q = exact_quantiles(rows, "TYPE", "AMOUNT", [0.25, 0.5, 0.75])
    return q.select("TYPE", F.col("N").cast("bigint").alias("N"), F.col("0").alias("Q1"), F.col("1").alias("MEDIAN"), F.col("2").alias("Q3"))
