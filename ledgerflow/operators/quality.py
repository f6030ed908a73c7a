"""Data-quality checks over the delivered feed, the delivery log and the fact table.

Rules are built-in column expressions evaluated where the rows are, so validation
is a narrow stage; reports are aggregations with map-side partial aggregation. The
only Python code is the Unicode repair of the rare malformed account name, which
runs as an Arrow-batched pandas function on just those names.
"""

import datetime as _dt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ledgerflow.functions.calendar import day_of_step, file_day, file_source
from ledgerflow.functions.money import cents
from ledgerflow.functions.parse import INT_TEXT, NUMBER_TEXT, finite_double_of, int64_of
from ledgerflow.schema import LABEL_FIELDS, MONEY_FIELDS, PAYLOAD_COLUMNS, RAW_FIELDS, TYPE_CODES

# Validation rules, in the order they are reported.
RULES = ["missing_field", "bad_number", "negative_amount", "unknown_type", "bad_flag", "bad_step"]

# Largest lookup table broadcast to every task (rows).
BROADCAST_LOOKUP_MAX_ROWS = 100_000


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def rule_columns() -> dict:
    """Each rule as a boolean over the eleven raw text fields; NULL counts as not broken."""
    amount = F.col("amount")
    money_bad = [F.col(f).isNotNull() & ~F.col(f).rlike(NUMBER_TEXT) for f in MONEY_FIELDS]
    step = F.col("step")
    step_ok = step.rlike(INT_TEXT) & int64_of(step).between(1, 2147483647)
    return {
        "missing_field": F.greatest(*[F.col(f).isNull() for f in RAW_FIELDS]),
        "bad_number": F.greatest(*money_bad),
        "negative_amount": amount.rlike(NUMBER_TEXT) & (amount.try_cast("double") < 0),
        "unknown_type": F.col("type").isNotNull() & ~F.col("type").isin(TYPE_CODES),
        "bad_flag": F.greatest(*[F.col(f).isNotNull() & ~F.col(f).isin("0", "1") for f in LABEL_FIELDS]),
        "bad_step": step.isNotNull() & ~F.coalesce(step_ok, F.lit(False)),
    }


def errors_column() -> Column:
    """ERRORS: names of the broken rules in rule order; an empty array for a clean line."""
    rules = rule_columns()
    return F.array_compact(F.array(*[F.when(rules[r], F.lit(r)) for r in RULES]))


def validate(lines: DataFrame) -> DataFrame:
    """FILE_NAME, LINE_NO and ERRORS for each line."""
    return lines.select(
        F.col("file_name").alias("FILE_NAME"), F.col("line_no").cast("int").alias("LINE_NO"), errors_column().alias("ERRORS")
    )


def split_clean(lines: DataFrame):
    """(clean lines, quarantined lines with ERRORS): every line lands in exactly one."""
    checked = lines.withColumn("ERRORS", errors_column())
    clean = checked.where(F.size("ERRORS") == 0).drop("ERRORS")
    rejected = checked.where(F.size("ERRORS") > 0).select(
        F.col("file_name").alias("FILE_NAME"), F.col("line_no").cast("int").alias("LINE_NO"), "ERRORS", *RAW_FIELDS
    )
    return clean, rejected


def source_quality_scorecard(lines: DataFrame) -> DataFrame:
    """Per sending source: files, lines, bad lines, lines per broken rule and the bad rate."""
    checked = lines.select("file_name", errors_column().alias("E"))
    per_file = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("N"),
        F.count_if(F.size("E") > 0).alias("B"),
        *[F.count_if(F.array_contains("E", r)).alias(r) for r in RULES],
    )
    agg = per_file.groupBy(file_source("file_name").alias("SOURCE_ID")).agg(
        F.count(F.lit(1)).alias("N_FILES"),
        F.sum("N").cast("bigint").alias("N_LINES"),
        F.sum("B").cast("bigint").alias("N_BAD"),
        *[F.sum(r).cast("bigint").alias(f"N_{r.upper()}") for r in RULES],
    )
    return agg.withColumn("BAD_RATE", _ratio(F.col("N_BAD"), F.col("N_LINES")))


def trans_id_collisions(fact: DataFrame) -> DataFrame:
    """Keys held by more than one row: rows, distinct payloads, and replay or collision.

    Rows are first grouped on the key and the whole payload (NULLs group
    together), then on the key alone.
    """
    payload = [c for c in PAYLOAD_COLUMNS]
    per_payload = fact.groupBy(*payload).agg(F.count(F.lit(1)).alias("N"))
    agg = per_payload.groupBy("TRANS_ID").agg(F.sum("N").cast("bigint").alias("N_ROWS"), F.count(F.lit(1)).alias("N_PAYLOADS"))
    return agg.where(F.col("N_ROWS") > 1).withColumn(
        "KIND", F.when(F.col("N_PAYLOADS") == 1, "replay").otherwise("collision")
    )


def _day_grid(df: DataFrame, first: int, last: int) -> DataFrame:
    return df.withColumn("DAY", F.explode(F.sequence(F.lit(first), F.lit(last))))


def missing_days(lines: DataFrame, deliveries: DataFrame, first: int = 1, last: int = 31) -> DataFrame:
    """Every (source, day) in first..last without a delivered line, and whether it was announced.

    Lines are reduced to their distinct file names first, so the checks run on a
    table of files, not lines.
    """
    line_files = lines.select("file_name").distinct().select(
        file_source("file_name").alias("SOURCE_ID"), file_day("file_name").alias("DAY")
    )
    sources = (
        deliveries.select(F.col("source_id").alias("SOURCE_ID"))
        .unionByName(line_files.select("SOURCE_ID"))
        .where(F.col("SOURCE_ID").isNotNull())
        .distinct()
    )
    expected = _day_grid(sources, first, last)
    present = line_files.where(F.col("DAY").isNotNull()).distinct()
    listed = deliveries.select(
        file_source("file_name").alias("SOURCE_ID"), file_day("file_name").alias("DAY")
    ).distinct().withColumn("LISTED", F.lit(True))
    absent = expected.join(present, ["SOURCE_ID", "DAY"], "left_anti")
    return absent.join(listed, ["SOURCE_ID", "DAY"], "left").select(
        "SOURCE_ID", F.col("DAY").cast("int").alias("DAY"), F.coalesce(F.col("LISTED"), F.lit(False)).alias("LISTED")
    )


def _day_totals(fact: DataFrame, prefix: str) -> DataFrame:
    return (
        fact.groupBy(day_of_step("STEP").alias("DAY"))
        .agg(F.count(F.lit(1)).alias(f"{prefix}_ROWS"), F.sum(cents("AMOUNT")).cast("decimal(22,2)").alias(f"{prefix}_AMOUNT"))
    )


def load_reconciliation(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per day (NULL step is its own day): rows and exact money on each side, and whether they agree."""
    s, t = _day_totals(source, "SRC").alias("s"), _day_totals(target, "TGT").alias("t")
    joined = s.join(t, F.col("s.DAY").eqNullSafe(F.col("t.DAY")), "full")
    src_rows = F.coalesce(F.col("SRC_ROWS"), F.lit(0)).cast("bigint")
    tgt_rows = F.coalesce(F.col("TGT_ROWS"), F.lit(0)).cast("bigint")
    return joined.select(
        F.coalesce(F.col("s.DAY"), F.col("t.DAY")).alias("DAY"),
        src_rows.alias("SRC_ROWS"),
        tgt_rows.alias("TGT_ROWS"),
        "SRC_AMOUNT",
        "TGT_AMOUNT",
        ((src_rows == tgt_rows) & F.col("SRC_AMOUNT").eqNullSafe(F.col("TGT_AMOUNT"))).alias("MATCH"),
    )


def manifest_reconciliation(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each file's declared rows and control total against what actually arrived.

    The declaration is the latest delivery's (ties: more declared rows).
    """
    decl = deliveries.groupBy("file_name").agg(
        F.max_by(F.struct("declared_rows", "declared_amount"), F.struct("delivered_at", "declared_rows")).alias("d")
    ).select("file_name", F.col("d.declared_rows").alias("DECLARED_ROWS"), F.col("d.declared_amount").alias("DECLARED_AMOUNT"), F.lit(True).alias("_listed"))
    actual = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(cents(finite_double_of("amount"))).cast("decimal(22,2)").alias("ACTUAL_AMOUNT"),
    )
    j = decl.join(actual, "file_name", "full")
    actual_rows = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    rows_ok = F.when(F.col("DECLARED_ROWS").isNotNull(), F.col("DECLARED_ROWS") == actual_rows)
    amount_ok = F.when(
        F.col("DECLARED_AMOUNT").isNotNull(),
        F.col("DECLARED_AMOUNT") == F.coalesce(F.col("ACTUAL_AMOUNT"), F.lit(0).cast("decimal(22,2)")),
    )
    j = j.select(
        F.col("file_name").alias("FILE_NAME"),
        F.col("DECLARED_ROWS").cast("bigint").alias("DECLARED_ROWS"),
        actual_rows.alias("ACTUAL_ROWS"),
        F.col("DECLARED_AMOUNT").cast("decimal(20,2)").alias("DECLARED_AMOUNT"),
        "ACTUAL_AMOUNT",
        rows_ok.alias("ROWS_OK"),
        amount_ok.alias("AMOUNT_OK"),
        "_listed",
    )
    status = (
        F.when(F.col("_listed").isNull(), "unlisted")
        .when(F.col("ACTUAL_ROWS") == 0, "no_lines")
        .when(~F.col("ROWS_OK") | ~F.col("AMOUNT_OK"), "mismatch")
        .when(F.col("ROWS_OK").isNull() | F.col("AMOUNT_OK").isNull(), "undeclared")
        .otherwise("ok")
    )
    return j.withColumn("STATUS", status).drop("_listed")


def redelivered_files(deliveries: DataFrame) -> DataFrame:
    """Files delivered twice or more, with first and last arrival and whether declarations agree."""
    per_decl = deliveries.groupBy("file_name", "declared_rows", "declared_amount").agg(
        F.count(F.lit(1)).alias("N"), F.min("delivered_at").alias("LO"), F.max("delivered_at").alias("HI")
    )
    agg = per_decl.groupBy("file_name").agg(
        F.sum("N").cast("bigint").alias("N_DELIVERIES"),
        F.min("LO").alias("FIRST_AT"),
        F.max("HI").alias("LAST_AT"),
        (F.count(F.lit(1)) == 1).alias("SAME_DECLARATION"),
    )
    return agg.where(F.col("N_DELIVERIES") >= 2).withColumnRenamed("file_name", "FILE_NAME")


# Business day 1 starts at this instant; day D runs from here + (D-1) days for 24 hours.
CALENDAR_START = _dt.datetime(2025, 1, 1)


def day_end(day: Column) -> Column:
    """The instant (no time zone) at which business day ``day`` ends."""
    return F.lit(CALENDAR_START).cast("timestamp_ntz") + F.make_dt_interval(days=day.cast("int"))


def late_deliveries(deliveries: DataFrame, grace_hours: int = 6) -> DataFrame:
    """First deliveries that arrived later than their day's end plus ``grace_hours``."""
    first = deliveries.groupBy("file_name").agg(
        F.min("delivered_at").alias("DELIVERED_AT"),
        F.min_by("source_id", "delivered_at").alias("SOURCE_ID"),
        F.min_by("day", "delivered_at").alias("DAY"),
    )
    at = F.col("DELIVERED_AT").cast("timestamp_ntz")
    end = day_end(F.col("DAY"))
    lag = F.timestamp_diff("MICROSECOND", end, at).cast("double") / F.lit(3_600_000_000.0)
    return first.where(at > end + F.make_dt_interval(hours=F.lit(grace_hours))).select(
        F.col("file_name").alias("FILE_NAME"), "SOURCE_ID", F.col("DAY").cast("int").alias("DAY"), "DELIVERED_AT", lag.alias("LAG_HOURS")
    )


def exact_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Groups of two or more lines of one file equal in all eleven fields (NULL equals NULL)."""
    agg = lines.groupBy("file_name", *RAW_FIELDS).agg(
        F.min("line_no").cast("int").alias("FIRST_LINE_NO"), F.count(F.lit(1)).alias("N_COPIES")
    )
    return agg.where(F.col("N_COPIES") >= 2).select(F.col("file_name").alias("FILE_NAME"), "FIRST_LINE_NO", "N_COPIES")


def late_rows(lines: DataFrame) -> DataFrame:
    """Lines whose step falls on another day than the day in their file's name."""
    step = F.col("step")
    v = int64_of(step)
    rows = lines.where(v.between(1, 2147483647)).select(
        F.col("file_name").alias("FILE_NAME"),
        F.col("line_no").cast("int").alias("LINE_NO"),
        v.cast("int").alias("STEP"),
        file_day("file_name").alias("FILE_DAY"),
    )
    rows = rows.withColumn("STEP_DAY", day_of_step("STEP"))
    return rows.where(~F.col("FILE_DAY").eqNullSafe(F.col("STEP_DAY")))


# A well-formed account name: C (customer) or M (merchant) and 1 to 19 ASCII digits.
GOOD_NAME = r"^[CM][0-9]{1,19}\z"


@F.pandas_udf(T.StringType())
def repair_names(names: pd.Series) -> pd.Series:
    """Compatibility-normalize (NFKC), trim and upper-case; keep only well-formed results."""
    import re
    import unicodedata

    good = re.compile(r"[CM][0-9]{1,19}")

    def fix(s):
        if s is None:
            return None
        r = unicodedata.normalize("NFKC", s).strip().upper()
        return r if good.fullmatch(r) else None

    return names.map(fix)


def account_name_anomalies(lines: DataFrame) -> DataFrame:
    """Malformed origin and destination names, the kind of fault, and a safe repair if any.

    The classification is built-in; only the few malformed names pass through
    the Python repair.
    """
    pairs = lines.selectExpr(
        "file_name AS FILE_NAME",
        "CAST(line_no AS INT) AS LINE_NO",
        "stack(2, 'nameOrig', nameOrig, 'nameDest', nameDest) AS (FIELD, NAME)",
    )
    bad = pairs.where(F.col("NAME").isNotNull() & ~F.col("NAME").rlike(GOOD_NAME))
    name = F.col("NAME")
    issue = (
        F.when(name.rlike(r"[^\x00-\x7F]"), "non_ascii")
        .when(name.rlike(r"^\s|\s$"), "whitespace")
        .when(F.length(name) > 20, "too_long")
        .when(name.startswith("c") | name.startswith("m"), "lowercase_prefix")
        .otherwise("bad_chars")
    )
    return bad.select("FILE_NAME", "LINE_NO", "FIELD", "NAME", issue.alias("ISSUE"), repair_names(name).alias("REPAIRED"))


# White space that may surround a type code.
WHITE = " \t\n\r\f\v"


def small_or_none(df: DataFrame, max_rows: int = BROADCAST_LOOKUP_MAX_ROWS):
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unmarked."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def type_normalization(lines: DataFrame, types: DataFrame) -> DataFrame:
    """Type texts that are not exactly a code: their line count and the code they trim and case to."""
    codes = types.select(F.col("type_code").alias("NORMALIZED"))
    raw = lines.where(F.col("type").isNotNull()).groupBy(F.col("type").alias("RAW_TYPE")).agg(
        F.count(F.lit(1)).alias("N_LINES")
    )
    odd = raw.join(small_or_none(codes.withColumnRenamed("NORMALIZED", "RAW_TYPE")), "RAW_TYPE", "left_anti")
    key = F.upper(F.btrim(F.col("RAW_TYPE"), F.lit(WHITE)))
    return odd.join(small_or_none(codes), key == F.col("NORMALIZED"), "left").select("RAW_TYPE", "N_LINES", "NORMALIZED")


def column_profile(lines: DataFrame) -> DataFrame:
    """Per raw field: lines, NULLs, distinct texts, numeric texts and their range, longest text.

    The fields are unpivoted into (FIELD, VALUE) and grouped twice: once on
    (FIELD, VALUE), which collapses repeated texts map-side, then on FIELD.
    """
    pairs = ", ".join(f"'{f}', `{f}`" for f in RAW_FIELDS)
    values = lines.selectExpr(f"stack({len(RAW_FIELDS)}, {pairs}) AS (FIELD, VALUE)")
    per_value = values.groupBy("FIELD", "VALUE").agg(F.count(F.lit(1)).alias("N"))
    num = finite_double_of("VALUE")
    per_value = per_value.withColumns({"NUM": num, "LEN": F.length("VALUE")})
    return per_value.groupBy("FIELD").agg(
        F.sum("N").cast("bigint").alias("N_LINES"),
        F.coalesce(F.sum(F.when(F.col("VALUE").isNull(), F.col("N"))), F.lit(0)).cast("bigint").alias("N_NULL"),
        F.count("VALUE").alias("N_DISTINCT"),
        F.coalesce(F.sum(F.when(F.col("NUM").isNotNull(), F.col("N"))), F.lit(0)).cast("bigint").alias("N_NUMERIC"),
        F.min("NUM").alias("MIN_VALUE"),
        F.max("NUM").alias("MAX_VALUE"),
        F.max("LEN").cast("int").alias("MAX_LENGTH"),
    )


def type_lookup_enrichment(fact: DataFrame, types: DataFrame) -> DataFrame:
    """Each fact row with its type's reference data and the balance direction and party kind checks."""
    ref = types.select(
        F.col("type_code").alias("TYPE_CODE"), F.col("description").alias("DESCRIPTION"), "orig_sign", "dest_kind"
    )
    key = F.upper(F.btrim(F.col("TYPE"), F.lit(WHITE)))
    j = fact.join(small_or_none(ref), key == F.col("TYPE_CODE"), "left")
    delta = cents("NEW_BALANCE_ORIG") - cents("OLD_BALANCE_ORIG")
    direction_ok = F.when(
        F.col("TYPE_CODE").isNotNull() & delta.isNotNull(), (delta == 0) | (F.signum(delta) == F.col("orig_sign"))
    )
    kind_ok = F.when(
        F.col("TYPE_CODE").isNotNull() & F.col("NAME_DEST").isNotNull(),
        F.substring("NAME_DEST", 1, 1) == F.col("dest_kind"),
    )
    return j.select("TRANS_ID", "TYPE_CODE", "DESCRIPTION", direction_ok.alias("ORIG_DIRECTION_OK"), kind_ok.alias("DEST_KIND_OK"))


def source_day_volume(lines: DataFrame) -> DataFrame:
    """Per source and file day: lines, exact money and the volume against the source's average day.

    Days are those the source delivered lines for. VOLUME_RATIO is the day's lines
    over the mean lines per delivered day of that source, so a feed that drops to
    a fraction or surges by a quarter stands out. One aggregation by file, a small
    one by (source, day), and a window per source over at most 31 rows.
    """
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("N"), F.sum(cents(finite_double_of("amount"))).alias("C")
    )
    per_day = per_file.groupBy(file_source("file_name").alias("SOURCE_ID"), file_day("file_name").alias("FILE_DAY")).agg(
        F.sum("N").cast("bigint").alias("N_LINES"), F.sum("C").alias("C")
    )
    mean = F.avg("N_LINES").over(Window.partitionBy("SOURCE_ID"))
    return per_day.select(
        "SOURCE_ID",
        "FILE_DAY",
        "N_LINES",
        F.col("C").cast("double").alias("TOTAL_AMOUNT"),
        (F.col("N_LINES") / mean).alias("VOLUME_RATIO"),
    )
