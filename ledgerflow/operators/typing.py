"""Typing delivered lines into transaction fact rows.

Two typings exist:

* The fixed fact schema (``to_fact``): STEP is 32-bit integer text, money fields are
  decimal or exponent numbers (NaN and Infinity kept), labels are integer text
  (0 false, other integers true). Anything else becomes NULL; no row fails.
* Typing by inference over each file's own values (``to_fact_inferred``), which is
  how a CSV reader with schema inference types one day file: per file and field the
  first of int, bigint and double that holds every value, else string. The key then
  hashes each value in its inferred type's text, so one bad amount in a file changes
  every key of that file.

Both are pure column expressions over the raw text; the inferred typing adds one
aggregation per file and a join of its small result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import file_day
from ledgerflow.functions.keys import trans_id
from ledgerflow.functions.parse import (
    double_of,
    int32_of,
    int64_of,
    is_int_text,
    is_number_text,
    label_of,
    label_or_word_of,
)
from ledgerflow.schema import FACT_COLUMNS, FACT_NAME, LABEL_FIELDS, MONEY_FIELDS, RAW_FIELDS


def _at(at) -> Column:
    """One load instant for every row: the given timestamp, else the query's start time."""
    return F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()


def fact_columns(at=None) -> list:
    """The fact table's columns as expressions over the eleven raw text fields."""
    step = int32_of("step")
    amount = double_of("amount")
    cols = {
        "TRANS_ID": trans_id(step, F.col("nameOrig"), amount),
        "STEP": step,
        "TYPE": F.col("type"),
        "AMOUNT": amount,
        "NAME_ORIG": F.col("nameOrig"),
        "NAME_DEST": F.col("nameDest"),
        "INGESTION_TIMESTAMP": _at(at),
    }
    for f in MONEY_FIELDS[1:]:
        cols[FACT_NAME[f]] = double_of(f)
    for f in LABEL_FIELDS:
        cols[FACT_NAME[f]] = label_of(f)
    return [cols[c].alias(c) for c in FACT_COLUMNS]


def to_fact(lines: DataFrame, at=None, lineage: bool = False) -> DataFrame:
    """Type raw lines into fact rows, one per input row, in fact column order.

    ``at`` pins the load instant; without it every row of the query gets the
    query's start time. With ``lineage`` the rows also carry FILE_NAME, LINE_NO and
    FILE_DAY (the day in the file name) of the line they came from.
    """
    cols = fact_columns(at)
    if lineage:
        fname = F.col("file_name") if "file_name" in lines.columns else F.col("FILE_NAME")
        lno = F.col("line_no") if "line_no" in lines.columns else F.col("LINE_NO")
        cols += [fname.alias("FILE_NAME"), lno.cast("int").alias("LINE_NO"), file_day(fname).alias("FILE_DAY")]
    return lines.select(*cols)


def cast_fields(lines: DataFrame) -> DataFrame:
    """Type each line's numeric and label fields by the fact schema, keeping bad values NULL.

    Labels here also accept 'true' and 'false' in any case. Text fields are left as
    they are and no row fails the run.
    """
    return lines.select(
        F.col("file_name").alias("FILE_NAME"),
        F.col("line_no").cast("int").alias("LINE_NO"),
        int32_of("step").alias("STEP"),
        *[double_of(f).alias(FACT_NAME[f]) for f in MONEY_FIELDS],
        *[label_or_word_of(f).alias(FACT_NAME[f]) for f in LABEL_FIELDS],
    )


# ---------------------------------------------------------------- inference per file

INFERRED_TYPES = ["int", "bigint", "double", "string"]


def _infer_aggs(field: str) -> list:
    c = F.col(field)
    present = c.isNotNull()
    return [
        F.count(c).alias(f"{field}__n"),
        F.count(F.when(c.isNull(), 1)).alias(f"{field}__nulls"),
        F.count(F.when(present & int32_of(c).isNotNull(), 1)).alias(f"{field}__int"),
        F.count(F.when(present & int64_of(c).isNotNull(), 1)).alias(f"{field}__bigint"),
        F.count(F.when(present & double_of(c).isNotNull(), 1)).alias(f"{field}__double"),
    ]


def _type_of(field: str) -> Column:
    n = F.col(f"{field}__n")
    return (
        F.when(n == 0, F.lit("string"))
        .when(F.col(f"{field}__int") == n, F.lit("int"))
        .when(F.col(f"{field}__bigint") == n, F.lit("bigint"))
        .when(F.col(f"{field}__double") == n, F.lit("double"))
        .otherwise(F.lit("string"))
    )


def infer_file_types(lines: DataFrame, fields=RAW_FIELDS, also=()) -> DataFrame:
    """Per file: the inferred type and NULL count of each field, one row per file.

    ``also`` are further aggregates, with names, to take along.

    One aggregation by file name; partial aggregation runs map-side, so each task
    sends one small row per file it read, whatever the file's size.
    """
    aggs = [a for f in fields for a in _infer_aggs(f)]
    per_file = lines.groupBy("file_name").agg(*aggs, *also)
    return per_file.select(
        "file_name",
        *[_type_of(f).alias(f"{f}__type") for f in fields],
        *[F.col(f"{f}__nulls") for f in fields],
        *per_file.columns[len(aggs) + 1 :],
    )


def file_schema_report(lines: DataFrame) -> DataFrame:
    """One row per file and field: the type inference gives and the NULL count."""
    types = infer_file_types(lines)
    pairs = ", ".join(f"'{f}', `{f}__type`, `{f}__nulls`" for f in RAW_FIELDS)
    return types.selectExpr(
        "file_name AS FILE_NAME",
        f"stack({len(RAW_FIELDS)}, {pairs}) AS (FIELD, INFERRED_TYPE, N_NULL)",
    ).select("FILE_NAME", "FIELD", "INFERRED_TYPE", F.col("N_NULL").cast("bigint"))


def _inferred_text(field: str) -> Column:
    """The value's text in its file's inferred type: plain integers, JVM doubles, raw strings."""
    kind = F.col(f"{field}__type")
    c = F.col(field)
    return (
        F.when(kind.isin("int", "bigint"), int64_of(c).cast("string"))
        .when(kind == "double", double_of(c).cast("string"))
        .otherwise(c)
    )


def _inferred_step(field: str = "step") -> Column:
    """The step as a 32-bit integer: numbers truncated toward zero, out of range NULL."""
    c = F.col(field)
    whole = F.when(is_int_text(c), int64_of(c)).when(
        is_number_text(c), F.when(F.abs(double_of(c)) < 9e18, double_of(c).try_cast("bigint"))
    )
    return F.when(whole.between(-2147483648, 2147483647), whole.cast("int"))


def _inferred_label(field: str) -> Column:
    """A label cast to boolean the way its inferred type casts: numbers 0 false, words by name."""
    kind = F.col(f"{field}__type")
    c = F.col(field)
    low = F.lower(c)
    as_word = F.when(low.isin("true", "t", "yes", "y", "1"), F.lit(True)).when(
        low.isin("false", "f", "no", "n", "0"), F.lit(False)
    )
    return F.when(kind.isin("int", "bigint", "double"), double_of(c) != 0).otherwise(as_word)


def inferred_key_columns(types: DataFrame, lines: DataFrame, broadcast_types: bool = False) -> DataFrame:
    """Join each line to its file's inferred types (``types`` from ``infer_file_types``)."""
    t = types.select("file_name", *[c for c in types.columns if c.endswith("__type")])
    if broadcast_types:
        t = F.broadcast(t)
    return lines.join(t, "file_name", "left")


def inferred_trans_id() -> Column:
    """The key of a line typed by inference over its own file (after ``inferred_key_columns``)."""
    return F.md5(F.concat_ws("-", _inferred_text("step"), F.col("nameOrig"), _inferred_text("amount")))


def to_fact_inferred(typed_lines: DataFrame, at=None) -> DataFrame:
    """Fact rows of lines already joined to their file's inferred types."""
    cols = {
        "TRANS_ID": inferred_trans_id(),
        "STEP": _inferred_step("step"),
        "TYPE": F.col("type"),
        "AMOUNT": double_of("amount"),
        "NAME_ORIG": F.col("nameOrig"),
        "NAME_DEST": F.col("nameDest"),
        "INGESTION_TIMESTAMP": _at(at),
    }
    for f in MONEY_FIELDS[1:]:
        cols[FACT_NAME[f]] = double_of(f)
    for f in LABEL_FIELDS:
        cols[FACT_NAME[f]] = _inferred_label(f)
    return typed_lines.select(*[cols[c].alias(c) for c in FACT_COLUMNS])
