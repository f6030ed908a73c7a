"""Typing jobs: keys as the original loader computed them, inferred file schemas, field casts, filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.jobs.common import (
    INT_RE,
    LINES_CTE,
    lines,
    sql_double,
    sql_int32,
    sql_jvm_text,
)
from ledgerflow.operators import typing as typing_ops
from ledgerflow.operators.quality import small_or_none
from ledgerflow.operators.typing import file_schema_report, infer_file_types, inferred_trans_id
from ledgerflow.schema import FACT_NAME, LABEL_FIELDS, MONEY_FIELDS, RAW_FIELDS
from ledgerflow.functions.parse import double_of


def trans_id_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's key with step and amount in the text their own file's inferred types give.

    Types are inferred in one aggregation per file (one small row per file); the
    per-file table is broadcast when it is small, so keying the lines is narrow.
    """
    src = lines(spark, data_dir)
    types = infer_file_types(src, ["step", "amount"])
    typed = src.join(small_or_none(types.select("file_name", "step__type", "amount__type")), "file_name", "left")
    return typed.select(
        F.col("file_name").alias("FILE_NAME"), F.col("line_no").cast("int").alias("LINE_NO"), inferred_trans_id().alias("TRANS_ID")
    )


def _sql_infer(field: str) -> str:
    n = f"count({field})"
    return (
        f"CASE WHEN {n} = 0 THEN 'string' "
        f"WHEN count({sql_int32(field)}) = {n} THEN 'int' "
        f"WHEN count(CASE WHEN regexp_full_match({field}, '{INT_RE}') THEN TRY_CAST({field} AS BIGINT) END) = {n} THEN 'bigint' "
        f"WHEN count({sql_double(field)}) = {n} THEN 'double' ELSE 'string' END"
    )


def _sql_inferred_text(field: str) -> str:
    t = f"{field}__type"
    return (
        f"(CASE WHEN {t} IN ('int', 'bigint') THEN CAST(TRY_CAST({field} AS BIGINT) AS VARCHAR) "
        f"WHEN {t} = 'double' THEN {sql_jvm_text(sql_double(field))} ELSE {field} END)"
    )


_INFER_ALL = ",\n         ".join(f"{_sql_infer(f)} AS {f}__type, CAST(count(*) - count({f}) AS BIGINT) AS {f}__nulls" for f in RAW_FIELDS)

# Per file: the inferred type and NULL count of every field.
FILE_TYPES_CTE = f"""{LINES_CTE},
types AS (
  SELECT file_name,
         {_INFER_ALL}
  FROM lines GROUP BY file_name
)"""

TRANS_ID_INFERRED_SQL = f"""WITH {FILE_TYPES_CTE}
SELECT l.file_name AS FILE_NAME, CAST(l.line_no AS INTEGER) AS LINE_NO,
       md5(concat_ws('-', {_sql_inferred_text('step')}, nameOrig, {_sql_inferred_text('amount')})) AS TRANS_ID
FROM lines l JOIN types t ON l.file_name = t.file_name"""


def file_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and field: the type inference over the file's own values gives, and NULLs."""
    return file_schema_report(lines(spark, data_dir))


_STACK = "\nUNION ALL\n".join(
    f"SELECT file_name AS FILE_NAME, '{f}' AS FIELD, {f}__type AS INFERRED_TYPE, {f}__nulls AS N_NULL FROM types"
    for f in RAW_FIELDS
)

FILE_SCHEMA_INFERENCE_SQL = f"""WITH {FILE_TYPES_CTE}
{_STACK}"""


def cast_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric and label fields of each line typed by the fact schema; bad values NULL."""
    return typing_ops.cast_fields(lines(spark, data_dir))


def _sql_label_or_word(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '{INT_RE}') THEN NOT regexp_full_match({x}, '[+-]?0+') "
        f"WHEN lower({x}) = 'true' THEN true WHEN lower({x}) = 'false' THEN false END)"
    )


_CASTS = ",\n       ".join(
    [f"{sql_int32('step')} AS STEP"]
    + [f"{sql_double(f)} AS {FACT_NAME[f]}" for f in MONEY_FIELDS]
    + [f"{_sql_label_or_word(f)} AS {FACT_NAME[f]}" for f in LABEL_FIELDS]
)

CAST_FIELDS_SQL = f"""WITH {LINES_CTE}
SELECT file_name AS FILE_NAME, CAST(line_no AS INTEGER) AS LINE_NO,
       {_CASTS}
FROM lines"""


def positive_amounts(df: DataFrame) -> DataFrame:
    """Lines whose amount, white space trimmed, reads as a double above 0 (Infinity kept, NaN not)."""
    value = double_of(F.regexp_replace(F.col("amount"), r"^\s+|\s+$", ""))
    return df.withColumn("AMOUNT_VALUE", value).where(~F.isnan("AMOUNT_VALUE") & (F.col("AMOUNT_VALUE") > 0))


def positive_amount_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that move a positive amount, with the amount as a number."""
    kept = positive_amounts(lines(spark, data_dir))
    return kept.select(
        F.col("file_name").alias("FILE_NAME"), F.col("line_no").cast("int").alias("LINE_NO"), "type", "amount", "nameOrig", "nameDest", "AMOUNT_VALUE"
    )


_TRIMMED = sql_double("regexp_replace(amount, '^\\s+|\\s+$', '', 'g')")

POSITIVE_AMOUNT_FILTER_SQL = f"""WITH {LINES_CTE}, v AS (SELECT *, {_TRIMMED} AS AMOUNT_VALUE FROM lines)
SELECT file_name AS FILE_NAME, CAST(line_no AS INTEGER) AS LINE_NO, type, amount, nameOrig, nameDest, AMOUNT_VALUE
FROM v WHERE NOT isnan(AMOUNT_VALUE) AND AMOUNT_VALUE > 0"""


def with_processing_date(df: DataFrame, at=None) -> DataFrame:
    """Add PROCESSING_DATE, one instant for the whole batch: ``at``, else the query's start."""
    stamp = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn("PROCESSING_DATE", stamp)


def processing_date(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    """positive_amount_filter rows stamped with one processing instant."""
    return with_processing_date(positive_amount_filter(spark, data_dir), at)





def _sql_inferred_step() -> str:
    whole = (
        f"(CASE WHEN regexp_full_match(step, '{INT_RE}') THEN TRY_CAST(step AS BIGINT) "
        f"WHEN regexp_full_match(step, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND abs(TRY_CAST(step AS DOUBLE)) < 9e18 THEN CAST(trunc(TRY_CAST(step AS DOUBLE)) AS BIGINT) END)"
    )
    return f"(CASE WHEN {whole} BETWEEN -2147483648 AND 2147483647 THEN CAST({whole} AS INTEGER) END)"


def _sql_inferred_label(field: str) -> str:
    return (
        f"(CASE WHEN {field}__type IN ('int', 'bigint', 'double') THEN {sql_double(field)} <> 0 "
        f"WHEN lower({field}) IN ('true', 't', 'yes', 'y', '1') THEN true "
        f"WHEN lower({field}) IN ('false', 'f', 'no', 'n', '0') THEN false END)"
    )


def day_rows_sql(day: int | None = None) -> str:
    """DuckDB: the fact rows, without the load instant, of the files of one day, or of all, typed by inference."""
    m = {f: f"{sql_double(f)} AS {FACT_NAME[f]}" for f in MONEY_FIELDS}
    only_day = f"WHERE file_name LIKE '%day{day:02d}%' " if day is not None else ""
    return f"""WITH {FILE_TYPES_CTE.replace("FROM lines GROUP BY", f"FROM lines {only_day}GROUP BY")}
SELECT md5(concat_ws('-', {_sql_inferred_text('step')}, nameOrig, {_sql_inferred_text('amount')})) AS TRANS_ID,
       {_sql_inferred_step()} AS STEP, type AS TYPE, {m['amount']}, nameOrig AS NAME_ORIG,
       {m['oldbalanceOrg']}, {m['newbalanceOrig']}, nameDest AS NAME_DEST,
       {m['oldbalanceDest']}, {m['newbalanceDest']},
       {_sql_inferred_label('isFraud')} AS IS_FRAUD, {_sql_inferred_label('isFlaggedFraud')} AS IS_FLAGGED_FRAUD
FROM lines l JOIN types t ON l.file_name = t.file_name"""


# The rows process_day loads for day 1, and csv_history_backfill for all days, without their load instant.
PROCESS_DAY_ROWS_SQL = day_rows_sql(1)
CSV_HISTORY_ROWS_SQL = day_rows_sql()
