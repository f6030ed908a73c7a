"""Shared inputs of the jobs, and SQL fragments for the checks that restate them.

The SQL fragments type the feed the same way the library does, in DuckDB's
dialect, so a check can compare a job with a query over the same Parquet tables.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.typing import to_fact
from ledgerflow.schema import FACT_NAME, LABEL_FIELDS, MONEY_FIELDS
from ledgerflow.sources.feed import distinct_lines, read_deliveries, read_feed


def table_path(data_dir: str, name: str) -> str:
    """The Parquet path of one table under a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line as delivered (a redelivered file twice)."""
    return read_feed(spark, table_path(data_dir, "feed_lines"))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line once: copies of one (file_name, line_no) count once."""
    return distinct_lines(feed(spark, data_dir))


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery log."""
    return read_deliveries(spark, table_path(data_dir, "feed_files"))


def agent_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers that cash-out agents report to have sent themselves."""
    return spark.read.parquet(table_path(data_dir, "agent_transfers"))


def txn_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five transaction types and their reference data."""
    return spark.read.parquet(table_path(data_dir, "txn_types"))


def fact(spark: SparkSession, data_dir: str, lineage: bool = False, at=None) -> DataFrame:
    """The fact rows the feed loads into, typed by the fixed fact schema.

    Analytics on a loaded warehouse read the fact table; here the same rows are
    derived from the feed in one plan, so the job's work grows with the feed.
    """
    return to_fact(lines(spark, data_dir), at=at, lineage=lineage)


# ------------------------------------------------------------------ SQL fragments

NUMBER_RE = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
INT_RE = r"[+-]?[0-9]+"


def sql_double(x: str) -> str:
    """DuckDB: decimal or exponent text, NaN or Infinity as DOUBLE, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '{NUMBER_RE}') THEN TRY_CAST({x} AS DOUBLE) "
        f"WHEN regexp_full_match({x}, '[+-]?NaN') THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_full_match({x}, '[+]?Infinity') THEN CAST('Infinity' AS DOUBLE) "
        f"WHEN {x} = '-Infinity' THEN CAST('-Infinity' AS DOUBLE) END)"
    )


def sql_finite_double(x: str) -> str:
    """DuckDB: the text as a finite DOUBLE, else NULL."""
    return f"(CASE WHEN regexp_full_match({x}, '{NUMBER_RE}') AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END)"


def sql_int32(x: str) -> str:
    """DuckDB: optionally signed digits within 32 bits as INTEGER, else NULL."""
    return f"(CASE WHEN regexp_full_match({x}, '{INT_RE}') THEN TRY_CAST({x} AS INTEGER) END)"


def sql_label(x: str) -> str:
    """DuckDB: integer text 0 false, other integers true, else NULL."""
    return f"(CASE WHEN regexp_full_match({x}, '{INT_RE}') THEN NOT regexp_full_match({x}, '[+-]?0+') END)"


def sql_jvm_text(x: str) -> str:
    """DuckDB: a DOUBLE in the JVM's text form (52537.8, 1.0E7, NaN, Infinity)."""
    return (
        f"(CASE WHEN isnan({x}) THEN 'NaN' WHEN isinf({x}) AND {x} > 0 THEN 'Infinity' "
        f"WHEN isinf({x}) THEN '-Infinity' "
        f"WHEN abs({x}) >= 1e7 OR (abs({x}) < 1e-3 AND {x} <> 0) "
        f"THEN regexp_replace(printf('%.14E', {x}), '(\\.\\d+?)0*E\\+?(-?)0*(\\d)', '\\1E\\2\\3') "
        f"ELSE CAST({x} AS VARCHAR) END)"
    )


def sql_cents(x: str) -> str:
    """DuckDB: a finite DOUBLE rounded to cents as DECIMAL(38,2), else NULL."""
    return f"(CASE WHEN isfinite({x}) THEN CAST({x} AS DECIMAL(38,2)) END)"


def sql_money_sum(x: str) -> str:
    """DuckDB: exact sum in cents of the finite values, returned as DOUBLE."""
    return f"CAST(sum({sql_cents(x)}) AS DOUBLE)"


# Every line once.
LINES_CTE = "lines AS (SELECT DISTINCT ON (file_name, line_no) * FROM feed_lines)"

_typed = ",\n    ".join(
    [f"{sql_int32('step')} AS STEP", "type AS TYPE", "nameOrig AS NAME_ORIG", "nameDest AS NAME_DEST"]
    + [f"{sql_double(f)} AS {FACT_NAME[f]}" for f in MONEY_FIELDS]
    + [f"{sql_label(f)} AS {FACT_NAME[f]}" for f in LABEL_FIELDS]
)

# The fact rows with their lineage: FILE_NAME, LINE_NO and FILE_DAY next to the typed columns.
FACT_CTE = f"""{LINES_CTE},
typed AS (
  SELECT file_name AS FILE_NAME, CAST(line_no AS INTEGER) AS LINE_NO,
    TRY_CAST(regexp_extract(file_name, 'day([0-9]{{2}})', 1) AS INTEGER) AS FILE_DAY,
    {_typed}
  FROM lines
),
fact AS (
  SELECT md5(concat_ws('-', CAST(STEP AS VARCHAR), NAME_ORIG, {sql_jvm_text('AMOUNT')})) AS TRANS_ID, *
  FROM typed
)"""

# DAY of a step, NULL for NULL: (STEP - 1) div 24 + 1, truncating toward zero.
def sql_day(step: str = "STEP") -> str:
    return f"(CAST(trunc(({step} - 1) / 24) AS INTEGER) + 1)"


def sql_hour(step: str = "STEP") -> str:
    return f"(CAST((({step} - 1) % 24 + 24) % 24 AS INTEGER))"
