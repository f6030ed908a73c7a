"""Per-transaction fraud features over the fact rows of the feed."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs.common import FACT_CTE, fact, sql_cents, sql_day, sql_hour
from ledgerflow.operators import accounts, drift, features

FIXED_FACT = [
    "TRANS_ID",
    "STEP",
    "TYPE",
    "AMOUNT",
    "NAME_ORIG",
    "OLD_BALANCE_ORIG",
    "NEW_BALANCE_ORIG",
    "NAME_DEST",
    "OLD_BALANCE_DEST",
    "NEW_BALANCE_DEST",
    "IS_FRAUD",
    "IS_FLAGGED_FRAUD",
]


def balance_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row's balance movement on both sides and its gap from the booked amount."""
    df = features.with_balance_changes(fact(spark, data_dir))
    return df.select(
        "TRANS_ID", "STEP", "TYPE", "AMOUNT", "NAME_ORIG", "NAME_DEST", "ORIG_DELTA", "DEST_DELTA", "ORIG_ERROR", "DEST_ERROR"
    )


_EXPECTED = f"(CASE WHEN TYPE = 'CASH_IN' THEN {sql_cents('AMOUNT')} ELSE -{sql_cents('AMOUNT')} END)"
_ORIG_DELTA = f"({sql_cents('NEW_BALANCE_ORIG')} - {sql_cents('OLD_BALANCE_ORIG')})"
_DEST_DELTA = f"({sql_cents('NEW_BALANCE_DEST')} - {sql_cents('OLD_BALANCE_DEST')})"
_CHANGES = f"""changes AS (
  SELECT *, {_ORIG_DELTA} AS OD, {_DEST_DELTA} AS DD,
         {_ORIG_DELTA} - {_EXPECTED} AS OE, {_DEST_DELTA} + {_EXPECTED} AS DE
  FROM fact
)"""

BALANCE_CHANGES_SQL = f"""WITH {FACT_CTE}, {_CHANGES}
SELECT TRANS_ID, STEP, TYPE, AMOUNT, NAME_ORIG, NAME_DEST,
       CAST(OD AS DOUBLE) AS ORIG_DELTA, CAST(DD AS DOUBLE) AS DEST_DELTA,
       CAST(OE AS DOUBLE) AS ORIG_ERROR, CAST(DE AS DOUBLE) AS DEST_ERROR
FROM changes"""


def fraud_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six label-free warning flags of each fact row."""
    df = features.with_fraud_indicators(fact(spark, data_dir))
    return df.select("TRANS_ID", "STEP", "TYPE", "AMOUNT", *features.INDICATORS)


_A = sql_cents("AMOUNT")
_FLAGS = f"""flags AS (
  SELECT *,
    coalesce({_A} > 0 AND {sql_cents('OLD_BALANCE_ORIG')} = {_A} AND {sql_cents('NEW_BALANCE_ORIG')} = 0, false) AS ORIG_DRAINED,
    coalesce({_A} > 0 AND {sql_cents('OLD_BALANCE_DEST')} = 0 AND {sql_cents('NEW_BALANCE_DEST')} = 0, false) AS DEST_UNTRACKED,
    coalesce(abs(OE) > 0.01, false) AS ORIG_MISMATCH,
    coalesce(abs(DE) > 0.01, false) AS DEST_MISMATCH,
    coalesce({_A} >= 10000000, false) AS LARGE_AMOUNT,
    coalesce({_A} = 0, false) AS ZERO_AMOUNT
  FROM changes
)"""

FRAUD_INDICATORS_SQL = f"""WITH {FACT_CTE}, {_CHANGES}, {_FLAGS}
SELECT TRANS_ID, STEP, TYPE, AMOUNT, ORIG_DRAINED, DEST_UNTRACKED, ORIG_MISMATCH, DEST_MISMATCH, LARGE_AMOUNT, ZERO_AMOUNT
FROM flags"""


def transfer_cashout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers paired with equal cash-outs of the same step, n-th with n-th by key."""
    return accounts.transfer_cashout_pairs(fact(spark, data_dir))


TRANSFER_CASHOUT_PAIRS_SQL = f"""WITH {FACT_CTE},
t AS (SELECT STEP, AMOUNT, TRANS_ID, row_number() OVER (PARTITION BY STEP, AMOUNT ORDER BY TRANS_ID) AS n
      FROM fact WHERE AMOUNT > 0 AND STEP IS NOT NULL AND TYPE = 'TRANSFER'),
c AS (SELECT STEP, AMOUNT, TRANS_ID, row_number() OVER (PARTITION BY STEP, AMOUNT ORDER BY TRANS_ID) AS n
      FROM fact WHERE AMOUNT > 0 AND STEP IS NOT NULL AND TYPE = 'CASH_OUT')
SELECT t.STEP, t.AMOUNT, t.TRANS_ID AS TRANSFER_ID, c.TRANS_ID AS CASH_OUT_ID
FROM t JOIN c ON t.STEP = c.STEP AND t.AMOUNT = c.AMOUNT AND t.n = c.n"""


def transaction_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, hour of day and the kind of each party of every fact row."""
    df = features.with_metadata(fact(spark, data_dir))
    return df.select("TRANS_ID", "STEP", "DAY", "HOUR", "ORIG_KIND", "DEST_KIND")


TRANSACTION_METADATA_SQL = f"""WITH {FACT_CTE}
SELECT TRANS_ID, STEP, {sql_day()} AS DAY, {sql_hour()} AS HOUR,
       substring(NAME_ORIG, 1, 1) AS ORIG_KIND, substring(NAME_DEST, 1, 1) AS DEST_KIND
FROM fact"""


def ml_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One numeric feature row and label per labelled fact row."""
    return features.feature_table(fact(spark, data_dir))


_ONE_HOT = ",\n       ".join(
    f"CASE WHEN TYPE = '{t}' THEN 1 ELSE 0 END AS T_{t}" for t in ["CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER"]
)
_F01 = ",\n       ".join(
    f"CAST({n} AS INTEGER) AS F_{n}" for n in features.INDICATORS
)

_FEATURES = f"""CASE WHEN AMOUNT >= 0 THEN ln(1 + AMOUNT) END AS LOG_AMOUNT, {sql_hour()} AS HOUR,
       {_ONE_HOT},
       CAST(OD AS DOUBLE) AS ORIG_DELTA, CAST(DD AS DOUBLE) AS DEST_DELTA,
       CAST(OE AS DOUBLE) AS ORIG_ERROR, CAST(DE AS DOUBLE) AS DEST_ERROR,
       {_F01},
       CAST(IS_FRAUD AS INTEGER) AS LABEL"""

ML_FEATURE_TABLE_SQL = f"""WITH {FACT_CTE}, {_CHANGES}, {_FLAGS}
SELECT TRANS_ID, {_FEATURES}
FROM flags WHERE IS_FRAUD IS NOT NULL"""


def feature_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day from 25 on has moved, feature by feature, from the training days 1 to 24."""
    return drift.feature_drift(fact(spark, data_dir, lineage=True))


_PLAIN = ["HOUR", *[f"T_{t}" for t in ["CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER"]], *[f"F_{n}" for n in features.INDICATORS], "LABEL"]
_GROUPED = {"LOG_AMOUNT": "CASE WHEN isfinite(LOG_AMOUNT) THEN floor(LOG_AMOUNT) ELSE LOG_AMOUNT END"}
_GROUPED |= {c: f"sign({c}) * (1 + floor(ln(1 + abs({c}))))" for c in drift.MOVEMENTS}
_GROUPED |= {c: c for c in _PLAIN}
_VALUES = "\n  UNION ALL ".join(f"SELECT D, '{f}' AS FEATURE, coalesce(CAST({g} AS VARCHAR), 'NULL') AS G FROM m" for f, g in _GROUPED.items())

FEATURE_DRIFT_BY_DAY_SQL = f"""WITH {FACT_CTE}, {_CHANGES}, {_FLAGS},
m AS (
  SELECT CASE WHEN FILE_DAY > 24 THEN FILE_DAY ELSE 0 END AS D, {_FEATURES}
  FROM flags WHERE IS_FRAUD IS NOT NULL AND FILE_DAY BETWEEN 1 AND 31
),
v AS (
  {_VALUES}
),
s AS (SELECT D, FEATURE, G, count(*) / sum(count(*)) OVER (PARTITION BY D, FEATURE) AS P FROM v GROUP BY D, FEATURE, G),
n AS (SELECT D, count(*) AS N_ROWS FROM m WHERE D > 0 GROUP BY D),
g AS (SELECT DISTINCT n.D, N_ROWS, FEATURE, G FROM n, s)
SELECT g.D AS DAY, g.FEATURE, N_ROWS, sum(abs(coalesce(a.P, 0) - coalesce(b.P, 0))) / 2 AS DRIFT
FROM g LEFT JOIN s a ON a.D = g.D AND a.FEATURE = g.FEATURE AND a.G = g.G LEFT JOIN s b ON b.D = 0 AND b.FEATURE = g.FEATURE AND b.G = g.G
GROUP BY ALL"""
