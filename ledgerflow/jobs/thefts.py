"""Jobs that follow stolen money through the feed and the agents' own transfers."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs.common import FACT_CTE, agent_transfers, fact, sql_cents
from ledgerflow.operators import round_trips, thefts


def theft_reassembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thefts moved in several pieces put back together: the victim's balance, what left it, what was stopped."""
    return thefts.reassembled_thefts(fact(spark, data_dir, lineage=True))


THEFT_REASSEMBLY_SQL = f"""WITH {FACT_CTE},
r AS (
  SELECT FILE_NAME, LINE_NO, STEP, {sql_cents('OLD_BALANCE_ORIG')} AS O, {sql_cents('NEW_BALANCE_ORIG')} AS N, IS_FLAGGED_FRAUD AS F
  FROM fact
  WHERE TYPE = 'TRANSFER' AND IS_FRAUD AND STEP IS NOT NULL AND isfinite(OLD_BALANCE_ORIG) AND isfinite(NEW_BALANCE_ORIG)
),
c AS (SELECT *, coalesce(O > 0 AND O = lag(N) OVER w, false) AS C FROM r WINDOW w AS (PARTITION BY FILE_NAME, STEP ORDER BY LINE_NO)),
t AS (SELECT *, count(*) FILTER (WHERE NOT C) OVER (PARTITION BY FILE_NAME, STEP ORDER BY LINE_NO) AS T FROM c)
SELECT FILE_NAME, min(LINE_NO) AS LINE_NO, STEP, CAST(arg_min(O, LINE_NO) AS DOUBLE) AS BALANCE, CAST(arg_max(N, LINE_NO) AS DOUBLE) AS REMAINING,
       CAST(arg_min(O, LINE_NO) - arg_max(N, LINE_NO) AS DOUBLE) AS STOLEN, count(*) AS N_PIECES, count(*) FILTER (WHERE F) AS N_STOPPED
FROM t GROUP BY FILE_NAME, STEP, T"""


def fraud_pair_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fraudulent transfer followed to its cash-out and to what that agent sent on within a day."""
    return thefts.fraud_pair_chains(fact(spark, data_dir, lineage=True), agent_transfers(spark, data_dir))


_PAIRED = "row_number() OVER (PARTITION BY STEP, AMOUNT ORDER BY FILE_NAME, LINE_NO) AS K"

FRAUD_PAIR_CHAINS_SQL = f"""WITH {FACT_CTE},
r AS (SELECT * FROM fact WHERE IS_FRAUD AND STEP IS NOT NULL AND isfinite(AMOUNT) AND AMOUNT > 0),
t AS (SELECT *, {_PAIRED} FROM r WHERE TYPE = 'TRANSFER' AND IS_FLAGGED_FRAUD IS DISTINCT FROM true),
c AS (SELECT *, {_PAIRED} FROM r WHERE TYPE = 'CASH_OUT'),
p AS (
  SELECT t.FILE_NAME, t.LINE_NO, t.STEP, t.AMOUNT, t.NAME_ORIG AS VICTIM, c.K IS NOT NULL AS CASHED_OUT, c.NAME_DEST AS AGENT
  FROM t LEFT JOIN c ON t.STEP = c.STEP AND t.AMOUNT = c.AMOUNT AND t.K = c.K
),
a AS (SELECT DISTINCT * FROM agent_transfers)
SELECT p.FILE_NAME, p.LINE_NO, p.STEP, p.AMOUNT, p.VICTIM, p.CASHED_OUT, p.AGENT, count(a.transfer_id) AS N_NEXT,
       CAST(sum(a.amount) AS DECIMAL(30, 2)) AS AMOUNT_NEXT, count(DISTINCT a.receiver) AS N_RECEIVERS, min(a.step) AS FIRST_NEXT_STEP
FROM p LEFT JOIN a ON a.agent = p.AGENT AND a.step BETWEEN p.STEP + 1 AND p.STEP + 24
GROUP BY ALL"""


def stolen_cash_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which transfers of cash-out agents passed on stolen cash, to whom and how much, first in, first out."""
    return thefts.stolen_cash_traces(fact(spark, data_dir, lineage=True), agent_transfers(spark, data_dir))


STOLEN_CASH_TRACING_SQL = f"""WITH {FACT_CTE},
m AS (
  SELECT NAME_DEST AS A, STEP AS S, 0 AS K, FILE_NAME AS F, LINE_NO AS L, {sql_cents('AMOUNT')} AS M, coalesce(IS_FRAUD, false) AS X, NULL AS R
  FROM fact WHERE TYPE = 'CASH_OUT' AND NAME_DEST IS NOT NULL AND STEP IS NOT NULL AND {sql_cents('AMOUNT')} > 0
  UNION ALL
  SELECT DISTINCT agent, step, 1, NULL, transfer_id, amount, false, receiver
  FROM agent_transfers WHERE agent IS NOT NULL AND step IS NOT NULL AND amount > 0
),
t AS (
  SELECT *, sum(M) FILTER (WHERE K = 0) OVER w AS C, coalesce(sum(M) FILTER (WHERE K = 1) OVER w, 0) AS P
  FROM m WINDOW w AS (PARTITION BY A ORDER BY S, K, F, L ROWS UNBOUNDED PRECEDING)
),
u AS (SELECT *, P + least(0, min(coalesce(C, 0) - P) OVER (PARTITION BY A ORDER BY S, K, F, L ROWS UNBOUNDED PRECEDING)) AS U FROM t),
v AS (SELECT *, coalesce(lag(U) OVER (PARTITION BY A ORDER BY S, K, F, L), 0) AS B FROM u)
SELECT v.L AS TRANSFER_ID, v.A AS AGENT, v.S AS STEP, v.R AS RECEIVER, CAST(v.M AS DECIMAL(20, 2)) AS AMOUNT,
       CAST(sum(least(v.U, c.C) - greatest(v.B, c.C - c.M)) AS DECIMAL(20, 2)) AS STOLEN
FROM v JOIN v c ON v.K = 1 AND c.K = 0 AND c.X AND c.A = v.A AND c.C > v.B AND c.C - c.M < v.U AND v.U > v.B
GROUP BY ALL"""


def money_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose money is back at the paying account within four payments, a sign of laundering."""
    return round_trips.money_round_trips(fact(spark, data_dir, lineage=True), agent_transfers(spark, data_dir))


MONEY_ROUND_TRIPS_SQL = f"""WITH {FACT_CTE},
p AS (
  SELECT NAME_ORIG AS A, NAME_DEST AS B, STEP AS S, FILE_NAME AS F, LINE_NO AS L
  FROM fact WHERE TYPE IN ('TRANSFER', 'CASH_OUT') AND isfinite(AMOUNT) AND AMOUNT > 0
  UNION ALL
  SELECT DISTINCT agent, receiver, step, NULL, transfer_id FROM agent_transfers WHERE amount > 0
),
q AS (SELECT * FROM p WHERE A <> B AND S IS NOT NULL AND A IN (SELECT B FROM p) AND B IN (SELECT A FROM p)),
e AS (SELECT DISTINCT A, B, S FROM q),
r AS (
  SELECT q.F, q.L, q.A, q.S, 2 AS N, x.S AS T FROM q JOIN e x ON x.A = q.B AND x.B = q.A AND x.S >= q.S
  UNION ALL
  SELECT q.F, q.L, q.A, q.S, 3, y.S FROM q JOIN e x ON x.A = q.B AND x.S >= q.S AND x.B <> q.A
  JOIN e y ON y.A = x.B AND y.B = q.A AND y.S >= x.S
  UNION ALL
  SELECT q.F, q.L, q.A, q.S, 4, z.S FROM q JOIN e x ON x.A = q.B AND x.S >= q.S AND x.B <> q.A
  JOIN e y ON y.A = x.B AND y.S >= x.S AND y.B <> q.A AND y.B <> q.B
  JOIN e z ON z.A = y.B AND z.B = q.A AND z.S >= y.S
)
SELECT F AS FILE_NAME, CAST(L AS INTEGER) AS LINE_NO, A AS ACCOUNT, S AS STEP, min(N) AS N_PAYMENTS, min(T) AS BACK_STEP
FROM r WHERE F IS NOT NULL GROUP BY ALL"""
