"""Money-flow graph jobs: mule clusters, centrality, and where fraud money went."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs.common import FACT_CTE, fact
from ledgerflow.operators import graph
from ledgerflow.sources.workspace import ensure_checkpoint_dir


def transfer_chain_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts grouped into connected clusters by transfers and cash-outs."""
    ensure_checkpoint_dir(spark)
    return graph.connected_components(graph.transfer_edges(fact(spark, data_dir)))


def account_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts ranked by weighted PageRank over the money-flow graph."""
    ensure_checkpoint_dir(spark)
    return graph.pagerank(graph.weighted_edges(fact(spark, data_dir)))


def fraud_reach_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts within three forward-in-time hops of fraud origins."""
    ensure_checkpoint_dir(spark)
    return graph.reach_within_hops(fact(spark, data_dir), 3)


_LEVEL = """SELECT e.dst AS a, min(e.STEP) AS fs FROM e JOIN {prev} p ON e.src = p.a AND e.STEP >= p.fs
      WHERE e.dst NOT IN (SELECT a FROM {seen}) GROUP BY e.dst"""

FRAUD_REACH_HOPS_SQL = f"""WITH {FACT_CTE},
e AS (SELECT NAME_ORIG AS src, NAME_DEST AS dst, STEP, IS_FRAUD FROM fact
      WHERE NAME_ORIG IS NOT NULL AND NAME_DEST IS NOT NULL AND STEP IS NOT NULL AND AMOUNT > 0),
l0 AS (SELECT src AS a, min(STEP) AS fs FROM e WHERE IS_FRAUD GROUP BY src),
l1 AS ({_LEVEL.format(prev="l0", seen="l0")}),
s1 AS (SELECT a FROM l0 UNION ALL SELECT a FROM l1),
l2 AS ({_LEVEL.format(prev="l1", seen="s1")}),
s2 AS (SELECT a FROM s1 UNION ALL SELECT a FROM l2),
l3 AS ({_LEVEL.format(prev="l2", seen="s2")})
SELECT a AS ACCOUNT, 0 AS HOPS, fs AS FIRST_STEP FROM l0
UNION ALL SELECT a, 1, fs FROM l1
UNION ALL SELECT a, 2, fs FROM l2
UNION ALL SELECT a, 3, fs FROM l3"""
