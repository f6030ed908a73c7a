"""Running totals over keys that may hold any share of all rows.

A window over a busy key would put all its rows into one task. Here rows are dealt into blocks in
their order, each key's totals run within its blocks, and what the earlier blocks add comes from a
small table with one row per key and block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.sources.workspace import materialize

COMBINE = {"sum": F.sum, "min": F.min, "max": F.max}


def in_blocks(rows: DataFrame, keys: Sequence[str], order: Sequence[str], blocks: int | None = None) -> DataFrame:
    """``rows`` with a BLOCK that rises along ``keys`` and ``order``, written to shared storage.

    Blocks have about equal numbers of rows (by default, as many blocks as shuffle partitions).
    """
    n = blocks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(n, *keys, *order)
    return materialize(dealt.withColumn("BLOCK", F.spark_partition_id()), "blocks")


def with_running(blocks: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: tuple[str, Column]) -> DataFrame:
    """Adds totals of each key's rows up to the present one, as name=(``sum``, ``min`` or ``max``, column).

    ``blocks`` comes from ``in_blocks`` with the same keys and order, which must not leave ties.
    Nulls add nothing.
    """
    here = Window.partitionBy(*keys, "BLOCK").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy("BLOCK").rowsBetween(Window.unboundedPreceding, -1)
    valued = blocks.withColumns({name: c for name, (_, c) in totals.items()})
    per_block = valued.groupBy(*keys, "BLOCK").agg(*[COMBINE[how](name).alias(name) for name, (how, _) in totals.items()])
    before = per_block.select(*keys, "BLOCK", *[COMBINE[how](name).over(earlier).alias(f"{name}_BEFORE") for name, (how, _) in totals.items()])
    joined = valued.withColumns({name: COMBINE[how](name).over(here) for name, (how, _) in totals.items()}).join(before, [*keys, "BLOCK"])

    def both(name: str, how: str) -> Column:
        a, b = F.col(name), F.col(f"{name}_BEFORE")
        return F.coalesce(a + b, a, b) if how == "sum" else (F.least if how == "min" else F.greatest)(a, b)

    return joined.withColumns({name: both(name, how) for name, (how, _) in totals.items()}).drop(*[f"{name}_BEFORE" for name in totals])
