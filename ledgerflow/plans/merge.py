"""Keyed upserts and partition replacement on Parquet tables.

A keyed table is stored as successive versions, one folder each; a merge reads the
current version, replaces the rows whose key comes in again, adds the new keys and
writes the next version. The merge is one shuffle on the key (an anti-join and a
union), never a driver-side loop over rows, and re-running it on the same input
gives the same table. A table bucketed on its key is not shuffled by a merge at
all: only the incoming rows move to the table's buckets.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import STORED


class VersionedTable:
    """A Parquet table under ``root`` whose current content is its newest version folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = None

    def read(self) -> DataFrame:
        if self.version is None:
            raise FileNotFoundError(f"{self.root} has no version yet")
        return self.spark.read.parquet(self.version)

    def write(self, df: DataFrame) -> None:
        path = f"{self.root}/v-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").options(**STORED).parquet(path)
        self.version = path


class BucketedTable(VersionedTable):
    """A versioned table whose versions are bucketed and sorted on ``keys``.

    Each version is saved as an external catalog table (its files stay under
    ``root``), so a scan of it carries the bucketing: a join on ``keys`` with input
    hash-partitioned into the same number of partitions reads the table without a
    shuffle, and only the incoming side moves. ``buckets`` defaults to the session's
    shuffle partition count, which is what an aggregation on the keys produces.
    """

    def __init__(self, spark: SparkSession, root: str, keys, buckets: int | None = None):
        super().__init__(spark, root)
        self.keys = list(keys)
        self.buckets = int(buckets or spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = None

    def read(self) -> DataFrame:
        if self.name is None:
            raise FileNotFoundError(f"{self.root} has no version yet")
        return self.spark.table(self.name)

    def write(self, df: DataFrame) -> None:
        tag = uuid.uuid4().hex[:12]
        path = f"{self.root}/v-{tag}"
        name = f"ledgerflow_version_{tag}"
        (
            df.write.mode("errorifexists")
            .bucketBy(self.buckets, *self.keys)
            .sortBy(*self.keys)
            .options(path=path, **STORED)
            .saveAsTable(name)
        )
        if self.name is not None:
            # The previous version is external: dropping its catalog entry keeps its files.
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.version, self.name = path, name


def latest_per_key(incoming: DataFrame, keys, order_col: str) -> DataFrame:
    """One row per key: the row with the largest ``order_col`` (the latest delivery)."""
    keys = list(keys)
    others = [c for c in incoming.columns if c not in keys]
    picked = incoming.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order_col)).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def upsert(table: VersionedTable, incoming: DataFrame, keys) -> None:
    """Merge ``incoming`` (one row per key) into ``table``: update present keys, insert new ones.

    On a ``BucketedTable`` bucketed on ``keys`` the anti-join reads the table
    bucket by bucket and only ``incoming`` is shuffled.
    """
    keys = list(keys)
    if table.version is None:
        if isinstance(table, BucketedTable):
            incoming = incoming.repartition(table.buckets, *table.keys)
        table.write(incoming)
        return
    kept = table.read().join(incoming.select(*keys), keys, "left_anti")
    table.write(kept.unionByName(incoming))


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions it holds."""
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", **STORED)
        .partitionBy(partition_col)
        .parquet(path)
    )
