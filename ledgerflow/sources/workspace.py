"""Where jobs keep the tables they write.

Jobs that land files or build tables write below the shared folder the cluster names
in ``spark.checkpoint.dir`` (the same folder ``DataFrame.checkpoint`` uses), each run
in a fresh sub-folder, so an executor lost mid-job finds its inputs on shared
storage. Nothing is written to a machine-local temporary folder on a cluster; only a
session running with a ``local`` master and no checkpoint folder gets a fresh
temporary one, which is then also set as its checkpoint folder.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises when a cluster session names none: a job cannot pick a folder every
    executor sees.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="ledgerflow-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    shared_root(spark)
    return f"{shared_root(spark)}/ledgerflow/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder (see ``shared_root``)."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh folder on shared storage and read it back.

    This cuts the lineage: a lost executor costs the running step only. Spark also knows the
    table's size when it plans a join.
    """
    path = new_workspace(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
