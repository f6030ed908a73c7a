"""Writing the transaction fact table and the processed zone.

A sink is a format name plus options, so the same calls write Parquet folders, JDBC
tables or any connector installed on the cluster.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import day_of_step
from ledgerflow.schema import FACT_COLUMNS
from ledgerflow.sources.feed import CSV_OPTIONS


# Keys are hex text, which zstd stores in half its length.
STORED = {"compression": "zstd"}


def append_fact(df: DataFrame, target: str = None, format: str = "parquet", **options) -> None:
    """Append rows to the fact table; a rerun appends them again.

    Write errors propagate, so a failed write fails the job. File sinks commit
    atomically per job, so earlier content stays intact.
    """
    if format == "parquet":
        options = STORED | options
    writer = df.write.format(format).mode("append").options(**options)
    if target is None:
        writer.save()
    else:
        writer.save(target)


def read_fact(spark: SparkSession, target: str, format: str = "parquet", **options) -> DataFrame:
    """Read the fact table back in its column order."""
    reader = spark.read.format(format).options(**options)
    df = reader.load(target) if target is not None else reader.load()
    return df.select(*FACT_COLUMNS)


def archive(fact: DataFrame, path: str) -> None:
    """Archive fact rows as Parquet partitioned by DAY, replacing written days only.

    DAY = (STEP - 1) div 24 + 1; rows with NULL STEP go to the NULL-day partition.
    Writing the same days again replaces them, so archiving twice keeps one copy. Each task writes
    the rows it reads, without a shuffle; loads follow the days, so a task holds few of them.
    """
    (
        fact.withColumn("DAY", day_of_step("STEP"))
        .write.mode("overwrite")
        .options(**STORED)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("DAY")
        .parquet(path)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the processed-zone archive back: the fact columns plus DAY."""
    return spark.read.parquet(path).select(*FACT_COLUMNS, F.col("DAY").cast("int"))


def export_csv(df: DataFrame, path: str) -> None:
    """Replace a processed-zone folder with headed CSV; no earlier rows remain."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def resize(df: DataFrame, n: int, shuffle: bool = True) -> DataFrame:
    """Change the partition count (and so the output file count) without touching rows.

    With ``shuffle`` the rows are redistributed round-robin into ``n`` partitions
    while the stages before keep their own parallelism; this is the right choice when
    ``n`` is small against the data. Without it, neighbouring partitions are merged
    (``coalesce``), which avoids a shuffle but also runs the upstream work in at most
    ``n`` tasks.
    """
    if n < 1:
        raise ValueError("partition count must be positive")
    return df.repartition(n) if shuffle else df.coalesce(n)
