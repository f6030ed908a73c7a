"""Day files as their senders write them: one headed CSV file per source and day.

A field may hold anything, line breaks included, so a file is parsed as a whole by one task; many
files are read side by side. Columns are bound by the names in each file's own header, whatever
their order. Further columns are ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.quality import small_or_none
from ledgerflow.schema import RAW_FIELDS
from ledgerflow.sources.feed import CSV_OPTIONS, CSV_READ_OPTIONS
from ledgerflow.sources.workspace import materialize


def write_day_files(lines: DataFrame, root: str) -> None:
    """One headed CSV file per file_name below ``root``, with its lines in order and each line once.

    Lines are gathered by file once, which serves the removal of copies, the order and the write.
    """
    (
        lines.repartition("file_name")
        .dropDuplicates(["file_name", "line_no"])
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", *RAW_FIELDS)
        .write.options(**CSV_OPTIONS)
        .partitionBy("file_name")
        .csv(root)
    )


def _headers(spark: SparkSession, root: str) -> DataFrame:
    """file_name and names: the column names in the first line of each file."""
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id(), "value")
    first = spark.read.schema("value string, file_name string").text(root).select("file_name", place.alias("line"))
    names = F.split(F.regexp_replace("line.value", '["\ufeff\r]', ""), ",")
    return first.groupBy("file_name").agg(F.min("line").alias("line")).select("file_name", names.alias("names"))


def read_day_files(spark: SparkSession, root: str) -> DataFrame:
    """file_name and the eleven fields, as text, of every line of the files that ``write_day_files`` lays out.

    A file without one of the eleven names in its header raises ValueError.
    """
    headers = materialize(_headers(spark, root), "headers")
    lacking = headers.where(F.size(F.array_except(F.array(*map(F.lit, RAW_FIELDS)), "names")) > 0).first()
    if lacking:
        raise ValueError(f"{lacking['file_name']} has no usable header: {lacking['names']}")
    orders = [r["names"] for r in headers.select("names").distinct().limit(2).collect()]
    width = headers.agg(F.max(F.size("names"))).first()[0] or 0
    cells = [f"cell{i}" for i in range(width)]
    schema = ", ".join(f"{c} string" for c in [*cells, "file_name"])
    rows = spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("multiLine", "true").csv(root)
    if len(orders) < 2:
        return rows.select("file_name", *[F.col(cells[orders[0].index(f)]).alias(f) for f in RAW_FIELDS if orders])
    rows = rows.join(small_or_none(headers), "file_name")
    return rows.select("file_name", *[F.array(*cells)[F.array_position("names", f) - 1].alias(f) for f in RAW_FIELDS])
