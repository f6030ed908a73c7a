"""Reading delivered transaction lines.

The feed arrives as headed CSV day files, one per source and day. As a table, each
row is one delivered line: ``file_name``, ``line_no`` and the eleven fields as text.
A redelivered file appears twice; rows equal in file name and line number are copies
of one line.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.schema import DAY_FILE_SCHEMA, FEED_LINE_COLUMNS, RAW_FIELDS, RAW_ZONE_SCHEMA

# CSV dialect of the raw zone: RFC 4180 quoting, white space and case kept as written.
# A NULL field is written as nothing and an empty text as "", so the two stay apart.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Staged and landed text is stored packed; readers unpack it by the file's ending.
PACKED = {"compression": "gzip"}

# Reading back: an unquoted empty field is NULL, a quoted empty one the empty text.
# The reader marks unquoted empty fields with a control character that never occurs in
# field text and turns exactly that mark into NULL.
CSV_READ_OPTIONS = dict(CSV_OPTIONS, nullValue="\u0000")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The delivered lines table (Parquet), columns pruned to the feed's own."""
    return spark.read.parquet(path).select(*FEED_LINE_COLUMNS)


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """The delivery log table (Parquet): one row per delivery of a file."""
    return spark.read.parquet(path)


def copied_files(lines: DataFrame) -> DataFrame:
    """Names (``copied``) of the files in which a line number repeats.

    Each line number sets one bit in a word of 64. A file with more lines than bits holds copies.
    Tasks combine the words of the lines they read, so little is shuffled, and no line itself is.
    """
    bits = F.bit_or(F.expr("shiftleft(1L, cast(line_no & 63 as int))"))
    words = lines.groupBy("file_name", F.expr("shiftright(line_no, 6)").alias("word")).agg(F.count(F.lit(1)).alias("n"), bits.alias("bits"))
    repeats = F.col("n") > F.coalesce(F.bit_count("bits"), F.lit(0))
    return words.where(repeats).select(F.col("file_name").alias("copied")).distinct()


def split_files(lines: DataFrame, copied: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of all files but those named in ``copied``, and the lines of these; no line is shuffled."""
    among = F.col("file_name").eqNullSafe(F.col("copied"))
    return lines.join(F.broadcast(copied), among, "left_anti"), lines.join(F.broadcast(copied), among, "left_semi")


def split_copies(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of files in which no line number repeats, and the lines of all other files."""
    return split_files(lines, copied_files(lines))


def once_each(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no), by a shuffle of all lines given."""
    return lines.dropDuplicates(["file_name", "line_no"])


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): a redelivered file counts once.

    Copies of a line are equal in every column, so any copy is the line. Exact
    repeats at other line numbers are kept. Only files that hold copies are
    shuffled; the lines of all others pass as they are read.
    """
    single, copied = split_copies(lines)
    return single.unionByName(once_each(copied))


def read_raw_strings(spark: SparkSession, paths, with_file=True) -> DataFrame:
    """Read headed day files with every field kept as text, nothing trimmed or cast.

    The header is checked against the eleven field names, so a file whose columns
    are reordered fails instead of shifting values. ``FILE_NAME`` is the stored path
    of each row's file when ``with_file`` is set.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = (
        spark.read.schema(DAY_FILE_SCHEMA)
        .options(**CSV_READ_OPTIONS)
        .option("enforceSchema", "false")
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )
    if with_file:
        df = df.select(F.col("_metadata.file_path").alias("FILE_NAME"), *RAW_FIELDS)
    return df


def read_transactions(spark: SparkSession, path, infer: bool = True) -> DataFrame:
    """Read a headed transaction CSV, inferring column types as the original job did.

    With ``infer=False`` every field is read as text under the declared header.
    """
    if not infer:
        return read_raw_strings(spark, path, with_file=False)
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path)


def read_raw_zone(spark: SparkSession, root: str, days=None) -> DataFrame:
    """Read the raw zone written by ``land_raw``; ``days`` prunes partitions.

    Returns DAY, FILE_NAME, LINE_NO and the eleven fields as text. The schema is
    declared, so no inference pass runs and header names are checked.
    """
    schema = T.StructType(list(RAW_ZONE_SCHEMA.fields) + [T.StructField("DAY", T.IntegerType())])
    df = (
        spark.read.schema(schema)
        .options(**CSV_READ_OPTIONS)
        .option("enforceSchema", "false")
        .option("basePath", root)
        .csv(root)
    )
    if days is not None:
        df = df.where(F.col("DAY").isin([int(d) for d in days]))
    return df.select("DAY", "FILE_NAME", "LINE_NO", *RAW_FIELDS)


def read_day(spark: SparkSession, root: str, day: int, infer: bool = True) -> DataFrame:
    """Read day ``day`` under a store root, in either layout.

    A raw zone written by ``land_raw`` holds the day as a ``DAY={day}`` folder; a
    plain landing folder holds files named like ``..._day{DD}.csv``. With ``infer``
    the day's files are typed by inference, as one load of that day would type them.
    A day with no file raises ``FileNotFoundError``.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(conf)
    zone = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/DAY={int(day)}")
    if fs.exists(zone):
        df = read_raw_zone(spark, root, [day]).select(*RAW_FIELDS)
        if not infer:
            return df
        return spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "true").csv(
            f"{root.rstrip('/')}/DAY={int(day)}"
        ).select(*RAW_FIELDS)
    pattern = f"{root.rstrip('/')}/*day{int(day):02d}.csv"
    if not fs.globStatus(jvm.org.apache.hadoop.fs.Path(pattern)):
        raise FileNotFoundError(f"no file for day {day} under {root}")
    return read_transactions(spark, pattern, infer=infer)
