"""Reading corpus tables, and skipping most rows of a table that a join will drop."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def unused(rows: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to be no column of ``rows``."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


MOST_BITS = 1 << 30


def id_bits(rows: DataFrame, key: str) -> tuple[Callable[[Column], Column], np.ndarray]:
    """A bit map of the keys in ``rows``, and the function from a key to its bit.

    The map has 16 bits or more for each key, up to ``MOST_BITS``. It lets a scan skip most rows
    that a later join would drop; a few strange keys share a bit with one in ``rows``.
    """
    size = min(MOST_BITS, 1 << max(15, (16 * rows.count()).bit_length()))
    cell = lambda k: F.pmod(F.xxhash64(k), F.lit(size))
    bits = np.zeros(size // 8, np.uint8)
    marked = rows.select((cell(F.col(key)) + 1).alias("cell"))  # Spark's bit maps count from 1
    parts = marked.groupBy(F.bitmap_bucket_number("cell").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    for row in parts.coalesce(max(1, size >> 27)).toLocalIterator():  # one job for each 16 MB
        part = np.frombuffer(row["bits"], np.uint8)
        bits[(row["part"] - 1) * len(part) : row["part"] * len(part)] = part
    return cell, bits
