"""A uniform shuffle into shards of exact sizes.

Rows sit in groups by a hash of their identifier. A random matrix says how many rows each
group sends to each block of the output; it is drawn from the distribution that a uniform
permutation of all rows would give, so block sizes are exact. Each group permutes its own
rows and deals them out by its line of the matrix, and each block permutes what it
received. Every permutation of the whole is then equally likely, with no task holding more
than one group or block. Blocks make up the shards in order.

All randomness comes from hashes and a seed, so a task that runs again, after its executor
was lost, places every row as before.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read_documents

MOST_BLOCKS = 2048
NUMPY_LIMIT = 10**9


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows are good. Beyond numpy's range, by inversion outward from the mode."""
    if good + bad < NUMPY_LIMIT:
        return int(rng.hypergeometric(good, bad, drawn))
    log_choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    least, most = max(0, drawn - bad), min(good, drawn)
    low = high = min(most, max(least, (drawn + 1) * (good + 1) // (good + bad + 2)))
    p_low = p_high = math.exp(log_choose(good, low) + log_choose(bad, drawn - low) - log_choose(good + bad, drawn))
    rest = rng.random() - p_low
    while rest >= 0 and (low > least or high < most):
        p_low *= low * (bad - drawn + low) / ((good - low + 1) * (drawn - low + 1)) if low > least else 0
        low -= low > least
        rest -= p_low
        if rest < 0:
            return low
        p_high *= (good - high) * (drawn - high) / ((high + 1) * (bad - drawn + high + 1)) if high < most else 0
        high += high < most
        rest -= p_high
        if p_low + p_high == 0:
            break
    return high


def exchange_matrix(rng: np.random.Generator, sent: np.ndarray, received: np.ndarray) -> np.ndarray:
    """Random counts with row sums ``sent`` and column sums ``received``, as a uniform permutation gives."""
    left = received.astype(np.int64)
    out = np.zeros((len(sent), len(received)), np.int64)
    for i, n in enumerate(sent):
        if left.sum() < NUMPY_LIMIT:
            out[i] = rng.multivariate_hypergeometric(left, int(n), method="marginals")
        else:
            behind, open_rows = int(left.sum()), int(n)
            for j, c in enumerate(left):
                behind -= int(c)
                out[i, j] = hypergeometric(rng, int(c), behind, open_rows)
                open_rows -= int(out[i, j])
        left -= out[i]
    return out


def _even(total: int, parts: int) -> np.ndarray:
    return np.array([total * (k + 1) // parts - total * k // parts for k in range(parts)], np.int64)


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """``rows`` with the columns shard (from 0) and slot (position in the shard, gapless from 0).

    Shard sizes are at most one row apart. Existing columns of these two names are replaced.
    Rows with a null key form a group of their own; an empty table stays empty. Equal keys are
    told apart by a hash of the whole row, so rows equal in all columns are interchangeable.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_shard = max(1, math.ceil(min(parts, MOST_BLOCKS) / shards))
    blocks = per_shard * shards
    mixed = lambda k, of="key": F.xxhash64(F.lit(seed * 3 + k), F.col(of))
    group = F.pmod(mixed(0, key), F.lit(blocks)).cast("int")
    sent = np.zeros(blocks, np.int64)
    for g, n in rows.select(group.alias("g")).groupBy("g").count().collect():
        sent[g] = n
    in_shard = _even(int(sent.sum()), shards)
    in_block = np.concatenate([_even(int(n), per_shard) for n in in_shard])
    matrix = exchange_matrix(np.random.default_rng(seed), sent, in_block)
    bounds = spark.sparkContext.broadcast(np.cumsum(matrix))
    first = spark.sparkContext.broadcast((np.cumsum(sent) - sent))

    @F.pandas_udf("int")
    def block_of(group: pd.Series, place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds.value, first.value[group] + place - 1, "right") % blocks, dtype="int32")

    start = np.cumsum(in_block).reshape(shards, per_shard)
    start = np.hstack([np.zeros((shards, 1), np.int64), start[:, :-1] - (start[:, -1:] - in_shard[:, None])]).reshape(-1)
    starts = F.array(*[F.lit(int(x)) for x in start])
    whole = F.xxhash64(*[F.col(f"row.`{c}`") for c, kind in rows.dtypes if "map<" not in kind])
    order = lambda k: [mixed(k), "key", whole]
    dealt = rows.select(F.struct("*").alias("row"), F.col(key).alias("key"), group.alias("group"))
    dealt = dealt.withColumn("place", F.row_number().over(Window.partitionBy("group").orderBy(*order(1))))
    dealt = dealt.withColumn("block", block_of("group", "place"))
    place = F.row_number().over(Window.partitionBy("block").orderBy(*order(2)))
    slot = F.element_at(starts, F.col("block") + 1) + place - 1
    return dealt.select("row.*", F.floor(F.col("block") / per_shard).cast("int").alias("shard"), slot.cast("long").alias("slot"))


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shuffled_shards(spark, data_dir: str) -> DataFrame:
    """Where a uniform shuffle into 16 shards of equal row counts puts every document."""
    dealt = shuffle_into_shards(read_documents(spark, data_dir), 16, seed=1)
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return dealt.select("doc_id", text_size(F.col("text")).alias("size"), crc.alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
