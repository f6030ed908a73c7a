"""Mixing sources to target weights.

Each source gets a share of the mix by its weight. A source too small for its share
is repeated at most ``max_repeat`` times; what it cannot fill goes to the others, by
weight. A document then appears ``floor(rate)`` times, plus once more with a
probability equal to the rate's fraction, drawn from a hash of the document. Runs over
the same documents therefore give the same mix, however the data is partitioned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read_documents, unused
from ledgerflow.sources.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = 1.5, max_repeat: float = 2.0
) -> DataFrame:
    """Per source: source, source_size, target and rate, from rows of (source, size).

    Sources in code-point order (null last) take ``weights`` in turn. All targets
    together are ``total`` times all sizes, unless every source reaches
    ``max_repeat`` times its size. An empty source has target and rate 0.

    With sources ordered by limit per weight, the level that fills the mix when the
    first k are at their limits rises while sources are limited and falls after, so its
    maximum is the level that the unlimited sources share.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    pick = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(pick, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeat)))
        .withColumn("wanted", F.sum("source_size").over(whole) * F.lit(float(total)))
        .withColumn("level", (F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("target", F.least("limit", F.max("level").over(whole) * F.col("weight")))
        .select(
            "source",
            "source_size",
            "target",
            F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
        )
    )


def draw(seed: int, *keys: Column) -> Column:
    """A uniform number in [0, 1) that depends on the seed and the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) * F.lit(2.0**-53)


def copies(rate: Column, chance: Column) -> Column:
    """How often a document appears: floor(rate), and once more if ``chance`` is below the fraction."""
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("long")


def mix_plan(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """One row per input row: doc_id, size (words), source_size, target, copies, taken.

    A null text has size 0; such a row may appear in the mix, but adds no words. A null
    source is a source of its own. Repeated rows share one draw. An empty table gives
    an empty plan. Other columns of ``docs`` are not used.
    """
    chance = draw(seed, F.col("doc_id"), F.col("text"))
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), chance.alias("chance")), "mix-sizes")
    rates = materialize(source_targets(sizes, **targets).withColumnRenamed("source", "named"), "mix-rates")
    return (
        sizes.join(rates, F.col("source").eqNullSafe(F.col("named")))
        .withColumn("copies", copies(F.col("rate"), F.col("chance")))
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def mix_documents(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as its source's rate and its draw say.

    The columns are those of ``docs``, whatever else they are named. The cases are those
    of ``mix_plan``.
    """
    sizes = docs.select("source", word_count(F.col("text")).alias("size"))
    mix, copy = unused(docs, "mix"), unused(docs, "copy")
    rates = materialize(source_targets(sizes, **targets).select(F.struct("source", "rate").alias(mix)), "mix-rates")
    times = copies(F.col(f"{mix}.rate"), draw(seed, docs["doc_id"], docs["text"]))
    return (
        docs.join(rates, docs["source"].eqNullSafe(F.col(f"{mix}.source")))
        .withColumn(copy, F.explode(F.array_repeat(F.lit(True), times.cast("int"))))
        .select(*[docs[c] for c in docs.columns])
    )


def source_mix(spark, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 150 % of the corpus takes, weights 5, 2, 1 in turn."""
    return mix_plan(read_documents(spark, data_dir)).drop("copies")
