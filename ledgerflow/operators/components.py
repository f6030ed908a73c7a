"""Connected components of any edge table in a logarithmic number of rounds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.workspace import materialize


def _turned(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("b").alias("a"), F.col("a").alias("b"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest one among the node and its neighbours."""
    both = edges.unionByName(_turned(edges))
    low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.select("a", F.col("low").alias("b"))).distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """node and root, the smallest node that it reaches, for every node of edges (a, b).

    Alternates two steps that hang nodes on ever smaller neighbours until only stars are
    left, so a chain of n links takes about log n rounds. Every round's links are written to
    shared storage; only their count and a checksum come back to the driver. Nulls and loops link
    nothing, but a node that is linked only to itself is its own root.
    """
    edges = materialize(edges.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b"), "edges")
    alone = edges.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("root"))
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        links = materialize(_small_star(_large_star(links)), "links")
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    own = links.select(F.col("b").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(own).unionByName(alone).groupBy("node").agg(F.min("root").alias("root"))
