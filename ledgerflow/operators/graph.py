"""Money-flow graph analytics as iterative DataFrame jobs: components, PageRank, reach.

Components come from ``components``. For PageRank and reach, each iteration is a join of the
edge table with the current per-account values and an aggregation by account, so work is spread over all tasks. Adaptive execution's
skew-join handling splits the partitions of a very busy account (the cash-out agent
that links a tenth of all rows), and aggregations combine map-side. The values are
checkpointed to the shared checkpoint folder (every iteration, or every few for
PageRank), which cuts the lineage so a lost executor recomputes a few iterations,
not all of them. PageRank keeps its static edges in a table bucketed on the source
account, so its iterations do not shuffle the edges. Only scalars (a change count,
a rank sum) come back to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.parse import finite
from ledgerflow.operators.components import smallest_reachable
from ledgerflow.plans.merge import BucketedTable, VersionedTable
from ledgerflow.sources.workspace import materialize, new_workspace


def _cut(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and drop its lineage."""
    return df.checkpoint(eager=True)


def transfer_edges(fact: DataFrame) -> DataFrame:
    """Distinct undirected account pairs linked by a positive transfer or cash-out."""
    rows = fact.where(
        F.col("TYPE").isin("TRANSFER", "CASH_OUT")
        & (F.col("AMOUNT") > 0)
        & F.col("NAME_ORIG").isNotNull()
        & F.col("NAME_DEST").isNotNull()
    )
    pairs = rows.select(F.col("NAME_ORIG").alias("a"), F.col("NAME_DEST").alias("b"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


class SourceSpreadEdges:
    """A static edge table laid out so that iterations join it without shuffling it.

    Edges go to a table bucketed on ``src`` (``buckets``, default the shuffle
    partition count), so a join with per-account values hash-partitioned the same
    way reads it in place. A source with more than E / (4 * buckets) of the E edges
    would make its bucket one long task, so such hot sources (at most 4 * buckets
    of them, by that threshold) keep their edges in a second table spread by
    (``src``, ``dst``), and their values, one row each, are broadcast to it.
    """

    def __init__(self, edges: DataFrame, src: str, dst: str, job: str, buckets: int | None = None):
        spark = edges.sparkSession
        ws = new_workspace(spark, job)
        self.src = src
        self.spread = BucketedTable(spark, f"{ws}/edges", [src], buckets)
        degree = edges.groupBy(src).agg(F.count(F.lit(1)).alias("_deg"))
        hot_limit = max(1, edges.count() // (4 * self.spread.buckets))
        keyed = edges.join(degree, src)
        self.spread.write(keyed.where(F.col("_deg") <= hot_limit).drop("_deg").repartition(self.spread.buckets, src))
        self.hot = VersionedTable(spark, f"{ws}/hot_edges")
        self.hot.write(keyed.where(F.col("_deg") > hot_limit).drop("_deg").repartition(self.spread.buckets, src, dst))
        self.hot_sources = _cut(self.hot.read().select(src).distinct())

    def join(self, values: DataFrame) -> DataFrame:
        """Every edge with the values of its source (``values`` has a ``src`` column, one row per source)."""
        hot_values = values.join(F.broadcast(self.hot_sources), self.src, "left_semi")
        return self.spread.read().join(values, self.src).unionByName(
            self.hot.read().join(F.broadcast(hot_values), self.src)
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """ACCOUNT, COMPONENT (smallest name in its component) and COMPONENT_SIZE, in logarithmic rounds."""
    labels = smallest_reachable(edges).select(F.col("node").alias("ACCOUNT"), F.col("root").alias("COMPONENT"))
    sizes = labels.groupBy("COMPONENT").agg(F.count(F.lit(1)).alias("COMPONENT_SIZE"))
    return labels.join(sizes, "COMPONENT").select("ACCOUNT", "COMPONENT", "COMPONENT_SIZE")


def weighted_edges(fact: DataFrame) -> DataFrame:
    """One directed edge per (NAME_ORIG, NAME_DEST) with weight = total finite positive amount."""
    rows = fact.where(
        F.col("NAME_ORIG").isNotNull() & F.col("NAME_DEST").isNotNull() & finite("AMOUNT") & (F.col("AMOUNT") > 0)
    )
    return rows.groupBy(F.col("NAME_ORIG").alias("src"), F.col("NAME_DEST").alias("dst")).agg(
        F.sum("AMOUNT").alias("w")
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_iterations: int = 1000,
    checkpoint_every: int = 5,
    buckets: int | None = None,
) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; ACCOUNT and RANK, ranks summing to 1.

    Spreading the dangling mass evenly scales all ranks alike. So the scores solved for are
    1 + ``damping`` * inflow, and they are scaled to ranks at the end. An account that nobody pays
    always has score 1, and one that pays nobody changes no other score. Iterations therefore follow
    only the edges between accounts that both receive and pay, until the ranks change by less
    than ``tolerance`` in total (L1). Their scores are cached between iterations and checkpointed every
    ``checkpoint_every`` iterations, so a lost executor recomputes at most that many.

    These edges are laid out once by ``SourceSpreadEdges``, and the cached scores stay
    hash-partitioned on the account, so an iteration joins them in place and shuffles only the
    partial sums per destination, not the edges.
    """
    edges = materialize(edges, "pagerank-edges")
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    fed = edges.select(F.col("dst").alias("src"), F.lit(True).alias("fed")).distinct()
    norm = edges.join(out_w, "src").join(fed, "src", "left")
    norm = materialize(norm.select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"), F.coalesce("fed", F.lit(False)).alias("fed")), "pagerank-shares")
    unfed_share = F.coalesce(F.sum(F.when(~F.col("fed"), F.col("p"))), F.lit(0.0))
    base = materialize(norm.groupBy(F.col("dst").alias("ACCOUNT")).agg((1 + damping * unfed_share).alias("BASE")), "pagerank-base")
    unfed = norm.where(~F.col("fed")).select(F.col("src").alias("ACCOUNT")).distinct()
    n = base.count() + unfed.count()
    passing = norm.where("fed").select("src", "dst", "p")
    between = passing.select(F.col("src").alias("ACCOUNT")).distinct()
    laid_out = SourceSpreadEdges(passing.join(between.withColumnRenamed("ACCOUNT", "dst"), "dst", "left_semi"), "src", "dst", "pagerank", buckets)
    scores, held = _cut(base.join(between, "ACCOUNT", "left_semi").withColumn("SCORE", F.col("BASE"))), None

    def with_inflow(accounts: DataFrame, messages: DataFrame) -> DataFrame:
        flow = messages.groupBy(F.col("dst").alias("ACCOUNT")).agg(F.sum(F.col("SCORE") * F.col("p")).alias("IN"))
        return accounts.join(flow, "ACCOUNT", "left").withColumn("NEW", F.col("BASE") + damping * F.coalesce("IN", F.lit(0.0)))

    for it in range(max_iterations):
        new = with_inflow(scores, laid_out.join(scores.select(F.col("ACCOUNT").alias("src"), "SCORE")))
        new = new.select("ACCOUNT", "BASE", F.col("SCORE").alias("OLD"), F.col("NEW").alias("SCORE"))
        cut = it % checkpoint_every == checkpoint_every - 1
        new = _cut(new) if cut else new.cache()
        delta = new.agg(F.sum(F.abs(F.col("SCORE") - F.col("OLD")))).first()[0] or 0.0
        if held is not None:
            held.unpersist()
        held = None if cut else new
        scores = new.drop("OLD")
        # Accounts that only receive change by at most ``damping`` times as much again.
        if delta * (1 + damping) < tolerance * n:
            break
    else:
        raise RuntimeError("PageRank did not converge")
    last = with_inflow(base, passing.join(scores.select(F.col("ACCOUNT").alias("src"), "SCORE"), "src"))
    ranks = materialize(last.select("ACCOUNT", "NEW").unionByName(unfed.withColumn("NEW", F.lit(1.0))), "pagerank-scores")
    if held is not None:
        held.unpersist()
    total = ranks.agg(F.sum("NEW")).first()[0]
    return ranks.select("ACCOUNT", (F.col("NEW") / F.lit(total)).alias("RANK"))


def reach_within_hops(fact: DataFrame, hops: int = 3) -> DataFrame:
    """Accounts reachable from fraud origins by forward-in-time money hops, with level and first step.

    Level 0 are origins of fraud rows (first step: their earliest fraud row);
    level h+1 are new accounts receiving from a level-h account at or after that
    account's first step. One join and one aggregation per level.
    """
    edges = fact.where(
        F.col("NAME_ORIG").isNotNull() & F.col("NAME_DEST").isNotNull() & F.col("STEP").isNotNull() & (F.col("AMOUNT") > 0)
    ).select(F.col("NAME_ORIG").alias("src"), F.col("NAME_DEST").alias("dst"), "STEP", "IS_FRAUD")
    edges = _cut(edges.groupBy("src", "dst", "STEP").agg(F.max(F.coalesce("IS_FRAUD", F.lit(False))).alias("FRAUD")))
    level = _cut(
        edges.where(F.col("FRAUD")).groupBy(F.col("src").alias("ACCOUNT")).agg(F.min("STEP").alias("FIRST_STEP"))
    ).withColumn("HOPS", F.lit(0))
    found = level
    for h in range(1, hops + 1):
        nxt = (
            edges.join(level.select(F.col("ACCOUNT").alias("src"), F.col("FIRST_STEP").alias("FROM_STEP")), "src")
            .where(F.col("STEP") >= F.col("FROM_STEP"))
            .groupBy(F.col("dst").alias("ACCOUNT"))
            .agg(F.min("STEP").alias("FIRST_STEP"))
            .join(found.select("ACCOUNT"), "ACCOUNT", "left_anti")
            .withColumn("HOPS", F.lit(h))
        )
        level = _cut(nxt)
        found = _cut(found.unionByName(level))
    return found.select("ACCOUNT", F.col("HOPS").cast("int").alias("HOPS"), F.col("FIRST_STEP").cast("int").alias("FIRST_STEP"))
