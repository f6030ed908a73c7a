"""Payments whose money comes back to the payer: a time-ordered search for cycles of up to four payments.

Only accounts that both pay and get paid matter, and of the payments between two of them only the
distinct steps. Accounts on the way need not be kept apart: where a way back passes one twice,
leaving out the detour gives a shorter way with the same first and last payment.

Ways back are searched per first payer, by the cheaper of two plans:

* from both ends: each pair of a receiver and a last payer needs a link of at most two payments.
  A pair is searched once for all payers that share it, from the side with fewer partners.
* backwards from the payer, over all payments, for the few with very many pairs.

So a busy agent costs as much as its own payments, not their number squared.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.parse import finite
from ledgerflow.sources.workspace import materialize

#: A way between two accounts: the step in which it begins and the least step in which it can end.
WAYS = "array<struct<leaves int, arrives int>>"


def _linked(payments: DataFrame, rounds: int) -> DataFrame:
    """Payments from accounts that also get paid to accounts that also pay."""
    for _ in range(rounds):
        payers, paid = payments.select("a").distinct(), payments.select(F.col("b").alias("a")).distinct()
        both = payers.join(paid, "a", "left_semi")
        payments = materialize(payments.join(both, "a", "left_semi").join(both.withColumnRenamed("a", "b"), "b", "left_semi"), "linked-payments")
    return payments


def _shortest(rows: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and WAYS of rows with leaves and arrives: per first step, the one that ends first."""
    best = rows.groupBy(*keys, "leaves").agg(F.min("arrives").alias("arrives"))
    return best.groupBy(*keys).agg(F.collect_list(F.struct("leaves", "arrives")).cast(WAYS).alias("ways"))


def _before(steps: Column, ways: Column) -> Column:
    """Ways that begin with a payment in one of ``steps`` and go on by one of ``ways``; those that can't have no end."""
    onward = lambda s: F.array_min(F.transform(F.filter(ways, lambda w: w["leaves"] >= s), lambda w: w["arrives"]))
    return F.transform(steps, lambda s: F.struct(s.alias("leaves"), onward(s).alias("arrives")))


def _from_both_ends(starts: DataFrame, pairs: DataFrame, most: int) -> DataFrame:
    """Of starts (a, b), the ways back over any last payer c: a, b, hops, leaves, arrives."""
    ends = pairs.select(F.col("b").alias("a"), F.col("a").alias("c"), F.col("steps").alias("last"))
    open_pairs = starts.select("a", "b").join(ends, "a")
    at_once = F.transform("last", lambda s: F.struct(s.alias("leaves"), s.alias("arrives")))
    found = [open_pairs.where("b = c").select("a", "b", F.lit(1).alias("hops"), F.explode(at_once).alias("way")).select("a", "b", "hops", "way.*")]
    if most < 3:
        return found[0]
    between = materialize(open_pairs.where("b != c").select("b", "c").distinct(), "open-pairs")
    links = pairs.select("a", "b", "steps")
    direct = between.join(links.select(F.col("a").alias("b"), F.col("b").alias("c"), "steps"), ["b", "c"])
    ways = [direct.select("b", "c", F.lit(2).alias("hops"), F.transform("steps", lambda s: F.struct(s.alias("leaves"), s.alias("arrives"))).alias("ways"))]
    if most > 3:
        out = links.groupBy(F.col("a").alias("b")).agg(F.count(F.lit(1)).alias("n_out"))
        into = links.groupBy(F.col("b").alias("c")).agg(F.count(F.lit(1)).alias("n_in"))
        sized = between.join(out, "b").join(into, "c")
        first = links.select(F.col("a").alias("b"), F.col("b").alias("m"), F.col("steps").alias("first"))
        second = links.select(F.col("a").alias("m"), F.col("b").alias("c"), F.col("steps").alias("second"))
        over = sized.where("n_out <= n_in").join(first, "b").join(second, ["m", "c"]).select("b", "c", "first", "second")
        over = over.unionByName(sized.where("n_out > n_in").join(second, "c").join(first, ["b", "m"]).select("b", "c", "first", "second"))
        at = F.transform("second", lambda s: F.struct(s.alias("leaves"), s.alias("arrives")))
        over = over.select("b", "c", F.explode(_before(F.col("first"), at)).alias("way")).select("b", "c", "way.*").where("arrives IS NOT NULL")
        ways.append(_shortest(over, "b", "c").select("b", "c", F.lit(3).alias("hops"), "ways"))
    closed = open_pairs.join(reduce(DataFrame.unionByName, ways), ["b", "c"])
    # The last payment may come in any later step, so a way back ends with the first one after it.
    close = lambda w: F.struct(w["leaves"].alias("leaves"), F.array_min(F.filter("last", lambda s: s >= w["arrives"])).alias("arrives"))
    closed = closed.select("a", "b", "hops", F.explode(F.transform("ways", close)).alias("way")).select("a", "b", "hops", "way.*")
    return found[0].unionByName(closed.where("arrives IS NOT NULL"))


def _backwards(starts: DataFrame, pairs: DataFrame, most: int) -> DataFrame:
    """The same from the payer's side: every account's ways to payer ``a``, one payment longer in each round."""
    payers = starts.select("a").distinct()
    at = F.transform("steps", lambda s: F.struct(s.alias("leaves"), s.alias("arrives")))
    ways = pairs.select(F.col("b").alias("of"), F.col("a").alias("b"), at.alias("ways")).join(payers.withColumnRenamed("a", "of"), "of", "left_semi")
    found = []
    for hops in range(1, most):
        here = ways.withColumnRenamed("of", "a").join(starts.select("a", "b"), ["a", "b"], "left_semi")
        found.append(here.select("a", "b", F.lit(hops).alias("hops"), F.explode("ways").alias("way")).select("a", "b", "hops", "way.*"))
        if hops < most - 1:
            longer = pairs.select(F.col("a").alias("from"), "b", "steps").join(ways, "b").where(F.col("from") != F.col("of"))
            longer = longer.select("of", F.col("from").alias("b"), F.explode(_before(F.col("steps"), F.col("ways"))).alias("way"))
            ways = materialize(_shortest(longer.select("of", "b", "way.*").where("arrives IS NOT NULL"), "of", "b"), "ways-back")
    return reduce(DataFrame.unionByName, found)


def money_round_trips(fact_with_lineage: DataFrame, transfers: DataFrame, most: int = 4) -> DataFrame:
    """Each transfer or cash-out whose money is back at its payer after 2 to ``most`` (at most 4) payments.

    Payments are transfers and cash-outs with a finite amount above 0, and agents' own ``transfers``,
    of which copies of a transfer_id count once. Each is made by the receiver of the one before, in
    the same step or later. Payments to oneself don't count. N_PAYMENTS is the length of the shortest
    way round, BACK_STEP the earliest step in which one ends.
    """
    if not 2 <= most <= 4:
        raise ValueError("round trips have 2 to 4 payments")
    rows = fact_with_lineage.where(F.col("TYPE").isin("TRANSFER", "CASH_OUT") & finite("AMOUNT") & (F.col("AMOUNT") > 0))
    rows = rows.select(F.col("NAME_ORIG").alias("a"), F.col("NAME_DEST").alias("b"), F.col("STEP").alias("step"), "FILE_NAME", "LINE_NO")
    sent = transfers.where("amount > 0").dropDuplicates(["transfer_id"]).select(F.col("agent").alias("a"), F.col("receiver").alias("b"), "step")
    payments = rows.unionByName(sent, allowMissingColumns=True).where("a != b AND step IS NOT NULL")
    payments = _linked(materialize(payments, "payments"), most)
    pairs = materialize(payments.groupBy("a", "b").agg(F.collect_set("step").alias("steps")), "paying-pairs")
    own = payments.where("FILE_NAME IS NOT NULL")

    starts = own.select("a", "b").distinct()
    ends = pairs.groupBy(F.col("b").alias("a")).agg(F.count(F.lit(1)).alias("n_ends"))
    cost = starts.groupBy("a").agg(F.count(F.lit(1)).alias("n_starts")).join(ends, "a").select("a", (F.col("n_starts") * F.col("n_ends") > pairs.count()).alias("busy"))
    starts = materialize(starts.join(cost, "a"), "first-payments")
    ways = _from_both_ends(starts.where("NOT busy"), pairs, most).unionByName(_backwards(starts.where("busy"), pairs, most))
    ways = ways.groupBy("a", "b", "hops", "leaves").agg(F.min("arrives").alias("arrives"))
    ways = ways.groupBy("a", "b").agg(F.collect_list(F.struct("leaves", "arrives", "hops")).alias("ways"))
    back = own.join(ways, ["a", "b"]).withColumn("ways", F.filter("ways", lambda w: w["leaves"] >= F.col("step"))).where(F.size("ways") > 0)
    return back.select(
        "FILE_NAME",
        "LINE_NO",
        F.col("a").alias("ACCOUNT"),
        F.col("step").alias("STEP"),
        (F.array_min(F.col("ways.hops")) + 1).alias("N_PAYMENTS"),
        F.array_min(F.col("ways.arrives")).alias("BACK_STEP"),
    )
