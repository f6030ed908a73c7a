"""Following stolen money: thefts moved in pieces, and cash-outs that agents pass on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.functions.money import cents, to_money
from ledgerflow.functions.parse import finite
from ledgerflow.operators.running import in_blocks, with_running


def reassembled_thefts(fact_with_lineage: DataFrame) -> DataFrame:
    """One row per theft: a run of fraudulent transfers of which each opens with the balance the last one left.

    Rows are taken per file and step in line order. Large balances leave an account in several pieces,
    each under another origin name, so accounts are not compared. A window holds the fraudulent
    transfers of one file and step only.
    """
    rows = fact_with_lineage.where(
        (F.col("TYPE") == "TRANSFER") & F.col("IS_FRAUD") & F.col("STEP").isNotNull() & finite("OLD_BALANCE_ORIG") & finite("NEW_BALANCE_ORIG")
    ).select("FILE_NAME", "LINE_NO", "STEP", cents("OLD_BALANCE_ORIG").alias("opens"), cents("NEW_BALANCE_ORIG").alias("leaves"), "IS_FLAGGED_FRAUD")
    in_order = Window.partitionBy("FILE_NAME", "STEP").orderBy("LINE_NO")
    continues = F.coalesce((F.col("opens") == F.lag("leaves").over(in_order)) & (F.col("opens") > 0), F.lit(False))
    theft = F.sum(F.when(F.col("continues"), 0).otherwise(1)).over(in_order)
    thefts = rows.withColumn("continues", continues).withColumn("theft", theft).groupBy("FILE_NAME", "STEP", "theft").agg(
        F.min("LINE_NO").alias("LINE_NO"),
        F.min_by("opens", "LINE_NO").alias("balance"),
        F.max_by("leaves", "LINE_NO").alias("remaining"),
        F.count(F.lit(1)).alias("N_PIECES"),
        F.count_if("IS_FLAGGED_FRAUD").alias("N_STOPPED"),
    )
    return thefts.select(
        "FILE_NAME",
        "LINE_NO",
        "STEP",
        to_money("balance").alias("BALANCE"),
        to_money("remaining").alias("REMAINING"),
        to_money(F.col("balance") - F.col("remaining")).alias("STOLEN"),
        "N_PIECES",
        "N_STOPPED",
    )


def fraud_pairs(fact_with_lineage: DataFrame) -> DataFrame:
    """Each fraudulent transfer that moved money, with the agent that cashed it out, or NULL.

    Transfers and cash-outs of one step and amount belong together in the order of file and line.
    """
    rows = fact_with_lineage.where(F.col("IS_FRAUD") & F.col("STEP").isNotNull() & finite("AMOUNT") & (F.col("AMOUNT") > 0))
    number = F.row_number().over(Window.partitionBy("STEP", "AMOUNT").orderBy("FILE_NAME", "LINE_NO"))
    moved = rows.where((F.col("TYPE") == "TRANSFER") & ~F.coalesce("IS_FLAGGED_FRAUD", F.lit(False)))
    moved = moved.select("FILE_NAME", "LINE_NO", "STEP", "AMOUNT", F.col("NAME_ORIG").alias("VICTIM"), number.alias("number"))
    cashed = rows.where(F.col("TYPE") == "CASH_OUT")
    cashed = cashed.select("STEP", "AMOUNT", F.col("NAME_DEST").alias("AGENT"), number.alias("number"), F.lit(True).alias("CASHED_OUT"))
    pairs = moved.join(cashed, ["STEP", "AMOUNT", "number"], "left")
    return pairs.withColumn("CASHED_OUT", F.coalesce("CASHED_OUT", F.lit(False))).drop("number")


def following_transfers(points: DataFrame, transfers: DataFrame, hours: int = 24) -> DataFrame:
    """What agents sent on in the ``hours`` steps after given points (AGENT, STEP).

    Returns each distinct point with N_NEXT, AMOUNT_NEXT, N_RECEIVERS and FIRST_NEXT_STEP of the
    transfers (agent, step, receiver, amount) from STEP + 1 to STEP + ``hours``.

    A transfer counts for all points in a span of steps, so it raises running totals where the span
    begins and lowers them where it ends. For a receiver, and for the first step, a span begins no
    earlier than the transfer before, so no two overlap. Totals run over one row per agent and
    step: a busy agent's transfers are summed beforehand and never meet in one task.
    """
    sent = transfers.where("agent IS NOT NULL AND step IS NOT NULL").select("agent", F.col("step").cast("long").alias("step"), "receiver", "amount")
    zero = F.lit(0).cast("long")
    names = ["n", "known", "money", "receivers", "first"]

    def spans(rows: DataFrame, begins, **values) -> DataFrame:
        """Rows that add the values where a span begins and take them away at ``step``, where it ends."""
        columns = [values.get(c, zero.cast("decimal(38,2)") if c == "money" else zero).alias(c) for c in names]
        signs = rows.select("agent", F.explode(F.array(F.struct(begins.alias("at"), F.lit(1).alias("sign")), F.struct(F.col("step").alias("at"), F.lit(-1).alias("sign")))).alias("edge"), *columns)
        return signs.select("agent", "edge.at", *[(F.col(c) * F.col("edge.sign")).cast("decimal(38,2)" if c == "money" else "long").alias(c) for c in names])

    per_step = sent.groupBy("agent", "step").agg(F.count(F.lit(1)).alias("n"), F.count("amount").alias("known"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("money"))
    per_receiver = sent.where("receiver IS NOT NULL").select("agent", "receiver", "step").distinct()
    since = lambda *key: F.greatest(F.col("step") - hours, F.coalesce(F.lag("step").over(Window.partitionBy(*key).orderBy("step")), F.col("step") - hours))
    edges = (
        spans(per_step, F.col("step") - hours, n=F.col("n"), known=F.col("known"), money=F.col("money"))
        .unionByName(spans(per_step.withColumn("since", since("agent")), F.col("since"), first=F.col("step")))
        .unionByName(spans(per_receiver.withColumn("since", since("agent", "receiver")), F.col("since"), receivers=F.lit(1).cast("long")))
    )
    asked = points.where("AGENT IS NOT NULL AND STEP IS NOT NULL").select(F.col("AGENT").alias("agent"), F.col("STEP").cast("long").alias("at")).distinct()
    asked = asked.select("*", *[zero.cast("decimal(38,2)" if c == "money" else "long").alias(c) for c in names], F.lit(True).alias("asked"))
    wanted = edges.join(asked.select("agent").distinct(), "agent", "left_semi")
    steps = wanted.withColumn("asked", F.lit(False)).unionByName(asked).groupBy("agent", "at").agg(*[F.sum(c).alias(c) for c in names], F.max("asked").alias("asked"))
    so_far = Window.partitionBy("agent").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = steps.select("agent", "at", "asked", *[F.sum(c).over(so_far).alias(c) for c in names]).where("asked")
    return totals.select(
        F.col("agent").alias("AGENT"),
        F.col("at").cast("int").alias("STEP"),
        F.col("n").alias("N_NEXT"),
        F.when(F.col("known") > 0, F.col("money").cast("decimal(30,2)")).alias("AMOUNT_NEXT"),
        F.col("receivers").alias("N_RECEIVERS"),
        F.when(F.col("n") > 0, F.col("first").cast("int")).alias("FIRST_NEXT_STEP"),
    )


def fraud_pair_chains(fact_with_lineage: DataFrame, transfers: DataFrame, hours: int = 24) -> DataFrame:
    """Each fraudulent transfer with its cash-out's agent and what that agent sent on within ``hours``.

    Copies of a transfer_id count once. Agents are compared by exact text.
    """
    pairs = fraud_pairs(fact_with_lineage)
    next_ones = following_transfers(pairs, transfers.dropDuplicates(["transfer_id"]), hours)
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return pairs.join(next_ones, ["AGENT", "STEP"], "left").select(
        "FILE_NAME", "LINE_NO", "STEP", "AMOUNT", "VICTIM", "CASHED_OUT", "AGENT", count("N_NEXT"), "AMOUNT_NEXT", count("N_RECEIVERS"), "FIRST_NEXT_STEP"
    )


def stolen_cash_traces(fact_with_lineage: DataFrame, transfers: DataFrame) -> DataFrame:
    """Agents' transfers that pass on stolen cash, with how much of it, first in, first out.

    An agent's transfer uses up the oldest cash not yet passed on; the part that no cash covers is
    the agent's own money. Within a step, cash comes before transfers. Copies of a transfer_id count
    once, and agents are compared by exact text.

    What is passed on after a transfer is that before it plus its amount, but never more than all cash
    so far. Before it, this equals all earlier transfers plus the least value that cash minus transfers
    has had. So each transfer covers a span of the agent's cash, and the stolen part of a span is the
    difference of the stolen cash below its two ends. All of these are running totals, which don't
    gather a busy agent in one task.
    """
    none, zero = F.lit(None), F.lit(0).cast("decimal(38,2)")
    cash = fact_with_lineage.withColumn("money", cents("AMOUNT")).where("TYPE = 'CASH_OUT' AND NAME_DEST IS NOT NULL AND STEP IS NOT NULL AND money > 0")
    cash = cash.select(F.col("NAME_DEST").alias("agent"), F.col("STEP").alias("step"), "FILE_NAME", "LINE_NO", none.cast("long").alias("transfer_id"), none.cast("string").alias("receiver"), "money", F.coalesce("IS_FRAUD", F.lit(False)).alias("stolen"))
    sent = transfers.where("agent IS NOT NULL AND step IS NOT NULL AND amount > 0").dropDuplicates(["transfer_id"])
    sent = sent.select("agent", "step", none.cast("string").alias("FILE_NAME"), none.cast("int").alias("LINE_NO"), "transfer_id", "receiver", F.col("amount").cast("decimal(38,2)").alias("money"), F.lit(False).alias("stolen"))
    robbed = cash.where("stolen").select("agent").distinct()
    moves = cash.unionByName(sent).withColumn("sent", F.col("transfer_id").isNotNull()).join(robbed, "agent", "left_semi")

    order, money = ["step", "sent", "FILE_NAME", "LINE_NO", "transfer_id"], F.col("money")
    moves = with_running(
        in_blocks(moves, ["agent"], order), ["agent"], order, received=("sum", F.when(F.col("sent"), zero).otherwise(money)), passed=("sum", F.when(F.col("sent"), money).otherwise(zero))
    )
    left_before = F.col("received") - F.col("passed") + F.when(F.col("sent"), money).otherwise(-money)
    moves = with_running(moves, ["agent"], order, least=("min", left_before))
    begins = F.when(F.col("sent"), F.col("passed") - money + F.col("least")).otherwise(F.col("received") - money)
    spans = moves.withColumn("begins", begins).withColumn("ends", F.least("received", F.col("begins") + money)).where("(sent OR stolen) AND ends > begins")

    edges = F.when(F.col("sent"), F.array("begins", "ends")).otherwise(F.array("begins"))
    points = spans.select("agent", "step", "transfer_id", "receiver", "money", "sent", "ends", F.explode(edges).alias("at"))
    order = ["at", "sent", "transfer_id"]
    points = with_running(
        in_blocks(points, ["agent"], order), ["agent"], order, stolen=("sum", F.when(~F.col("sent"), money).otherwise(zero)), reach=("max", F.when(~F.col("sent"), F.col("ends")))
    )
    below = F.col("stolen") - F.greatest(F.coalesce(F.col("reach") - F.col("at"), zero), zero)
    traced = points.where("sent").groupBy("transfer_id", "agent", "step", "receiver", "money").agg((F.max(below) - F.min(below)).alias("stolen"))
    return traced.where("stolen > 0").select(
        F.col("transfer_id").alias("TRANSFER_ID"),
        F.col("agent").alias("AGENT"),
        F.col("step").alias("STEP"),
        F.col("receiver").alias("RECEIVER"),
        F.col("money").cast("decimal(20,2)").alias("AMOUNT"),
        F.col("stolen").cast("decimal(20,2)").alias("STOLEN"),
    )
