"""Exact deduplication by a tree merge of sorted digest runs.

Every partition turns its documents into a run: sorted digests, each with the
identifier to keep and the number of rows. Runs then merge in rounds. In round r, the
``fan_in`` runs whose numbers differ only in digit r exchange rows, so that each holds
the digests with its own digit r, merged from all of them. After the last round each
digest is in one run. Copies shrink to one row in the first run that holds two of them,
so a text that fills a third of the corpus costs each merge a few rows.

A digest is the SHA-256 of the text. Rows count as equal only if the length and a second,
independent hash agree too, at every level.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read_documents, unused
from ledgerflow.sources.workspace import materialize

RUN_SCHEMA = "lane int, digest binary, n_bytes long, hash long, keep_id long, n_keep long, group_size long"
NO_ID = -(2**63)


def _merge_sorted(largest: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Merges neighbours with equal keys in a partition sorted by digest, batch by batch."""
    best = np.maximum if largest else np.minimum
    keys = ["digest", "n_bytes", "hash"]

    def merged(t: pa.Table) -> pa.Table:
        changes = np.zeros(t.num_rows, bool)
        changes[0] = True
        for k in keys:
            c = t[k].combine_chunks()
            changes[1:] |= pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(changes)
        ids, n_keep, n = (t[c].to_numpy() for c in ("keep_id", "n_keep", "group_size"))
        keep = best.reduceat(ids, starts)
        same = ids == np.repeat(keep, np.diff(np.append(starts, len(ids))))
        out = t.take(pa.array(starts))
        sums = {"keep_id": keep, "n_keep": np.add.reduceat(n_keep * same, starts), "group_size": np.add.reduceat(n, starts)}
        for name, values in sums.items():
            out = out.set_column(out.schema.get_field_index(name), name, pa.array(values))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_group = None
        for b in batches:
            if b.num_rows:
                t = pa.table(b.columns, names=b.schema.names)
                t = merged(t if open_group is None else pa.concat_tables([open_group, t]))
                yield from t[:-1].combine_chunks().to_batches()
                open_group = t[-1:]
        if open_group is not None:
            yield from open_group.combine_chunks().to_batches()

    return run


def merge_runs(digests: DataFrame, keep: str = "smallest", fan_in: int = 4, runs: int | None = None) -> DataFrame:
    """One row per distinct text, from rows of (doc_id, digest, n_bytes, hash).

    Columns: digest, n_bytes, hash, keep_id, n_keep (rows that carry that identifier) and
    group_size. ``runs`` is rounded up to a power of ``fan_in``; its default is the session's
    number of shuffle partitions.
    """
    wanted = runs or int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rounds = 1
    while fan_in**rounds < wanted:
        rounds += 1
    total = fan_in**rounds
    merge = _merge_sorted(keep == "largest")
    none = NO_ID if keep == "largest" else -NO_ID - 1
    run = digests.select(
        (F.spark_partition_id() % total).alias("lane"),
        "digest",
        "n_bytes",
        "hash",
        F.coalesce("doc_id", F.lit(none)).cast("long").alias("keep_id"),
        F.lit(1).cast("long").alias("n_keep"),
        F.lit(1).cast("long").alias("group_size"),
    )
    order = ["digest", "n_bytes", "hash"]
    run = run.sortWithinPartitions(*order).mapInArrow(merge, RUN_SCHEMA)
    home = F.pmod(F.xxhash64("digest"), F.lit(total)).cast("int")
    for r in range(rounds):
        unit = fan_in**r
        digit = lambda c: F.floor(c / unit).cast("int") % fan_in
        run = run.withColumn("lane", (F.col("lane") + (digit(home) - digit(F.col("lane"))) * unit).cast("int"))
        run = run.repartitionById(total, F.col("lane")).sortWithinPartitions(*order).mapInArrow(merge, RUN_SCHEMA)
    return run.withColumn("keep_id", F.when(F.col("keep_id") != none, F.col("keep_id"))).drop("lane")


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id and the digest columns of each row's text; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"), F.xxhash64(text).alias("hash")
    )


def exact_duplicates(docs: DataFrame, keep: str = "smallest", **tree) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their bytes are; null counts as empty. Of each group the row with
    the smallest (or ``largest``) doc_id stays. A null doc_id stays only if its group has no
    other. Repeated rows of one doc_id and text get the same answer. Other columns are not
    used. An empty table gives an empty result.
    """
    digests = materialize(text_digests(docs), "digests")
    groups = merge_runs(digests, keep, **tree).filter("group_size > 1").drop("n_keep")
    found = F.col("group_size").isNotNull()
    return (
        digests.join(groups, ["digest", "n_bytes", "hash"], "left")
        .withColumn("keep_id", F.when(found, F.col("keep_id")).otherwise(F.col("doc_id")))
        .select(
            "doc_id",
            "keep_id",
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest", **tree) -> DataFrame:
    """The rows of ``docs``, with all their columns, one for each distinct text.

    Cases as in ``exact_duplicates``; of repeated rows with one doc_id and text, one stays.
    """
    groups = materialize(merge_runs(text_digests(docs), keep, **tree).filter("group_size > 1"), "copies")
    name = unused(docs, "group")
    group = groups.select(F.struct("*").alias(name))
    text = F.coalesce(docs["text"], F.lit(""))
    match = (F.col(f"{name}.digest") == F.unhex(F.sha2(text, 256))) & (F.col(f"{name}.n_bytes") == F.octet_length(text))
    columns = [docs[c] for c in docs.columns]
    joined = docs.join(group, match, "left").filter(F.col(name).isNull() | docs["doc_id"].eqNullSafe(F.col(f"{name}.keep_id")))
    once = F.col(name).isNull() | (F.col(f"{name}.n_keep") == 1)
    if groups.filter("n_keep > 1").isEmpty():
        return joined.select(*columns)
    repeated = joined.filter(~once).dropDuplicates([name])
    return joined.filter(once).select(*columns).unionByName(repeated.select(*columns))


def exact_copies(spark, data_dir: str) -> DataFrame:
    """Groups of documents with identical texts; the newest (largest doc_id) of each stays."""
    return exact_duplicates(read_documents(spark, data_dir), keep="largest")
