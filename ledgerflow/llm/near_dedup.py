"""Near-duplicate groups by b-bit MinHash.

A document is the set of its distinct word shingles. Documents whose sets overlap by at
least ``percent`` of their union are linked, and linked documents form groups.

1. One pass computes, for each set, ``BANDS * ROWS`` minima. Each run of ``ROWS`` minima
   gives one band key. Only ``BITS`` bits of each mixed minimum are kept, packed in longs.
2. Equal sets collapse to one representative.
3. Within each band key, everyone is compared with the smallest member, and those unlike it with
   ever more of themselves. Counting equal lanes of the packed bits, corrected for lanes
   equal by chance, estimates the similarity. Pairs that are at least remotely alike (``ALIKE``)
   connect into clusters.
4. A cluster's full sets meet in one task, or in one task for every two blocks if the cluster
   is large. There, links are followed from document to document, and the full sets decide. No
   pairs leave the task, only each document's group.

With 48 bands of 6 minima, a pair at exactly 0.8 shares no band key with a probability of
5e-7, and shares 12 on average.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.overlaps import linked_groups
from ledgerflow.llm.tables import id_bits, read_documents
from ledgerflow.llm.words import by_bytes, mix, word_hashes
from ledgerflow.operators.components import smallest_reachable
from ledgerflow.sources.workspace import materialize

BANDS, ROWS, BITS = 48, 6, 2
LANES = BANDS * ROWS
ALIKE = 0.3
MORE = 16
BLOCK = 2_000_000
LOW_LANES = 0x5555555555555555
SET_KEY = ["set_sum", "set_xor", "n_shingles"]
SIGNATURE = "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>, bits array<long>"


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row, ASCII letters taken as lower case.

    A row with fewer than ``width`` words has one shingle, its whole sequence; a row without
    words has none.
    """
    h, _, _, at = word_hashes(column, lower=True)
    scale = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    n = max(0, len(h) - width + 1)
    runs = mix(sum((h[k : k + n] * scale[k] for k in range(width)), np.zeros(n, np.uint64)))
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:
            yield mix(np.sum(h[a:b] * scale[: b - a], keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)


def _minima(shingles: np.ndarray, flips: np.ndarray, factors: np.ndarray) -> np.ndarray:
    low = np.full(LANES, 0xFFFFFFFF, np.uint32)
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(x), 1024):
        h = x[i : i + 1024] ^ flips
        h *= factors
        np.minimum(low, h.min(axis=1), out=low)
    return low


def _signatures(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(5)
        flips = rng.integers(0, 2**32, (LANES, 1), dtype=np.uint32)
        factors = rng.integers(0, 2**32, (LANES, 1), dtype=np.uint32) | np.uint32(1)
        scale = rng.integers(0, 2**63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
        shifts = np.arange(0, 64, BITS, dtype=np.uint64)
        for batch in batches:
            for part in by_bytes(batch, "text"):
                sets = list(shingle_sets(part["text"], width))
                low = np.array([_minima(s, flips, factors) for s in sets], np.uint64).reshape(-1, LANES)
                bands = mix((low.reshape(-1, BANDS, ROWS) * scale).sum(axis=2, dtype=np.uint64))
                lanes = (mix(low) & np.uint64(2**BITS - 1)).reshape(len(sets), -1, len(shifts))
                bits = np.bitwise_or.reduce(lanes << shifts, axis=2)
                sums = [np.add.reduce(s, dtype=np.uint64) for s in sets]
                xors = [np.bitwise_xor.reduce(mix(s)) if len(s) else 0 for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array(sums, np.uint64).view(np.int64)),
                        pa.array(np.array(xors, np.uint64).view(np.int64)),
                        _lists(bands),
                        _lists(bits),
                    ],
                    ["doc_id", "n_shingles", "set_sum", "set_xor", "bands", "bits"],
                )

    return run


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.reshape(-1).view(np.int64)))


def _full_sets(width: int, wanted) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Full sets of the rows whose ``cell`` is marked in the bit map ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = batch["cell"].to_numpy()
            marked = batch.filter(pa.array((wanted.value[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)))
            for part in by_bytes(marked, "text", 1 << 21):
                sets = list(shingle_sets(part["text"], width))
                offsets = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                values = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.ListArray.from_arrays(pa.array(offsets), values)], ["doc_id", "shingles"])

    return run


def estimated_similarity(x: Column, y: Column) -> Column:
    """Similarity of two sets from their packed bits: the share of equal lanes, less those equal by chance."""
    words = LANES * BITS // 64
    differ = [x[i].bitwiseXOR(y[i]) for i in range(words)]
    unequal = [F.bit_count((d.bitwiseOR(F.shiftrightunsigned(d, 1))).bitwiseAND(F.lit(LOW_LANES))) for d in differ]
    chance = 2.0**-BITS
    return (1 - reduce(Column.__add__, unequal) / LANES - chance) / (1 - chance)


def _groups(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Each document's group, named by its smallest member, among the documents of one task."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("rep").combine_chunks()
        sets, ids = rows["shingles"].chunk(0), rows["rep"].to_numpy()
        edges = np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy())])
        root = linked_groups(sets.flatten().to_numpy().view(np.uint64), edges, percent)
        return pa.table({"rep": ids, "root": ids[root], "blocks": rows["blocks"]})

    return run


def _alike(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all documents with a common band key that are at least remotely alike.

    Everyone is compared with the smallest member of each key. Those unlike it are compared again with
    ``MORE`` of themselves, then with ``MORE`` times as many, until none are left. So the rounds grow
    with the logarithm of the number of documents that share a key without being alike.
    """
    keys, found, many = sets.select("rep", F.explode("bands").alias("key")), [], 1
    x = sets.select(F.col("rep").alias("hub"), F.col("bits").alias("x"))
    y = sets.select("rep", F.col("bits").alias("y"))
    while True:
        if many == 1:
            hubs = keys.groupBy("key").agg(F.min("rep").alias("hub"), F.count(F.lit(1)).alias("members")).where("members > 1")
            spokes = keys.join(hubs, "key").where("rep != hub")
        else:
            hubs = keys.groupBy("key", F.pmod(F.xxhash64("rep"), F.lit(many)).alias("slot")).agg(F.min("rep").alias("hub"))
            spokes = keys.join(hubs, "key")  # hubs are compared with themselves too, so none is left
        spokes = materialize(spokes.select("key", "rep", "hub"), "near-spokes")
        pairs = spokes.select("rep", "hub").distinct().join(y, "rep").join(x, "hub")
        found.append(materialize(pairs.where(estimated_similarity(F.col("x"), F.col("y")) >= ALIKE).select("hub", "rep"), "near-alike"))
        if many == 1:
            left = spokes.join(found[-1], ["rep", "hub"], "left_anti").select("rep", "key")
        else:
            met = found[-1].withColumn("met", F.lit(1))
            left = spokes.join(met, ["rep", "hub"], "left").groupBy("rep", "key").agg(F.count("met").alias("n")).where("n = 0").select("rep", "key")
        keys = materialize(left, "near-unlike")
        if keys.isEmpty():
            return reduce(DataFrame.unionByName, found).where("hub != rep").select(F.col("hub").alias("a"), F.col("rep").alias("b"))
        many *= MORE


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id that a document reaches over links, its own
    included; ``kept`` marks the document that carries it. Texts without words (or null) are
    linked with nothing. A null doc_id can't be linked either: it has a null component_id and
    is kept. Rows that share a doc_id count as one document. Other columns are not used. An
    empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(docs.mapInArrow(_signatures(width), SIGNATURE), "near-signatures")
    texts = docs.where("doc_id IS NOT NULL")
    first = F.min(F.struct("doc_id", "bands", "bits")).alias("first")
    sets = materialize(
        signed.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy(*SET_KEY)
        .agg(first)
        .select(*SET_KEY, F.col("first.doc_id").alias("rep"), "first.bands", "first.bits"),
        "near-classes",
    )
    clusters = materialize(smallest_reachable(_alike(sets)), "near-clusters")
    roots = materialize(_grouped(clusters, sets, texts, width, percent), "near-roots")

    of_set = sets.select(*SET_KEY, "rep").join(roots, "rep", "left").select(*SET_KEY, F.coalesce("root", "rep").alias("root"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return (
        signed.select("doc_id", *SET_KEY)
        .join(of_set, SET_KEY, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _grouped(clusters: DataFrame, sets: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """rep and root (the smallest document of its group) of all documents in clusters of (node, root)."""
    cell, wanted = id_bits(clusters, "node")
    shared = texts.sparkSession.sparkContext.broadcast(wanted)
    full = texts.select("doc_id", "text", cell(F.col("doc_id")).alias("cell")).mapInArrow(_full_sets(width, shared), "doc_id long, shingles array<long>")
    members = clusters.select(F.col("node").alias("rep"), F.col("root").alias("cluster")).join(sets.select("rep", "n_shingles"), "rep")
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    members = members.join(blocks, "cluster").join(full.dropDuplicates(["doc_id"]), F.col("rep") == F.col("doc_id"))
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 2, F.lit(0)))))
    other = F.col("other") + ((F.col("other") >= F.col("own")) & (F.col("blocks") > 1)).cast("int")
    dealt = dealt.select("cluster", F.least("own", other).alias("i"), F.greatest("own", other).alias("j"), "rep", "blocks", "shingles")
    found = materialize(dealt.groupBy("cluster", "i", "j").applyInArrow(_groups(percent), "rep long, root long, blocks int"), "near-groups")
    whole = found.where("blocks = 1").select("rep", "root")
    split = found.where("blocks > 1")
    if split.isEmpty():
        return whole
    joined = smallest_reachable(split.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    return whole.unionByName(joined.withColumnRenamed("node", "rep"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``near_duplicates`` keeps."""
    dropped = near_duplicates(docs, width, percent).where("NOT kept").select(F.col("doc_id").alias("_dropped"))
    gone = materialize(dropped, "near-dropped")
    return docs.join(gone, docs["doc_id"] == gone["_dropped"], "left_anti")


def near_copies(spark, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs; the oldest of each stays."""
    return near_duplicates(read_documents(spark, data_dir), width=2, percent=80)
