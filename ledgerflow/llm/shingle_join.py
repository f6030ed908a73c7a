"""Links all documents whose sets of word shingles overlap by a given share, missing none.

Equal sets count once. What happens to the others depends on their size:

* Small sets write out all their subsets that are large enough to prove a link. All sets with one
  subset link to the smallest of them, which connects every linked pair without comparing any.
* Large sets are found through inverted lists, from a shingle to its sets. Two linked sets differ in
  few shingles. So of each set's shingles with the lowest hashes, about every third, more than two
  fifths must be in other sets as well, and the rarest of these lead to all sets that can
  be linked. Sets found together meet in one task (or in one for every two blocks, if there are
  many), which scans the lists of their full sets.

The boundary between small and large is the size at which the rows written are fewest, given how
many sets there are of each size. Large sets also look for partners just below the boundary.
"""

from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.near_dedup import shingle_sets
from ledgerflow.llm.overlaps import linked_groups, most_missing
from ledgerflow.llm.tables import id_bits, read_documents
from ledgerflow.llm.words import by_bytes, mix
from ledgerflow.operators.components import smallest_reachable
from ledgerflow.sources.workspace import materialize

#: Shingles of full sets that a task holds in one block.
BLOCK = 4_000_000
#: No set above this size is small: it would have too many subsets.
MOST_SMALL = 40
SET_KEY = ["set_sum", "set_xor", "n_shingles"]

Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _boundary(counts: dict[int, int], percent: int) -> int:
    """The largest small size, chosen so that small and large sets together write the fewest rows."""
    subsets = lambda s: sum(comb(s, k) for k in range(most_missing(s, percent) + 1))
    lists = lambda s: 2 * most_missing(s, percent) + 1 + s
    large = lambda most: sum(n * lists(s) for s, n in counts.items() if 100 * s >= percent * (most + 1))
    small, costs = 0, [large(0)]
    for size in range(1, MOST_SMALL + 1):
        small += counts.get(size, 0) * subsets(size)
        costs.append(small + large(size))
    return int(np.argmin(costs))


def _signatures(width: int) -> Batches:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                sets = list(shingle_sets(part["text"], width))
                sums = np.array([np.add.reduce(s, dtype=np.uint64) for s in sets], np.uint64)
                xors = np.array([np.bitwise_xor.reduce(mix(s)) if len(s) else 0 for s in sets], np.uint64)
                sizes = pa.array([len(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sums.view(np.int64)), pa.array(xors.view(np.int64)), sizes], ["doc_id", *SET_KEY])

    return run


def _marked(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows whose ``cell`` is marked in a bit map, a few MB of text at a time."""
    for batch in batches:
        cell = batch["cell"].to_numpy()
        yield from by_bytes(batch.filter(pa.array((bits[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool))), "text", 1 << 21)


def _chosen(width: int, wanted, make: Callable[[np.ndarray], tuple]) -> Batches:
    """What ``make`` gives for the set of each marked row: arrays of one length, or an empty tuple."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _marked(batches, wanted.value):
            made = [(i, m) for i, s in zip(part["doc_id"].to_pylist(), shingle_sets(part["text"], width)) if (m := make(s))]
            if made:
                ids = np.repeat([i for i, _ in made], [len(m[0]) for _, m in made])
                columns = [np.concatenate(c) for c in zip(*(m for _, m in made))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, *columns)], ["rep", "key", "held"][: 1 + len(columns)])

    return run


def _full(width: int, wanted) -> Batches:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _marked(batches, wanted.value):
            sets = list(shingle_sets(part["text"], width))
            edges = pa.array(np.cumsum([0, *map(len, sets)], dtype=np.int32))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.ListArray.from_arrays(edges, pa.array(np.concatenate(sets).view(np.int64)))], ["doc_id", "shingles"])

    return run


def _subsets(percent: int, boundary: int) -> Callable[[np.ndarray], tuple]:
    """Hash and size of all subsets of a small set that can be what it shares with a linked one."""

    def make(shingles: np.ndarray) -> tuple:
        size = len(shingles)
        if not 0 < size <= boundary:
            return ()
        codes = mix(shingles)
        left_out = [codes[list(c)].sum(dtype=np.uint64) for k in range(most_missing(size, percent) + 1) for c in combinations(range(size), k)]
        held = np.repeat(np.arange(size, size - most_missing(size, percent) - 1, -1), [comb(size, k) for k in range(most_missing(size, percent) + 1)])
        return mix(codes.sum(dtype=np.uint64) - np.array(left_out, np.uint64)).view(np.int64), held

    return make


def _lowest(percent: int, boundary: int) -> Callable[[np.ndarray], tuple]:
    """The shingles of a large set by which it can be found."""

    def make(shingles: np.ndarray) -> tuple:
        if not len(shingles) or 100 * len(shingles) < percent * (boundary + 1):
            return ()
        return (shingles[: 2 * most_missing(len(shingles), percent) + 1].view(np.int64),)

    return make


def _small_links(subsets: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    rows = subsets.join(sizes, "rep")
    first = rows.groupBy("key", "held").agg(F.min(F.struct("n_shingles", "rep")).alias("first"), F.count(F.lit(1)).alias("sets"))
    both = rows.join(first.where("sets > 1"), ["key", "held"]).where("rep != first.rep")
    proven = 100 * F.col("held") >= percent * (F.col("n_shingles") + F.col("first.n_shingles") - F.col("held"))
    return both.where(proven).select(F.col("first.rep").alias("a"), F.col("rep").alias("b"))


def _found_together(lowest: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that connect all large sets that can be linked."""
    lists = lowest.groupBy("key").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    shared = materialize(lowest.join(lists, "key"), "shared-shingles")
    # The smallest linked partner has the fewest of these shingles, and lacks half of them less one at most.
    least = F.floor(F.ceil(F.col("n_shingles") * percent / 100) * (100 - percent) / 100) + 1
    enough = shared.groupBy("rep").agg(F.count(F.lit(1)).alias("n")).join(sizes, "rep").select("rep", (F.col("n") - least + 1).alias("leading")).where("leading > 0")
    place = F.row_number().over(Window.partitionBy("rep").orderBy("sets", "key"))
    leading = shared.join(enough, "rep").withColumn("place", place).where("place <= leading").select("rep", "key")
    leading = materialize(leading, "leading-shingles")
    first = leading.groupBy("key").agg(F.min("rep").alias("a"))
    return leading.join(first, "key").where("a != rep").select("a", F.col("rep").alias("b")).distinct()


def _scanned(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links (a, b) that connect each group of linked sets in a task."""

    def run(rows: pa.Table) -> pa.Table:
        sets, ids = rows["shingles"].combine_chunks(), rows["rep"].to_numpy()
        edges = np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy())])
        root = linked_groups(sets.flatten().to_numpy().view(np.uint64), edges, percent)
        return pa.table({"a": ids[root], "b": ids}).filter(pa.array(root != np.arange(len(ids))))

    return run


def _large_links(clusters: DataFrame, sizes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    cell, wanted = id_bits(clusters, "node")
    shared = texts.sparkSession.sparkContext.broadcast(wanted)
    sets = texts.withColumn("cell", cell(F.col("doc_id"))).mapInArrow(_full(width, shared), "doc_id long, shingles array<long>").dropDuplicates(["doc_id"])
    members = clusters.select(F.col("node").alias("rep"), F.col("root").alias("cluster")).join(sizes, "rep")
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    other = F.explode(F.expr("CASE WHEN blocks = 1 THEN array(0) ELSE filter(sequence(0, blocks - 1), x -> x != own) END"))
    dealt = members.join(blocks, "cluster").withColumn("own", own).withColumn("other", other).join(sets, F.col("rep") == F.col("doc_id"))
    dealt = dealt.select("cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "rep", "shingles")
    return dealt.groupBy("cluster", "i", "j").applyInArrow(_scanned(percent), "a long, b long")


def linked_documents(docs: DataFrame, width: int = 5, percent: int = 80, boundary: int | None = None) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id.

    Documents are linked if their sets of distinct ``width``-word shingles share at least ``percent``
    of their union; ``component_id`` is the smallest doc_id that a document reaches over links, its
    own included. A text with fewer words has one shingle, its whole sequence. Texts without words
    (or null) are linked with nothing. A null doc_id gives a null component_id. Rows that share a
    doc_id count as one document. ``boundary`` sets the largest small size instead of the cheapest
    one. Other columns are not used. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(docs.mapInArrow(_signatures(width), "doc_id long, set_sum long, set_xor long, n_shingles long"), "set-signatures")
    sets = signed.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy(*SET_KEY).agg(F.min("doc_id").alias("rep"))
    sets = materialize(sets, "sets")
    sizes = sets.groupBy("rep").agg(F.max("n_shingles").alias("n_shingles"))
    if boundary is None:
        boundary = _boundary({r["n_shingles"]: r["count"] for r in sets.groupBy("n_shingles").count().collect()}, percent)
    cell, wanted = id_bits(sets, "rep")
    shared = docs.sparkSession.sparkContext.broadcast(wanted)
    texts = docs.where("doc_id IS NOT NULL")
    marked = texts.withColumn("cell", cell(F.col("doc_id")))
    subsets = materialize(marked.mapInArrow(_chosen(width, shared, _subsets(percent, boundary)), "rep long, key long, held long"), "subsets")
    lowest = marked.mapInArrow(_chosen(width, shared, _lowest(percent, boundary)), "rep long, key long")
    clusters = materialize(smallest_reachable(_found_together(lowest, sizes, percent)), "found-together")
    links = _small_links(subsets, sizes, percent).unionByName(_large_links(clusters, sizes, texts, width, percent))
    roots = smallest_reachable(links).withColumnRenamed("node", "rep")
    of_set = sets.join(roots, "rep", "left").select(*SET_KEY, F.coalesce("root", "rep").alias("root"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return signed.join(of_set, SET_KEY, "left").select("doc_id", "n_shingles", component.alias("component_id"))


def linked_texts(spark, data_dir: str) -> DataFrame:
    """Groups of documents linked by at least 85 % of their four-word runs."""
    return linked_documents(read_documents(spark, data_dir), width=4, percent=85)
