"""Hard negatives for contrastive training: rows of other labels that come close to a true match.

Anchors are scored against all rows by exact integer inner products. Anchors go out in blocks
of bounded size; every task multiplies a block with tiles of its own rows by Strassen's
recursion on 64-bit integers and keeps the best few rows of each anchor in a heap. Heaps of
all tasks merge by their order alone. A first pass finds each anchor's positives, a second
one the negatives whose score lies in a window below each positive's score.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.sources.workspace import materialize

#: Anchors that are sent to the tasks at once, and rows and anchors in a tile.
BLOCK, ROWS, ANCHORS = 8192, 2048, 512
#: Matrices with a side of this length or less are multiplied directly.
LEAF = 32
HEAP = "slot int, score long, vec_id long"


def _quarters(x: np.ndarray) -> tuple[np.ndarray, ...]:
    """The four quarters of a matrix, after padding with zeros to even sides."""
    x = np.pad(x, ((0, x.shape[0] % 2), (0, x.shape[1] % 2)))
    i, j = x.shape[0] // 2, x.shape[1] // 2
    return x[:i, :j], x[:i, j:], x[i:, :j], x[i:, j:]


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices, with seven products of quarters in place of eight.

    Sums wrap around at 64 bits, so the result is exact wherever it fits 64 bits itself.
    """
    m, k, n = *a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        largest = lambda x: max(abs(int(x.min())), abs(int(x.max()))) if x.size else 0
        if largest(a) * largest(b) * k < 2**53:  # every sum is exact in floating point, which is faster
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
        return a @ b
    a11, a12, a21, a22 = _quarters(a)
    b11, b12, b21, b22 = _quarters(b)
    p1, p2, p3 = product(a11 + a22, b11 + b22), product(a21 + a22, b11), product(a11, b12 - b22)
    p4, p5 = product(a22, b21 - b11), product(a11 + a12, b22)
    p6, p7 = product(a21 - a11, b11 + b12), product(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def whole_numbers(vectors: pa.Array, scale: float) -> np.ndarray:
    """floor(scale * x) of every component as int64, one row per vector; short vectors end in zeros.

    Numbers beyond 64 bits are taken modulo 2**64.
    """
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    x = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    x = np.fmod(x, 2.0**64)
    x += 2.0**64 * ((x < -(2.0**63)).astype(float) - (x >= 2.0**63))
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = x.astype(np.int64)
    return out


def _best(slot: np.ndarray, score: np.ndarray, row: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` entries with the highest scores of each slot; of equal scores, those of smaller rows."""
    order = np.lexsort((row, -score, slot))
    slot, score, row = slot[order], score[order], row[order]
    keep = np.arange(len(slot)) - np.searchsorted(slot, slot) < most
    return slot[keep], score[keep], row[keep]


def _scan(shared, scale: float, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's heap of each slot: an anchor, a range of scores, and whether labels must be equal."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, ids, labels, own, low, high, same = shared.value
        heap = tuple(np.zeros(0, np.int64) for _ in range(3))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                rows = whole_numbers(part["embedding"], scale)
                k = max(rows.shape[1], anchors.shape[1])
                rows = np.pad(rows, ((0, 0), (0, k - rows.shape[1]))).T
                row_ids, row_labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
                for first in range(0, len(ids), ANCHORS):
                    tile = slice(first, first + ANCHORS)
                    scores = product(np.pad(anchors[tile], ((0, 0), (0, k - anchors.shape[1]))), rows)
                    slots = np.arange(*np.searchsorted(own, (first, first + ANCHORS)))
                    scores = scores[own[slots] - first]
                    fits = (labels[own[slots], None] == row_labels) == same
                    fits &= (ids[own[slots], None] != row_ids) & (scores >= low[slots, None]) & (scores <= high[slots, None])
                    if len(row_ids) > most:
                        ranked = np.where(fits, scores, np.iinfo(np.int64).min)
                        fits &= scores >= np.partition(ranked, -most, axis=1)[:, -most, None]
                    i, j = np.nonzero(fits)
                    new = slots[i], scores[i, j], row_ids[j]
                    heap = _best(*(np.concatenate(x) for x in zip(heap, new)), most)
        yield pa.RecordBatch.from_arrays([pa.array(heap[0], pa.int32()), *map(pa.array, heap[1:])], ["slot", "score", "vec_id"])

    return run


def _merged(rows: DataFrame, most: int, *search) -> DataFrame:
    """slot, rank (from 1), score and vec_id of the best rows that a search finds in the whole table."""
    shared = rows.sparkSession.sparkContext.broadcast(search[1:])
    heaps = rows.mapInArrow(_scan(shared, search[0], most), HEAP)
    rank = F.row_number().over(Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id"))
    return heaps.withColumn("rank", rank).where(F.col("rank") <= most)


def usable_rows(vectors: DataFrame) -> DataFrame:
    """vec_id, label and embedding of the rows that take part, each vec_id once.

    Rows with a null in any of the three, or with a null or non-finite component, are left out.
    Of different rows with one vec_id, the one with the smallest label and vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    rows = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(finite)
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.label", "row.embedding")


def hard_negatives(
    vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: float = 256.0
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Anchors are the rows of ``vectors`` (vec_id, label, embedding) whose vec_id is divisible by
    ``every``. A score is the inner product of two vectors after each component x became
    floor(scale * x). An anchor's positives are the ``positives`` other rows of its label with
    the highest scores. For each of them, the ``negatives`` highest rows of other labels follow
    whose scores are ``low`` to ``high`` percent of the positive's. Smaller vec_ids win ties. A
    positive without such rows, or with a negative score, gives no row, and an empty table an
    empty result. ``usable_rows`` says which rows take part; other columns are not used.
    """
    rows = materialize(usable_rows(vectors), "vectors")
    anchors = rows.where(F.col("vec_id") % every == 0)
    blocks = -(-anchors.count() // BLOCK)
    found = []
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().sort_by("vec_id")
        matrix, ids, labels = whole_numbers(own["embedding"], scale), own["vec_id"].to_numpy(), own["label"].to_numpy()
        every_score = np.full(len(ids), np.iinfo(np.int64).min), np.full(len(ids), np.iinfo(np.int64).max)
        first = _merged(rows, positives, scale, matrix, ids, labels, np.arange(len(ids)), *every_score, True)
        pairs = first.toArrow().sort_by([("slot", "ascending"), ("rank", "ascending")])
        slot, score = pairs["slot"].to_numpy(), pairs["score"].to_numpy()
        least, most = (np.array([f(int(s)) for s in score], np.int64) for f in (lambda s: -(-low * s // 100), lambda s: high * s // 100))
        near = _merged(rows, negatives, scale, matrix, ids, labels, slot, least, most, False)
        of = pa.table({"slot": pa.array(np.arange(len(slot)), pa.int32()), "anchor_id": ids[slot], "positive_id": pairs["vec_id"], "positive_score": score})
        of = rows.sparkSession.createDataFrame(of)
        near = near.join(F.broadcast(of), "slot").withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        found.append(materialize(near.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "negatives"))
    empty = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return reduce(DataFrame.unionByName, found) if found else rows.sparkSession.createDataFrame([], empty)
