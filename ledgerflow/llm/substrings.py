"""Removing passages that an earlier document already has, with a count-min prefilter.

A window is ``WINDOW`` consecutive words. Words covered by a window that also starts in a
document with a smaller doc_id are removed. Grouping every window of a corpus would shuffle
several times its size, so two sketches with one bit of count ("twice or more") come first:

1. Each task counts the anchors of its windows. A window's anchor is the smallest hash among
   its runs of ``ANCHOR`` words, so equal windows have equal anchors and neighbours mostly
   share one. Tasks send the cells they met, and the merged cells met twice are broadcast.
   An anchor's count is never below that of its windows, and a cell's never below that of its
   anchors: no repeated window is lost.
2. Windows whose cells all count two or more are grouped exactly, by 96-bit hashes.

Only documents that lose words are shuffled with their texts; all others pass as they are
where they are read.

Sketches have a cell for every four bytes of text. A corpus that needs more than ``MOST_CELLS``
cells splits its anchors into ranges, and each range has sketches and a scan of the texts of its
own. So as many windows pass by chance in a large corpus as in a small one, and no task holds
more than one range's sketches.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerflow.llm.tables import id_bits, read_documents, unused
from ledgerflow.llm.words import by_bytes, mix, text_bytes, word_edges, word_hashes
from ledgerflow.sources.workspace import materialize

WINDOW, ANCHOR = 13, 6
SKETCHES = 2
SHARD = 24
MOST_CELLS = 1 << 30
NO_ID = 2**63 - 1
#: Bytes of text that a task handles at once, and anchors that it gathers before it sends their cells.
PART = 1 << 21
HIT = "h1 long, h2 int, doc_id long, place long"


Range = tuple[int, int]


def _within(anchors: np.ndarray, part: Range) -> np.ndarray:
    """Which anchors are in one of several ranges of their hashes, given as (its number, number of ranges)."""
    k, parts = part
    return (mix(anchors) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32) == np.uint64(k)


def _scales(seed: int, n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


def _runs(h: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    n = max(0, len(h) - size + 1)
    total = np.zeros(n, np.uint64)
    for k, scale in enumerate(_scales(seed, size)):
        total += h[k : k + n] * scale
    return mix(total)


class Windows:
    """The windows of some texts: ``start`` (number of the first word), ``row`` and ``anchor`` of each."""

    def __init__(self, texts: pa.Array):
        self.hashes, _, _, self.at = word_hashes(texts)
        counts = np.diff(self.at)
        per_row = np.maximum(counts - WINDOW + 1, 0)
        self.row = np.repeat(np.arange(len(counts)), per_row)
        first = np.cumsum(per_row) - per_row
        self.start = np.arange(len(self.row)) + np.repeat(self.at[:-1] - first, per_row)
        low, reach = _runs(self.hashes, ANCHOR, 1), 1
        while reach < WINDOW - ANCHOR + 1:
            step = min(reach, WINDOW - ANCHOR + 1 - reach)
            low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
            reach += step
        self.anchor = low[self.start]

    def cells(self, anchors: np.ndarray, power: int) -> list[np.ndarray]:
        """The cell of each anchor in each sketch of 2**power cells; sketches lie one after another."""
        return [(anchors * s >> np.uint64(64 - power)) + np.uint64(k << power) for k, s in enumerate(_scales(2, SKETCHES))]

    def repeated(self, twice: np.ndarray, power: int, part: Range) -> np.ndarray:
        """Numbers of the range's windows that its sketches estimate to be in two documents or more."""
        new = np.ones(len(self.anchor), bool)
        new[1:] = self.anchor[1:] != self.anchor[:-1]
        met = _within(self.anchor[new], part)
        for c in self.cells(self.anchor[new], power):
            met &= (twice[c >> np.uint64(3)] >> (c & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return np.flatnonzero(met[np.cumsum(new) - 1]) if len(new) else np.zeros(0, np.int64)


def _counted(power: int, of: Range) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The cells that a task met once and those it met more often, by shard."""

    def sent(met: list[np.ndarray]) -> pa.RecordBatch:
        cells, n = np.unique(np.concatenate(met), return_counts=True)
        shards = (cells >> np.uint64(SHARD)).astype(np.int64)
        own, low = np.unique(shards), (cells & np.uint64((1 << SHARD) - 1)).astype("<u4")
        a, b = np.searchsorted(shards, own), np.searchsorted(shards, own, "right")
        pick = lambda some: pa.array([low[i:j][some[i:j]].tobytes() for i, j in zip(a, b)], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), pick(n == 1), pick(n > 1)], ["shard", "once", "more"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met, size = [], 0
        for batch in batches:
            for part in by_bytes(batch, "text", PART):
                w = Windows(part["text"])
                _, one = np.unique(w.anchor ^ mix(w.row.astype(np.uint64)), return_index=True)
                anchors = w.anchor[one][_within(w.anchor[one], of)]
                met += w.cells(anchors, power)
                size += len(anchors)
                if size > PART:
                    yield sent(met)
                    met, size = [], 0
        if size:
            yield sent(met)

    return run


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bit map of the cells met twice or more for each shard; a shard's rows come together."""
    shard, seen, twice = None, None, None
    done = lambda: pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([np.packbits(twice, bitorder="little").tobytes()])], ["shard", "bits"])
    for batch in batches:
        for own, once, more in zip(batch["shard"].to_pylist(), batch["once"], batch["more"]):
            if own != shard:
                if shard is not None:
                    yield done()
                shard, seen, twice = own, np.zeros(1 << SHARD, bool), np.zeros(1 << SHARD, bool)
            once = np.frombuffer(once.as_buffer(), "<u4")
            twice[once[seen[once]]] = True
            twice[np.frombuffer(more.as_buffer(), "<u4")] = True
            seen[once] = True
            seen[np.frombuffer(more.as_buffer(), "<u4")] = True
    if shard is not None:
        yield done()


def sketch_plan(size: int, most_cells: int = MOST_CELLS) -> tuple[int, int]:
    """The power of two of cells in a sketch, and the number of ranges, for ``size`` bytes of text."""
    power, most = (size // 4).bit_length(), most_cells.bit_length() - 1
    return max(SHARD, min(power, most)), 1 << max(0, power - most)


def repeat_sketch(docs: DataFrame, power: int, part: Range = (0, 1)) -> np.ndarray:
    """The merged sketches of 2**power cells each, as bits, of the anchors in one range."""
    cells = docs.select("text").mapInArrow(_counted(power, part), "shard int, once binary, more binary")
    shards = SKETCHES << (power - SHARD)
    merged = cells.repartitionById(shards, "shard").sortWithinPartitions("shard").mapInArrow(_merged, "shard int, bits binary")
    bits = np.zeros((SKETCHES << power) // 8, np.uint8)
    for row in merged.toLocalIterator():
        part = np.frombuffer(row["bits"], np.uint8)
        bits[row["shard"] * len(part) : (row["shard"] + 1) * len(part)] = part
    return bits


def _row_marks(w: Windows) -> np.ndarray:
    """31 bits that tell apart rows with one doc_id and different texts."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.hashes, dtype=np.uint64)])
    return (mix(sums[w.at[1:]] - sums[w.at[:-1]]) >> np.uint64(33)).astype(np.int64)


def _hits(sketch, power: int, part: Range, marked: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The windows that the sketches can't rule out, with their hashes and places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in by_bytes(batch, "text", PART):
                w = Windows(some["text"])
                found = w.repeated(sketch.value, power, part)
                row, start = w.row[found], w.start[found]
                place = start - w.at[row]
                if marked:
                    place |= _row_marks(w)[row] << 32
                h1, h2 = (_runs(w.hashes, WINDOW, seed)[start] for seed in (3, 4))
                own = some["doc_id"].fill_null(NO_ID).take(pa.array(row))
                columns = [pa.array(h1.view(np.int64)), pa.array((h2 >> np.uint64(32)).astype(np.uint32).view(np.int32)), own, pa.array(place)]
                yield pa.RecordBatch.from_arrays(columns, ["h1", "h2", "doc_id", "place"])

    return run


def _rows(losing, cell_name: str, mark_name: str, marked: bool, want: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of documents that may lose words (``want``), with a mark each, or all other rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = batch[cell_name].to_numpy()
            hit = (losing.value[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
            for part in by_bytes(batch.filter(pa.array(hit == want)).drop_columns([cell_name]), "text", PART):
                if want:
                    marks = _row_marks(Windows(part["text"])) if marked else np.zeros(part.num_rows, np.int64)
                    part = part.append_column(mark_name, pa.array(marks))
                yield part

    return run


def _cut(texts: pa.Array, starts: pa.ListArray) -> pa.Array:
    """Texts without the windows that start at the given words. A word goes with the white space behind it."""
    data, rows = text_bytes(texts)
    words, _ = word_edges(data, rows)
    at = np.searchsorted(words, rows)
    found = np.repeat(at[:-1], pc.fill_null(pc.list_value_length(starts), 0).to_numpy()) + starts.flatten().to_numpy()
    size = len(words) + 1
    gone = np.cumsum(np.bincount(found, minlength=size) - np.bincount(found + WINDOW, minlength=size))[:-1] > 0
    ends = np.minimum(np.append(words, len(data))[1:], np.repeat(rows[1:], np.diff(at)))
    change = np.zeros(len(data) + 1, np.int8)
    change[words[gone]] += 1
    change[ends[gone]] -= 1
    kept = np.cumsum(change[:-1], dtype=np.int8) == 0
    edges = np.concatenate([[0], np.cumsum(kept)])[rows].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(edges), pa.py_buffer(data[kept])])


def _finish(starts_name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text", PART):
                text, starts = part["text"], part[starts_name]
                kept = pc.if_else(starts.is_valid(), _cut(text, starts).cast(text.type), text)
                yield part.set_column(part.schema.get_field_index("text"), "text", kept).drop_columns([starts_name])

    return run


def repeat_candidates(own: DataFrame, marked: bool, most_cells: int = MOST_CELLS) -> DataFrame:
    """Hashes, doc_id and place of each window of ``own`` (doc_id, text) that the sketches can't rule out."""
    size = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    power, parts = sketch_plan(size, most_cells)
    share = own.sparkSession.sparkContext.broadcast
    found = [own.mapInArrow(_hits(share(repeat_sketch(own, power, (k, parts))), power, (k, parts), marked), HIT) for k in range(parts)]
    return reduce(DataFrame.union, found)


def remove_repeats(docs: DataFrame, most_cells: int = MOST_CELLS) -> DataFrame:
    """``docs`` with all their columns, and ``text`` without the passages that an earlier document has.

    Words are runs of characters other than ASCII white space; a removed word takes the white
    space behind it along, and all else stays as it is. Windows are judged on the input, not on
    what is left. A text of which nothing is left stays as a row. Null and empty texts have no
    words. Rows without a doc_id come after all others. Repeated rows of one doc_id take nothing
    from each other. Other columns may have any name. An empty table gives an empty result.
    """
    own = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    marked = not own.groupBy("doc_id").count().where("count > 1").isEmpty()
    hits = repeat_candidates(own, marked, most_cells)
    first = hits.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"))
    id_name, own_name, starts_name, cell_name, mark_name = (unused(docs, c) for c in ("_id", "_own", "_starts", "_cell", "_mark"))
    starts = (
        hits.join(first, ["h1", "h2"])
        .where("doc_id > first")
        .groupBy(F.col("doc_id").alias(id_name), F.shiftright("place", 32).alias(own_name))
        .agg(F.collect_list(F.col("place").bitwiseAND(F.lit(0xFFFFFFFF))).alias(starts_name))
    )
    starts = materialize(starts, "repeats")
    cell, losing = id_bits(starts, id_name)
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    rows, losing = docs.withColumn(cell_name, cell(key)), docs.sparkSession.sparkContext.broadcast(losing)
    pick = lambda want: _rows(losing, cell_name, mark_name, marked, want)
    open_rows = rows.mapInArrow(pick(True), StructType([*docs.schema, StructField(mark_name, LongType())]))
    rest = open_rows.join(starts, (key == F.col(id_name)) & (F.col(mark_name) == F.col(own_name)), "left").drop(id_name, own_name, mark_name)
    return rows.mapInArrow(pick(False), docs.schema).union(rest.mapInArrow(_finish(starts_name), docs.schema))


def _joined(text: str) -> Column:
    """The words of a text, joined by one space."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))


def _count(joined: Column) -> Column:
    spaces = F.octet_length(joined) - F.octet_length(F.replace(joined, F.lit(" "), F.lit("")))
    return F.when(joined == "", 0).otherwise(spaces + 1).cast("long")


def repeat_digests(docs: DataFrame) -> DataFrame:
    """What ``remove_repeats`` leaves: doc_id, n_words, n_removed, kept_sha256 (kept words joined by one space)."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", _count(_joined("text")).alias("n_words"))
    kept = remove_repeats(docs).select("doc_id", "n_words", _joined("text").alias("kept"))
    return kept.select("doc_id", "n_words", (F.col("n_words") - _count(F.col("kept"))).alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(spark, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words or more that an earlier one has."""
    return repeat_digests(read_documents(spark, data_dir))
