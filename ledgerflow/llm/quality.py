"""A byte-level convolutional network that tells running prose from junk.

A document's bytes are read in overlapping chunks of ``WIDTH`` bytes, ``STRIDE`` apart, from
its first byte to its last. Each learned filter scores every chunk, the highest score counts,
and a logistic unit turns the filters' maxima into one probability. A byte's code also says
whether its word repeats the word before.

The network is small enough to fit in the driver on a bounded sample. Scoring runs on whole
texts in the tasks that read them.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.labelled import held_out, labelled_sample
from ledgerflow.llm.tables import read_documents
from ledgerflow.llm.words import by_bytes, text_bytes, word_hashes

WIDTH, STRIDE, FILTERS = 16, 8, 8
CODES = 512
SAMPLE = 6000


def byte_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A code for every byte, and where each text starts, with the end last; short texts are padded to a chunk."""
    texts = pc.utf8_rpad(pc.fill_null(texts, ""), WIDTH, " ")
    data, rows = text_bytes(texts)
    hashes, starts, ends, at = word_hashes(texts)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[at[:-1][at[:-1] < len(again)]] = False
    change = np.zeros(len(data) + 1, np.int16)
    change[starts[again]] += 256
    change[ends[again]] -= 256
    return data + np.cumsum(change[:-1], dtype=np.int16), rows


def chunk_starts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where every chunk starts, the last one of a text ending with it, and each text's first chunk."""
    n = -(-(np.diff(rows) - WIDTH) // STRIDE) + 1
    first = np.cumsum(n) - n
    starts = np.repeat(rows[:-1] - first * STRIDE, n) + np.arange(n.sum()) * STRIDE
    return np.minimum(starts, np.repeat(rows[1:] - WIDTH, n)), first


@dataclass
class ChunkNet:
    """``shared`` (code, filter) and ``placed`` (place in the chunk, code, filter) add up to the filters."""

    shared: np.ndarray
    placed: np.ndarray
    bias: np.ndarray
    out: np.ndarray

    @classmethod
    def new(cls, rng: np.random.Generator) -> "ChunkNet":
        small = lambda *size: rng.normal(0, 0.05, size).astype(np.float32)
        sides = np.where(np.arange(FILTERS) % 2, 1.0, -1.0)
        return cls(small(CODES, FILTERS), np.zeros((WIDTH, CODES, FILTERS), np.float32), np.zeros(FILTERS, np.float32), np.append(sides, 0.0).astype(np.float32))

    def responses(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        table = self.placed + self.shared
        total = np.tile(self.bias, (len(starts), 1))
        for k in range(WIDTH):
            total += table[k].take(codes[starts + k], axis=0)
        return total

    def scores(self, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text."""
        if len(rows) < 2:
            return np.zeros(0)
        starts, first = chunk_starts(rows)
        top = np.maximum.reduceat(self.responses(codes, starts), first, axis=0)
        return self.combined(top)

    def combined(self, top: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(np.tanh(top.astype(np.float64)) * 3 @ self.out[:-1] + self.out[-1])))


def fit(texts: list[str], labels: np.ndarray, steps: int = 1400, batch: int = 64, rate: float = 0.01, decay: float = 1e-4, seed: int = 0) -> ChunkNet:
    """Fits the network by Adam on the cross-entropy; only each filter's best chunk gets a gradient."""
    rng = np.random.default_rng(seed)
    net = ChunkNet.new(rng)
    if not len(texts):
        return net
    codes, rows = byte_codes(pa.array(texts))
    weights = [net.shared, net.placed, net.bias, net.out]
    first_moment, second_moment = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    places, filters, step = np.arange(WIDTH), np.arange(FILTERS), 0
    while step < steps:
        order = rng.permutation(len(texts))
        for some in (order[i : i + batch] for i in range(0, len(order), batch)):
            best = np.empty((len(some), FILTERS), np.int64)
            top = np.empty((len(some), FILTERS), np.float32)
            own = [chunk_starts(rows[d : d + 2])[0] for d in some]
            edges = np.cumsum([0, *map(len, own)])
            answer = net.responses(codes, np.concatenate(own))
            for i, starts in enumerate(own):
                part = answer[edges[i] : edges[i + 1]]
                at = part.argmax(axis=0)
                best[i], top[i] = starts[at], part[at, filters]
            error = ((net.combined(top) - labels[some]) / len(some)).astype(np.float32)
            squashed = np.tanh(top)
            back = error[:, None] * net.out[:-1] * 3 * (1 - squashed**2)
            seen = codes[best[:, :, None] + places]
            grads = [np.zeros_like(w) for w in weights]
            np.add.at(grads[0], (seen, filters[None, :, None]), back[:, :, None])
            np.add.at(grads[1], (places[None, None, :], seen, filters[None, :, None]), back[:, :, None] / 4)
            grads[2] += back.sum(axis=0)
            grads[3][:-1] = error @ squashed * 3
            grads[3][-1] = error.sum()
            step += 1
            pace = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for w, g, m, v in zip(weights, grads, first_moment, second_moment):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= pace * m / (np.sqrt(v) + 1e-8) + rate * decay * w
    return net


def _scored(net) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text", 1 << 21):
                scores = net.value.scores(*byte_codes(part["text"]))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return run


def score_quality(docs: DataFrame, net: ChunkNet) -> DataFrame:
    """One row per input row: doc_id and score, the probability that a text is good.

    Only the text counts. Null and empty texts get the score of a blank chunk. Other columns
    are not used. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(_scored(shared), "doc_id long, score double")


def fit_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1, most: int = SAMPLE) -> ChunkNet:
    """A network fitted on at most ``most`` labelled documents outside the held-out fold."""
    rows = labelled_sample(docs, labels, "quality", folds, fold, most).select("doc_id", "text", "label").toArrow().sort_by("doc_id")
    return fit(rows["text"].to_pylist(), rows["label"].to_numpy())


def quality_scores(spark, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out from fitting."""
    docs = read_documents(spark, data_dir)
    net = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, net).select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
