"""Toxicity of texts whose worst words may be disguised.

Insults get written as ``1d10t``, ``i d i o t`` or ``idiiiot``. Such a token is the noisy form
of a word, so it opens into a lattice: a sign may stand for a letter, a separator between
single letters for nothing, and a run of one letter for one or two. The Viterbi path
under a character trigram model, counted over the whole corpus, restores the word. A token
without such characters has one path and stays as it is. A letter written twice mostly belongs
there, so taking one away costs more, and the word as written counts beside the restored one.

Restored words are then looked up in a lexicon of words and word stems that mark toxic
texts among labelled ones. The strongest words of a text give its probability.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.labelled import held_out, labelled_sample
from ledgerflow.llm.tables import read_documents
from ledgerflow.llm.words import by_bytes, text_bytes
from ledgerflow.sources.workspace import materialize

#: Letters that a sign can stand for.
SIGNS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c",
}
SEPARATORS = ".-_*'~,/\\"
LETTERS = 28
OTHER = 27
SIGN_COST, DROP_COST, SQUEEZE_COST, DOUBLE_COST, BREAK_COST = 1.0, 0.5, 0.5, 3.0, 6.0
EDGE = " \t.,;:?\"'*&%#~-_()[]{}<>/\\!|$@+=€£"
LETTER = r"[^\W\d_]"
#: Repeated letters or digits, anything between letters, digits beside letters, or a sign before a letter.
DISGUISED = re.compile(
    rf"({LETTER})\1|(\d)\2\2|{LETTER}(?:[^\w\s]|[{re.escape(SEPARATORS)}])+[^\W_]|{LETTER}\d|\d{LETTER}|^[{re.escape(''.join(SIGNS))}]{LETTER}"
)
SINGLES = re.compile(rb"\x01{3,}")
STEMS = (4, 5, 6)
SAMPLE = 16000
LEAST_TEXTS, LEAST_WEIGHT, TOP = 3, 1.5, 3


def _code(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else OTHER if letter.isalpha() else 0


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run of three letter codes occurs in a task's texts."""
    codes = np.zeros(256, np.int32)
    codes[128:] = OTHER
    for first in (65, 97):
        codes[first : first + 26] = np.arange(1, 27)
    total = np.zeros(LETTERS**3, np.int64)
    for batch in batches:
        for part in by_bytes(batch, "text"):
            c = codes[text_bytes(part["text"])[0]]
            c = c[(c != OTHER) | np.append(True, c[:-1] != OTHER)]
            total += np.bincount((c[:-2] * LETTERS + c[1:-1]) * LETTERS + c[2:], minlength=LETTERS**3)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["gram", "n"])


def letter_model(docs: DataFrame) -> np.ndarray:
    """Cost (negative log probability) of a letter after two others, from every text of the corpus."""
    grams = docs.select("text").mapInArrow(count_trigrams, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = np.full(LETTERS**3, 0.1)
    for row in grams.toLocalIterator():
        counts[row["gram"]] += row["n"]
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    single = counts.sum(axis=(0, 1)) / counts.sum()
    return -np.log((counts + 5 * single) / (counts.sum(axis=2, keepdims=True) + 5))


def _lattice(token: str) -> list[list[tuple[str, float]]]:
    """For each place of a noisy token, what may have stood there and at what cost."""
    places, i = [], 0
    while i < len(token):
        c, run = token[i], 1
        while i + run < len(token) and token[i + run] == c:
            run += 1
        as_letters = [(x, SIGN_COST) for x in SIGNS.get(c, "")]
        if c.isalpha() and run > 2:
            places.append([(c, SQUEEZE_COST), (c * 2, 2 * SQUEEZE_COST)])
            i += run
            continue
        if c.isalpha() and run == 2:
            places.append([(c * 2, 0.0), (c, DOUBLE_COST)])
            i += run
            continue
        if c.isalpha():
            places.append([(c, 0.0)])
        elif c in SEPARATORS or c.isspace() or not as_letters:
            alone = not token[max(0, i - 2) : max(0, i - 1)].isalnum() and not token[i + 2 : i + 3].isalnum()
            places.append([("", DROP_COST), (" ", DROP_COST * (5 if alone else 1)), *as_letters])
        else:
            places.append([*as_letters, (" ", BREAK_COST)])
        i += 1
    return places


def restore(token: str, cost: np.ndarray) -> str:
    """The most probable plain text behind a noisy token, in lower case."""
    best = {(0, 0): (0.0, None)}
    for options in [*_lattice(token), [(" ", 0.0)]]:
        new = {}
        for (a, b), (spent, path) in best.items():
            for text, extra in options:
                x, y, total = a, b, spent + extra
                for letter in text:
                    z = _code(letter)
                    total += cost[x, y, z]
                    x, y = y, z
                if (x, y) not in new or total < new[x, y][0]:
                    new[x, y] = (total, (path, text))
        best = new
    path, parts = min(best.values(), key=lambda v: v[0])[1], []
    while path:
        path, text = path
        parts.append(text)
    return "".join(reversed(parts)).strip()


def _features(word: str) -> list[str]:
    """A word and its stems; a stem ends with a dash."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) >= n)]


@dataclass
class ToxicityModel:
    """Letter costs, weights of words and stems, and the logistic unit over a text's strongest words."""

    cost: np.ndarray
    lexicon: dict[str, float]
    unit: np.ndarray = field(default_factory=lambda: np.zeros(TOP + 1))
    known: dict[str, tuple[tuple[float, str], ...]] = field(default_factory=dict)

    def plain(self, token: str) -> list[str]:
        """The words behind one lower-case token; for one of letters alone, also the token itself."""
        core = token.strip(EDGE)
        start = token[: len(token) - len(token.lstrip(EDGE))][-1:]
        core = start + core if start in SIGNS and start else core
        if not DISGUISED.search(core):
            return [core] if core else []
        return [*restore(core, self.cost).split(), *([core] if core.isalpha() else [])]

    def spelled(self, tokens: list[str]) -> list[str]:
        """The words behind three single characters or more in a row."""
        lengths = bytes(map(min, map(len, tokens), repeat(2)))
        runs = (" ".join(tokens[m.start() : m.end()]) for m in SINGLES.finditer(lengths))
        return [w for run in runs for w in restore(run, self.cost).split()]

    def words(self, text: str) -> set[str]:
        """The distinct words of a text, in lower case and restored."""
        tokens = text.lower().split()
        return {w for t in set(tokens) for w in self.plain(t)}.union(self.spelled(tokens))

    def marks(self, words: list[str]) -> tuple[tuple[float, str], ...]:
        """The words that the lexicon knows, with their weights."""
        found = ((max(self.lexicon.get(f, 0.0) for f in _features(w)), w) for w in words)
        return tuple(m for m in found if m[0])

    def strongest(self, text: str) -> list[float]:
        if len(self.known) > 1_500_000:
            self.known.clear()
        tokens = text.lower().split()
        distinct, known = set(tokens), self.known
        for t in distinct.difference(known):
            marks = self.marks(self.plain(t))
            known[t] = (max(marks),) if len(marks) > 1 and t.strip(EDGE).isalpha() else marks
        found = {m for marks in filter(None, map(known.get, distinct)) for m in marks}.union(self.marks(self.spelled(tokens)))
        top = [weight for weight, _ in sorted(found, reverse=True)[:TOP]]
        return top + [0.0] * (TOP - len(top))

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic."""
        top = np.array([self.strongest(t) for t in texts]).reshape(-1, TOP)
        return 1 / (1 + np.exp(-(top @ self.unit[:-1] + self.unit[-1])))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}


def _counted(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts per word or stem, label and half of the sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text", 1 << 21):
                n = [Counter() for _ in range(4)]
                for text, kind in zip(part["text"].to_pylist(), part["kind"].to_pylist()):
                    n[kind].update({f for w in model.value.words(text) for f in _features(w)})
                for kind, counts in enumerate(n):
                    columns = [pa.array(counts.keys(), pa.string()), pa.array([kind] * len(counts), pa.int32()), pa.array(counts.values(), pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["feature", "kind", "n"])

    return run


def _lexicon(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Log ratio of a feature's shares among toxic and clean texts, pulled to 0 for rare ones."""
    share = toxic / max(1, toxic + clean)
    weigh = lambda t, n: math.log((t + 3 * share) / (toxic + 3)) - math.log((n + 3 * (1 - share)) / (clean + 3))
    return {f: w for f, (t, n) in counts.items() if t >= LEAST_TEXTS and (w := weigh(t, n)) >= LEAST_WEIGHT}


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and, last, the constant of a ridge logistic regression, by Newton's method."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(w)), x.T @ (y - p) - 0.5 * w)
    return w


def _tops(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text", 1 << 21):
                tops = pa.array([model.value.strongest(t) for t in part["text"].to_pylist()], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part["kind"], tops], ["kind", "top"])

    return run


def fit_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2, most: int = SAMPLE) -> ToxicityModel:
    """A model fitted on at most ``most`` labelled documents outside the held-out fold.

    The letter model counts every document. Half of the sample gives the lexicon with which the
    logistic unit is fitted on the other half; the final lexicon is that of both.
    """
    spark = docs.sparkSession
    model = ToxicityModel(letter_model(docs), {})
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("int")
    sample = labelled_sample(docs, labels, "toxic", folds, fold, most)
    sample = materialize(sample.select("text", (2 * half + (F.col("label") > 0).cast("int")).alias("kind")), "toxicity-sample")
    sizes = dict(sample.groupBy("kind").count().collect())
    at = lambda k: F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(f"n{k}")
    counts = sample.mapInArrow(_counted(spark.sparkContext.broadcast(model)), "feature string, kind int, n long")
    counts = counts.groupBy("feature").agg(*map(at, range(4))).where(f"n1 + n3 >= {LEAST_TEXTS} AND n1 + n3 > (n0 + n2) / 4").collect()
    n = [sizes.get(k, 0) for k in range(4)]
    model.lexicon = _lexicon({r["feature"]: (r["n1"], r["n0"]) for r in counts}, n[1], n[0])
    tops = sample.where("kind >= 2").mapInArrow(_tops(spark.sparkContext.broadcast(model)), "kind int, top array<double>").collect()
    model.unit = _logistic(np.array([r["top"] for r in tops]).reshape(-1, TOP), np.array([r["kind"] - 2 for r in tops], float))
    model.lexicon = _lexicon({r["feature"]: (r["n1"] + r["n3"], r["n0"] + r["n2"]) for r in counts}, n[1] + n[3], n[0] + n[2])
    return ToxicityModel(model.cost, model.lexicon, model.unit)


def _scored(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text", 1 << 21):
                scores = model.value.scores([t or "" for t in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per input row: doc_id and score, the probability that a text is toxic.

    Only the text counts; null and empty texts get the score of a text without toxic words.
    Other columns are not used. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(_scored(shared), "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, least: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``least``."""
    shared, schema = docs.sparkSession.sparkContext.broadcast(model), docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text", 1 << 21):
                yield part.filter(pa.array(shared.value.scores([t or "" for t in part["text"].to_pylist()]) < least))

    return docs.mapInArrow(run, schema)


def toxicity_scores(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out from fitting."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
