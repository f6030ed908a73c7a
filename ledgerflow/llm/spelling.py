"""Spelling variants: groups words of a corpus that differ by one letter under the commonest form.

Comparing all words with each other would take time with the square of the vocabulary. Instead
each word's possible edits are made and probed against Bloom filters of the vocabulary, one for
each word length, that fit into memory. Only edits that pass are written out as words and joined
with the vocabulary, which removes the few that passed by chance. An insertion into one word is a
deletion from the other, and a replacement works both ways, so deletions and replacements by
later letters find every pair once.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import by_bytes, mix, span_hashes, text_bytes, word_edges
from ledgerflow.sources.workspace import materialize

#: Bits of the filters for each word, and bits that a word sets in its 64-bit block.
BITS_PER_WORD, BITS_SET = 16, 5
#: Largest size of the filters that are sent to the tasks at once. Larger vocabularies take more passes.
MOST_BLOCKS = 1 << 23
PLACE = 0x9E3779B97F4A7C15 | 5
PLACE_BACK = pow(PLACE, -1, 2**64)


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes with blanks between words, the start and end of each word, and where rows start.

    A word is a maximal run of the letters A-Z, a-z and U+00C0 to U+00FF, which take two bytes
    that begin with 0xC3.
    """
    data, rows = text_bytes(texts)
    low, wide = data | 0x20, data == 0xC3
    inside = (low >= ord("a")) & (low <= ord("z")) & (data < 0x80) | wide
    inside[1:] |= wide[:-1]
    data = np.where(inside, data, np.uint8(0x20))
    return data, *word_edges(data, rows), rows


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in by_bytes(batch, "text", 1 << 21):
            data, starts, ends, _ = letter_runs(part["text"])
            _, one, n = np.unique(span_hashes(data, starts, ends, lower=True), return_index=True, return_counts=True)
            sizes = ends[one] - starts[one]
            edges = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            letters = data[np.arange(edges[-1]) + np.repeat(starts[one] - edges[:-1], sizes)]
            letters = letters + np.uint8(0x20) * ((letters >= ord("A")) & (letters <= ord("Z")))
            words = pa.Array.from_buffers(pa.string(), len(one), [None, pa.py_buffer(edges), pa.py_buffer(letters)])
            yield pa.RecordBatch.from_arrays([words, pa.array(n)], ["word", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n: how often each word occurs in the whole texts, A-Z taken as a-z. Null texts have no words."""
    return docs.select("text").mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _code(letters: np.ndarray) -> np.ndarray:
    return mix(letters.astype(np.uint64) + np.uint64(1 << 32))


def _places(n: int) -> np.ndarray:
    """The factor of each place in a word's hash."""
    return np.cumprod(np.array([1] + [PLACE] * (n - 1), np.uint64))


def _by_length(words: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Words of one length at a time, with their letters as a matrix of code points."""
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        own = words.filter(pa.array(sizes == size))
        yield own, np.frombuffer("".join(own.to_pylist()).encode("utf-32-le"), "<u4").reshape(-1, int(size))


def _cells(h: np.ndarray, shard: tuple[int, int, int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether hashes belong to a shard, their block in the filters, and the bits that they set there."""
    part, parts, first, blocks = shard
    h = mix(h)
    own = (h >> np.uint64(48)) % np.uint64(parts) == part
    bits = np.zeros(len(h), np.uint64)
    for k in range(BITS_SET):
        bits |= np.uint64(1) << (h >> np.uint64(6 * k) & np.uint64(63))
    return own, (mix(h) % np.uint64(blocks)).astype(np.int64) + first, bits


def _marks(shards: dict[int, tuple[int, int, int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch["word"]):
                size = letters.shape[1]
                own, block, bits = _cells((_code(letters) * _places(size)).sum(axis=1, dtype=np.uint64), shards[size])
                yield pa.RecordBatch.from_arrays([pa.array(block[own]), pa.array(bits[own].view(np.int64))], ["block", "bits"])

    return run


def _texts(letters: np.ndarray) -> list[str]:
    text, size = letters.astype("<u4").tobytes().decode("utf-32-le"), letters.shape[1]
    return [text[i : i + size] for i in range(0, len(text), size)]


def _probed(shared, shards: dict[int, tuple[int, int, int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each word with those of its edits that the filters of these shards let pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters, alphabet = shared.value
        codes = _code(alphabet)

        def passed(h: np.ndarray, shard: tuple[int, int, int, int]) -> np.ndarray:
            own, block, bits = _cells(h, shard)
            return np.flatnonzero(own & (filters[block] & bits == bits))

        for batch in batches:
            for words, letters in _by_length(batch["word"]):
                size = letters.shape[1]
                place, back = _places(size), np.uint64(PLACE_BACK)
                terms = _code(letters) * place
                before = np.cumsum(terms, axis=1, dtype=np.uint64)
                whole = before[:, -1]
                rows, edits = [], []
                for i in range(size):
                    if size in shards:
                        row, to = np.nonzero(alphabet > letters[:, i, None])
                        found = passed(whole[row] + codes[to] * place[i] - terms[row, i], shards[size])
                        edited = letters[row[found]]
                        edited[:, i] = alphabet[to[found]]
                        rows.append(row[found])
                        edits += _texts(edited)
                    if size - 1 in shards:
                        # Deleting any of several equal neighbours gives the same word: only the first counts.
                        row = np.flatnonzero(letters[:, i] != letters[:, i - 1]) if i else np.arange(len(letters))
                        h = before[row, i] - terms[row, i] + (whole[row] - before[row, i]) * back
                        found = row[passed(h, shards[size - 1])]
                        rows.append(found)
                        edits += _texts(np.delete(letters[found], i, axis=1))
                if rows:
                    yield pa.RecordBatch.from_arrays([words.take(pa.array(np.concatenate(rows))), pa.array(edits, pa.string())], ["word", "near"])

    return run


def _alphabet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        letters = np.unique(np.frombuffer("".join(batch["word"].to_pylist()).encode("utf-32-le"), "<u4"))
        yield pa.RecordBatch.from_arrays([pa.array(letters.astype(np.int64))], ["letter"])


def _passes(counts: dict[int, int]) -> list[dict[int, tuple[int, int, int, int]]]:
    """Filters dealt to passes of at most ``MOST_BLOCKS`` blocks. A length with too many words is split by hash."""
    passes, used = [{}], 0
    for size, n in sorted(counts.items()):
        blocks = n * BITS_PER_WORD // 64 + 1
        parts = -(-blocks // MOST_BLOCKS)
        for part in range(parts):
            own = -(-blocks // parts)
            if size in passes[-1] or used + own > MOST_BLOCKS:
                passes.append({})
                used = 0
            passes[-1][size] = (part, parts, used, own)
            used += own
    return passes


def near_words(words: DataFrame) -> DataFrame:
    """word and near: all pairs of distinct ``words`` that differ by one inserted, deleted or replaced letter, once each."""
    words = words.select("word", F.length("word").alias("size"))
    counts = {r["size"]: r["count"] for r in words.where("size > 0").groupBy("size").count().collect()}
    alphabet = np.array([r["letter"] for r in words.select("word").mapInArrow(_alphabet, "letter long").distinct().collect()], np.uint32)
    found = []
    for shards in _passes(counts):
        marks = words.where(F.col("size").isin(list(shards))).select("word").mapInArrow(_marks(shards), "block long, bits long")
        marks = marks.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
        filters = np.zeros(sum(s[3] for s in shards.values()), np.uint64)
        filters[marks["block"].to_numpy()] = marks["bits"].to_numpy().view(np.uint64)
        shared = words.sparkSession.sparkContext.broadcast((filters, np.sort(alphabet)))
        sizes = sorted({size + k for size in shards for k in (0, 1)})
        found.append(words.where(F.col("size").isin(sizes)).select("word").mapInArrow(_probed(shared, shards), "word string, near string"))
    edits = reduce(DataFrame.union, found)
    return edits.join(words.select(F.col("word").alias("near")), "near").select("word", "near")


def _ends(forms: DataFrame) -> DataFrame:
    """word and root: where the chain of forms (word, root) that starts at a word ends."""
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        forms = materialize(forms.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")), "roots")
        if forms.where("moved").isEmpty():
            return forms.select("word", "root")


def spelling_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """word, form, root, n, n_near, form_n for each word with enough letters and occurrences.

    ``words`` has word and n; rows with one word add up, and null words are left out. Two words are
    near if one inserted, deleted or replaced letter makes them equal. A word's ``form`` is its
    near word with the largest n (ties: the first in code-point order) if that occurs at least
    ``ratio`` times as often, else null; ``form_n`` is the form's n. ``root`` is where following the
    forms ends, the word itself if it has none. An empty table gives an empty result.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead in a circle")
    words = words.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    words = materialize(words.where((F.length("word") >= least_length) & (F.col("n") >= least_count)), "words")
    pairs = materialize(near_words(words), "near-words")
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))
    counted = both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = counted.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    form = F.when(-F.col("best.less") >= ratio * F.col("n"), F.struct(F.col("best.near").alias("word"), (-F.col("best.less")).alias("n")))
    known = materialize(words.join(best, "word", "left").select("word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near")), "forms")
    roots = _ends(known.where("form IS NOT NULL").select("word", F.col("form.word").alias("root")))
    return known.join(roots, "word", "left").select(
        "word", F.col("form.word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("form.n").alias("form_n")
    )
