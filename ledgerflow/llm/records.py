"""Token ids in length-delimited binary records, with an offset index for shuffled reads.

A file is a run of records: length of the payload (8 bytes), masked CRC-32C of the length
(4), payload, masked CRC-32C of the payload (4), all little-endian. This is the framing of
TFRecord files, so their readers open them. A payload is one document: doc_id (8 bytes, the
lowest number for null), bytes per id (1), ids. Beside ``x.records`` lies ``x.index``: where each record starts and the
last one ends, 8 bytes each.

Files hold ascending doc_ids, in the order of the manifest's ``first_id``. Each attempt of a
task writes files of its own name, and the manifest lists those of the attempts that
succeeded. Files of lost attempts are never read.
"""

import json
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.checksums import crc32c, masked
from ledgerflow.llm.tables import read_documents
from ledgerflow.llm.vocab import Memo, share_file, tokenizer_file
from ledgerflow.llm.words import by_bytes, span_hashes, text_bytes, word_edges
from ledgerflow.sources.workspace import materialize, new_workspace

MANIFEST = "file string, first_id long, last_id long, n_records long, n_tokens long"
NO_ID = -(2**63)
FRAME = 12
READ_BYTES = 1 << 23


def frame(payloads: list[bytes]) -> tuple[bytes, np.ndarray]:
    """Framed records, and where each starts, with the end last."""
    sizes = np.array([len(p) for p in payloads], "<u8")
    lengths = sizes.view(np.uint8)
    heads = masked(crc32c(lengths, np.arange(len(sizes) + 1) * 8)).astype("<u4")
    edges = np.concatenate([[0], np.cumsum(sizes.astype(np.int64))])
    tails = masked(crc32c(np.frombuffer(b"".join(payloads), np.uint8), edges)).astype("<u4")
    parts = [x for k, p in enumerate(payloads) for x in (lengths[8 * k : 8 * k + 8].tobytes(), heads[k].tobytes(), p, tails[k].tobytes())]
    return b"".join(parts), edges + (FRAME + 4) * np.arange(len(edges))


def unframe(data: bytes, starts: np.ndarray) -> list[bytes]:
    """Payloads of whole records that start at ``starts`` (the end last); raises if a checksum is wrong."""
    raw = np.frombuffer(data, np.uint8)
    a, b = starts[:-1], starts[1:]
    whole = np.column_stack([a, a + 8, a + FRAME, b - 4, b]).reshape(-1)
    at = lambda start, size: raw[(start[:, None] + np.arange(size)).reshape(-1)]
    lengths = at(a, 8)
    heads, tails = at(a + 8, 4).view("<u4"), at(b - 4, 4).view("<u4")
    sums = crc32c(raw, whole)
    if not (
        np.array_equal(lengths.view("<u8").astype(np.int64), b - a - FRAME - 4)
        and np.array_equal(masked(sums[0::5]), heads)
        and np.array_equal(masked(sums[2::5]), tails)
    ):
        raise ValueError("damaged record: length or checksum is wrong")
    return [data[x + FRAME : y - 4] for x, y in zip(a.tolist(), b.tolist())]


#: Kinds of bytes: 1 ASCII letter, 2 digit, 3 other visible sign, 4 all else; and white space, 0.
KINDS = np.full(256, 4, np.uint8)
KINDS[[0x20, *range(0x09, 0x0E)]] = 0
KINDS[0x21:0x7F] = 3
KINDS[0x30:0x3A] = 2
KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
KINDS[0x27] = 4


def word_parts(data: np.ndarray, rows: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of letters, single digits and runs of signs within words.

    Letters are those of ASCII and Latin-1. A word with an apostrophe or any other character
    stays whole, and so does one with a byte whose place is in ``keep``.
    """
    starts, ends = word_edges(data, rows)
    kinds = KINDS[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kinds[lead] = kinds[lead + 1] = 1
    kinds[keep] = 4
    strange = np.zeros(len(data) + 1, np.int32)
    np.cumsum(kinds == 4, dtype=np.int32, out=strange[1:])
    whole = strange[ends] > strange[starts]
    inner = np.zeros(len(data) + 1, np.int8)
    inner[starts[~whole]] = 1
    inner[ends[~whole]] -= 1
    first = np.zeros(len(data) + 1, bool)
    first[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == 2)
    first &= np.cumsum(inner, dtype=np.int8).view(bool)
    last = first.copy()
    last[starts], last[ends], first[starts] = False, True, True
    last[np.intersect1d(starts, ends, assume_unique=True)] = True
    return np.flatnonzero(first), np.flatnonzero(last)


class WordIds:
    """Ids of texts, for tokenizers that never join words over white space.

    Most of a tokenizer's time goes to words that it met before. Each distinct word of a batch
    is looked up once, and only new ones are encoded. Where the tokenizer lower-cases and then
    splits words by a pattern, ``word_parts`` splits plain ones the same way first, so that case
    and punctuation don't make new words. Words with an added token, such as an end mark, go to
    the tokenizer whole and in their own case.
    """

    PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")

    def __init__(self, tokenizer: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_buffer(tokenizer)
        self.width = 2 if self.whole.get_vocab_size() <= 1 << 16 else 4
        settings = json.loads(tokenizer)
        self.added = [t["content"].lower() for t in settings["added_tokens"]]
        steps = [n["type"] for n in (settings["normalizer"] or {}).get("normalizers", [])]
        splits = (settings["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        pattern = splits[0].get("pattern", {}).get("Regex", "")
        self.split = steps == ["NFC", "Replace", "Lowercase"] and pattern.endswith(r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
        if self.split:
            settings["normalizer"], settings["pre_tokenizer"]["pretokenizers"] = None, splits[1:]
            settings["pre_tokenizer"]["pretokenizers"].insert(0, {"type": "CharDelimiterSplit", "delimiter": " "})
            self.parts = Tokenizer.from_str(json.dumps(settings | {"added_tokens": []}))
            suffix, vocab = settings["model"]["end_of_word_suffix"] or "", self.parts.get_vocab()
            self.last = np.zeros(max(vocab.values()) + 1, bool)
            self.last[[i for token, i in vocab.items() if suffix and token.endswith(suffix)]] = True
        self.known = Memo(self.new)

    def encoded(self, tokenizer: Tokenizer, words: list[str]) -> Iterator[bytes]:
        kind = f"<u{self.width}"
        return (np.array(e.ids, kind).tobytes() for e in tokenizer.encode_batch_fast(words, add_special_tokens=False))

    def encoded_parts(self, parts: list[str]) -> Iterator[bytes]:
        """As ``encoded``, for parts that are one word each: all at once, told apart by the ids that end a word."""
        ids = np.array(self.parts.encode(" ".join(parts), add_special_tokens=False).ids, f"<u{self.width}")
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != len(parts):
            return self.encoded(self.parts, parts)
        raw, at = ids.tobytes(), [0, *(ends * self.width).tolist()]
        return (raw[a:b] for a, b in pairwise(at))

    def new(self, words: list[str]) -> list[bytes]:
        plain = [self.split and "'" not in w and self.PLAIN.fullmatch(w) is not None and not any(t in w.lower() for t in self.added) for w in words]
        rest = self.encoded(self.whole, [w for w, p in zip(words, plain) if not p])
        parts = self.encoded_parts([w.lower() for w, p in zip(words, plain) if p]) if any(plain) else iter(())
        return [next(parts if p else rest) for p in plain]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text's ids start, with the end last."""
        data, rows = text_bytes(texts)
        raw = data.tobytes()
        low = raw.lower() if self.split else b""
        spans = np.array([m.span() for t in self.added for m in re.finditer(re.escape(t.encode()), low)], np.int64).reshape(-1, 2)
        row = np.searchsorted(rows, spans - [0, 1], "right")
        added = spans[row[:, 0] == row[:, 1], 0]
        starts, ends = word_parts(data, rows, added) if self.split else word_edges(data, rows)
        hashes = span_hashes(data, starts, ends, lower=self.split)
        cased = np.unique(np.searchsorted(starts, added, "right") - 1)
        hashes[cased] = span_hashes(data, starts[cased], ends[cased])
        _, one, word = np.unique(hashes, return_index=True, return_inverse=True)
        found = self.known([raw[a:b].decode() for a, b in zip(starts[one].tolist(), ends[one].tolist())])
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.width
        first, n = np.cumsum(sizes) - sizes, sizes[word]
        edges = np.concatenate([[0], np.cumsum(n)])
        place = np.repeat(first[word] - edges[:-1], n) + np.arange(edges[-1])
        return np.frombuffer(b"".join(found), f"<u{self.width}")[place], edges[np.searchsorted(starts, rows)]


@cache
def _word_ids(tokenizer: bytes) -> WordIds:
    return WordIds(tokenizer)


def _written(folder: str, tokenizer, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer.value)
        width = words.width
        end = np.array([end_id], f"<u{width}").tobytes()
        store, path = FileSystem.from_uri(folder)
        name = f"{path}/{uuid.uuid4().hex}"
        out, starts, ids, tokens, at = None, [np.zeros(1, np.int64)], [], 0, 0
        for batch in batches:
            for part in by_bytes(batch, "text"):
                if out is None:
                    store.create_dir(path, recursive=True)
                    out = store.open_output_stream(f"{name}.records")
                own = part["doc_id"].fill_null(NO_ID).to_numpy()
                encoded, rows = words.ids(part["text"])
                heads = [i.tobytes() + bytes([width]) for i in own.astype("<i8")]
                data, edges = frame([h + encoded[a:b].tobytes() + end for h, a, b in zip(heads, rows[:-1], rows[1:])])
                out.write(data)
                starts.append(edges[1:] + at)
                at += len(data)
                tokens += len(encoded) + len(own)
                ids += [own[0], own[-1]]
        if out is not None:
            out.close()
            index = np.concatenate(starts)
            with store.open_output_stream(f"{name}.index") as f:
                f.write(index.astype("<u8").tobytes())
            values = [f"{name}.records", int(ids[0]), int(ids[-1]), len(index) - 1, tokens]
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values], MANIFEST.replace(",", "").split()[::2])

    return run


def write_token_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Encode every text, append ``end_id`` and write record files; returns their manifest.

    One row per file: file, first_id, last_id, n_records, n_tokens. Null texts count as empty.
    Null doc_ids come first; repeated ones lie side by side. Other columns are not used. An
    empty table gives no files. ``folder`` may be any store that executors reach with
    ``pyarrow.fs``. The tokenizer must treat white space as a boundary.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    rows = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    run = _written(folder, share_file(docs.sparkSession, tokenizer_path), end_id)
    return materialize(rows.mapInArrow(run, MANIFEST), "record-manifest")


def read_records(store: FileSystem, file: str, which: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """doc_id (None for null) and ids of a file's records: all in order, or ``which`` (numbers) in that order."""
    with store.open_input_stream(f"{file.removesuffix('.records')}.index") as f:
        starts = np.frombuffer(f.read(), "<u8").astype(np.int64)

    def parsed(payloads: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
        for p in payloads:
            number = int.from_bytes(p[:8], "little", signed=True)
            yield None if number == NO_ID else number, np.frombuffer(p, f"<u{p[8]}", offset=9)

    with store.open_input_file(file) as f:
        if which is not None:
            for k in which:
                a, b = int(starts[k]), int(starts[k + 1])
                f.seek(a)
                yield from parsed(unframe(f.read(b - a), np.array([0, b - a])))
            return
        first = 0
        while first < len(starts) - 1:
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + READ_BYTES, "right")) - 1)
            data = f.read(int(starts[last] - starts[first]))
            yield from parsed(unframe(data, starts[first : last + 1] - starts[first]))
            first = last


def _read(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                rows = []
                for doc_id, ids in read_records(store, file):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                kinds = [pa.int64()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return run


def record_digests(manifest: DataFrame, folder: str) -> DataFrame:
    """Reads all files back: doc_id, start (ids before the document), n_tokens, ids_crc32 (of 4-byte ids)."""
    before = Window.orderBy("first_id", "last_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).select("file", "start")
    spread = materialize(files, "record-files")
    tasks = max(1, spread.count())
    return spread.repartition(tasks, "file").mapInArrow(_read(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_records(spark, data_dir: str) -> DataFrame:
    """Writes all documents as token records with end id 1, and reads places and checksums back."""
    folder = new_workspace(spark, "token-records")
    manifest = write_token_records(read_documents(spark, data_dir), folder, tokenizer_file("word_bpe_49k.json"))
    return record_digests(manifest, folder)
