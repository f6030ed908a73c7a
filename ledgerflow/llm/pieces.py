"""SentencePiece encoding that keeps the place of every piece in the original text, and decoding.

Texts are normalised by the model's compiled character map (``charmap``), which records for
each byte where it came from. The normalised text is cut into pieces, and their lengths
project through that alignment to spans of the text.
"""

from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ledgerflow.llm.charmap import MARK, Normalizer
from ledgerflow.llm.tables import read_documents
from ledgerflow.llm.vocab import share_file, tokenizer_file
from ledgerflow.llm.words import by_bytes

#: Normaliser settings, appended to a serialized model: no character map, no leading mark, all spaces kept.
PLAIN = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class Encoder:
    """Encodes texts with one model; ``end`` appends the model's end id."""

    def __init__(self, model: bytes):
        self.normalizer = Normalizer(model)
        self.model = SentencePieceProcessor(model_proto=model)
        plain = SentencePieceProcessor(model_proto=model + PLAIN)
        names = [plain.id_to_piece(i) for i in range(plain.vocab_size())]
        self.sizes = np.array([1 if plain.is_byte(i) else len(p.encode()) for i, p in enumerate(names)])
        self.source_sizes = self.sizes - np.array([2 * p.count(MARK) for p in names])
        self.unknown = plain.unk_id()
        self.plain = plain

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of the pieces of each text, without an end id."""
        return self.plain.encode(list(map(self.normalizer.text, texts)), return_type="numpy", num_threads=1)

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end byte in ``text`` of each piece.

        The leading mark that the model adds has no bytes of its own, and pieces that share a
        replacement start at the same byte. An unknown piece covers what its neighbours leave.
        """
        strange = ids == self.unknown
        if not self.normalizer.changes(text) and not strange.any():
            ends = np.cumsum(self.source_sizes[ids]) - self.normalizer.prefix
            return np.concatenate([[0], ends])[:-1].clip(0), ends
        normalized, origin = self.normalizer.aligned(text)
        sizes = self.sizes[ids]
        if strange.any():
            sizes = self._with_unknown(normalized.encode(), ids, sizes)
        ends = np.cumsum(sizes)
        return origin[ends - sizes], origin[ends]

    def _with_unknown(self, raw: bytes, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Piece sizes where an unknown piece reaches to the next known one, or to the end."""
        sizes, at = sizes.copy(), 0
        for k, i in enumerate(ids.tolist()):
            if i == self.unknown:
                known = k + 1 < len(ids) and ids[k + 1] != self.unknown
                after = self.model.id_to_piece(int(ids[k + 1])).encode() if known else b""
                sizes[k] = (raw.index(after, at + 1) if known else len(raw)) - at
            at += int(sizes[k])
        return sizes


@cache
def _encoder(model: bytes) -> Encoder:
    return Encoder(model)


def _run(model, make: Callable[[Encoder, pa.RecordBatch, list[str]], list[pa.Array]], names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            for part in by_bytes(batch, "text", 1 << 21):
                texts = [t or "" for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays(make(encoder, part, texts), names)

    return run


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per input row: doc_id, ids, starts and ends (byte spans of the pieces in the text).

    ``ids`` ends with the model's end id, which spans nothing. Null texts count as empty and
    have the end id alone. Other columns are not used. An empty table gives an empty result.
    """

    def make(encoder: Encoder, part: pa.RecordBatch, texts: list[str]) -> list[pa.Array]:
        ids = encoder.ids(texts)
        spans = [encoder.spans(t, i) for t, i in zip(texts, ids)]
        last = [len(t.encode()) for t in texts]
        offsets = pa.array(np.cumsum([0, *(len(i) + 1 for i in ids)]), pa.int32())
        end = encoder.model.eos_id()
        rows = lambda values: pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(values), pa.int32()))
        return [
            part["doc_id"],
            rows([np.append(i, np.int32(end)) for i in ids]),
            rows([np.append(s, n).astype(np.int32) for (s, _), n in zip(spans, last)]),
            rows([np.append(e, n).astype(np.int32) for (_, e), n in zip(spans, last)]),
        ]

    names = ["doc_id", "ids", "starts", "ends"]
    model = share_file(docs.sparkSession, model_file)
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_run(model, make, names), "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def piece_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Digests of each text's ids and of the text decoded from them, without storing the ids.

    Columns: doc_id, n_tokens (with the end id), ids_sha256 (decimal ids joined by spaces),
    decoded_sha256, and spanned_bytes, the bytes of the text that the pieces' spans cover.
    Cases as in ``encode_pieces``.
    """

    def make(encoder: Encoder, part: pa.RecordBatch, texts: list[str]) -> list[pa.Array]:
        end = encoder.model.eos_id()
        ids = encoder.ids(texts)
        spans = [encoder.spans(t, i) for t, i in zip(texts, ids)]
        whole = [[*i.tolist(), end] for i in ids]
        digest = lambda t: sha256(t.encode()).hexdigest()
        return [
            part["doc_id"],
            pa.array([len(i) for i in whole], pa.int64()),
            pa.array([digest(" ".join(map(str, i))) for i in whole]),
            pa.array([digest(t) for t in encoder.model.decode(whole, num_threads=1)]),
            pa.array([int((e - s).sum()) for s, e in spans], pa.int64()),
        ]

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "spanned_bytes"]
    model = share_file(docs.sparkSession, model_file)
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_run(model, make, names), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, spanned_bytes long")


def piece_round_trip(spark, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded with a 32,000-piece model and decoded."""
    return piece_digests(read_documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model"))
