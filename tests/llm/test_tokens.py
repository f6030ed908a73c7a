import hashlib
import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from corpus import corpus, in_order, odd_corpora
from pyarrow.fs import FileSystem
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerflow.llm import checksums, pieces, records
from ledgerflow.llm.charmap import Normalizer, replacements
from ledgerflow.llm.vocab import tokenizer_file

MODEL, WORDS = tokenizer_file("piece_bpe_32k.model"), tokenizer_file("word_bpe_49k.json")


def odd_texts(n=2000):
    rng = random.Random(5)
    signs = ["a", "B", "the ", " ", "  ", "▁", "\n", "é", "É", "①", "漢", "😀", "'s", "don't", "12", "́", "!?", "<s>", "<|endoftext|>", "İ", "Σ", "\0", "\t"]
    return ["".join(rng.choice(signs) for _ in range(rng.randrange(12))) for _ in range(n)]


def test_pieces_match_the_library_and_cover_the_text():
    encoder = pieces.Encoder(open(MODEL, "rb").read())
    texts = odd_texts()
    for text, ids, want in zip(texts, encoder.ids(texts), encoder.model.encode(texts)):
        assert ids.tolist() == want
        starts, ends = encoder.spans(text, ids)
        assert (starts[1:] == ends[:-1]).all() and (ends - starts).sum() == len(text.encode())


def test_piece_digests_match_the_library(spark):
    model = SentencePieceProcessor(model_file=MODEL)
    for name, docs in odd_corpora(spark).items():
        want = []
        for r in docs.collect():
            ids = [*model.encode(r.text or ""), model.eos_id()]
            sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
            want.append((r.doc_id, len(ids), sha(" ".join(map(str, ids))), sha(model.decode(ids)), len((r.text or "").encode())))
        assert in_order(pieces.piece_digests(docs, MODEL), "*") == sorted(want, key=repr), name


def test_encoded_spans_join_to_the_text(spark):
    texts = {r.doc_id: (r.text or "").encode() for r in corpus(spark).collect()}
    for r in pieces.encode_pieces(corpus(spark), MODEL).collect():
        assert b"".join(texts[r.doc_id][a:b] for a, b in zip(r.starts, r.ends)) == texts[r.doc_id]


def compiled(entries: dict[bytes, bytes]) -> bytes:
    """A small character map in the compiled form, one trie node after another."""
    texts, at = b"", {}
    for new in entries.values():
        at[new] = len(texts)
        texts += new + b"\0"
    units, free = {0: 0}, 256
    open_nodes = [(b"", 0)]
    while open_nodes:
        prefix, node = open_nodes.pop()
        children = sorted({k[len(prefix)] for k in entries if k.startswith(prefix) and len(k) > len(prefix)})
        base, free = free, free + 256
        units[node] |= (base ^ node) << 10
        if prefix in entries:
            units[node] |= 1 << 8
            units[base] = at[entries[prefix]] | 1 << 31
        for c in children:
            units[base ^ c] = c
            open_nodes.append((prefix + bytes([c]), base ^ c))
    trie = b"".join(struct.pack("<I", units.get(i, 0)) for i in range(free))
    return struct.pack("<I", len(trie)) + trie + texts


def test_compiled_map_replaces_the_longest_prefix_and_keeps_places():
    entries = {"ab".encode(): b"X", "abc".encode(): "ÿz".encode(), "é".encode(): b"e", b"\t": b" "}
    assert replacements(compiled(entries)) == {"ab": "X", "abc": "ÿz", "é": "e", "\t": " "}
    spec = b"\x12" + b"%c" + b""
    body = compiled(entries)
    size = len(body)
    varint = b""
    while True:
        varint += bytes([size & 127 | (128 if size > 127 else 0)])
        size >>= 7
        if not size:
            break
    spec = b"\x12" + varint + body + b"\x18\x00\x20\x00"
    size, varint = len(spec), b""
    while True:
        varint += bytes([size & 127 | (128 if size > 127 else 0)])
        size >>= 7
        if not size:
            break
    normalizer = Normalizer(b"\x1a" + varint + spec)
    text, origin = normalizer.aligned("abcé ab\tq")
    assert text == "ÿze▁X▁q"
    assert origin.tolist() == [0, 0, 0, 3, 5, 5, 5, 6, 8, 8, 8, 9, 10]


def test_checksums_match_a_bitwise_one():
    def slow(data):
        crc = 0xFFFFFFFF
        for x in data:
            crc ^= x
            for _ in range(8):
                crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
        return crc ^ 0xFFFFFFFF

    assert slow(b"123456789") == 0xE3069283
    rng = np.random.default_rng(2)
    data = [b"", b"123456789", *(rng.bytes(int(n)) for n in rng.integers(0, 400, 40)), b""]
    edges = np.cumsum([0, *map(len, data)])
    assert checksums.crc32c(np.frombuffer(b"".join(data), np.uint8), edges).tolist() == [slow(d) for d in data]


def test_word_ids_match_the_tokenizer():
    words = records.WordIds(open(WORDS, "rb").read())
    texts = [*odd_texts(), None, "end<|endoftext|>x", "END<|ENDOFTEXT|>x end<|endoftext|>X", "<|startoftext|>", "<|endof", "text|>"]
    ids, edges = words.ids(pa.array(texts))
    for k, want in enumerate(Tokenizer.from_file(WORDS).encode_batch([t or "" for t in texts], add_special_tokens=False)):
        assert ids[edges[k] : edges[k + 1]].tolist() == want.ids


def test_records_hold_all_ids_in_order(spark, tmp_path):
    tokenizer = Tokenizer.from_file(WORDS)
    for name, docs in odd_corpora(spark).items():
        folder = f"{tmp_path}/{name.replace(' ', '-')}"
        manifest = records.write_token_records(docs, folder, WORDS)
        rows = records.record_digests(manifest, folder).orderBy("start").collect()
        texts = [(r.doc_id, r.text or "") for r in docs.collect()]
        ids = {t: [*e.ids, 1] for (_, t), e in zip(texts, tokenizer.encode_batch([t for _, t in texts], add_special_tokens=False))}
        crc = lambda t: zlib.crc32(np.array(ids[t], "<u4").tobytes())
        assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows), key=repr) == sorted(((i, len(ids[t]), crc(t)) for i, t in texts), key=repr)
        at = 0
        for r in rows:
            assert r.start == at
            at += r.n_tokens
        own = [r.doc_id for r in rows]
        assert own == sorted(own, key=lambda i: (i is not None, i or 0)), name


def test_records_can_be_read_in_any_order_and_damage_is_found(spark, tmp_path):
    manifest = records.write_token_records(corpus(spark), str(tmp_path / "r"), WORDS).orderBy("first_id").collect()
    store, _ = FileSystem.from_uri(str(tmp_path))
    file = manifest[0].file
    rows = list(records.read_records(store, file))
    some = np.array([len(rows) - 1, 0, 1])
    assert [(i, ids.tolist()) for i, ids in records.read_records(store, file, some)] == [(rows[k][0], rows[k][1].tolist()) for k in some]
    data = bytearray(open(file, "rb").read())
    data[40] ^= 1
    open(file, "wb").write(data)
    with pytest.raises(ValueError, match="damaged"):
        list(records.read_records(store, file))
