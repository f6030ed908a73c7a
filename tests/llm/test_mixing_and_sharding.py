import hashlib
import math

import numpy as np
import pytest
import xxhash
from corpus import corpus, in_order, odd_corpora
from pyspark.sql import functions as F

from ledgerflow.llm import fingerprints, mixing, sharding


def shared_out(sizes, weights, total, most):
    """Targets by sharing excess again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, open_names, rest = {}, set(names), total * sum(sizes.values())
    while open_names:
        share = {s: rest * weight[s] / sum(weight[x] for x in open_names) for s in open_names}
        above = {s for s in open_names if share[s] > most * sizes[s]}
        if not above:
            return target | share
        for s in above:
            target[s] = most * sizes[s]
            rest -= target[s]
        open_names -= above
    return target


def test_targets_match_repeated_sharing(spark):
    sizes = {None: 500, "": 0, "a": 10, "b": 4000, "é": 70, "z": 900, "Z": 33}
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    want = shared_out(sizes, (5, 2, 1), 1.5, 2)
    assert {r.source: round(r.target, 6) for r in got} == {s: round(t, 6) for s, t in want.items()}


def test_mix_takes_each_document_by_its_rate(spark):
    for name, docs in odd_corpora(spark).items():
        plan = mixing.mix_plan(docs).collect()
        assert len(plan) == docs.count(), name
        for r in plan:
            rate = r.target / r.source_size if r.source_size else 0
            assert r.copies in (math.floor(rate), math.ceil(rate)) and r.taken == r.copies * r.size
        mix = mixing.mix_documents(docs)
        assert mix.columns == docs.columns
        assert mix.count() == sum(r.copies for r in plan), name


def test_mix_is_the_same_for_any_partitioning_and_near_its_targets(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 9).cast("int")).alias("text"), (F.col("id") % 3).cast("string").alias("source"))
    one = mixing.mix_plan(rows.coalesce(1))
    assert in_order(one, "*") == in_order(mixing.mix_plan(rows.repartition(7)), "*")
    for r in one.join(rows, "doc_id").groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect():
        assert abs(r.taken - r.target) < 0.08 * r.target


def test_shards_are_even_gapless_and_repeatable(spark):
    for name, docs in odd_corpora(spark).items():
        out = sharding.shuffle_into_shards(docs, 5, seed=4)
        rows = out.select("shard", "slot", "doc_id").collect()
        assert len(rows) == docs.count(), name
        sizes = [sorted(r.slot for r in rows if r.shard == s) for s in range(5)]
        assert all(s == list(range(len(s))) for s in sizes)
        assert max(map(len, sizes)) - min(map(len, sizes)) <= 1
    assert in_order(out, "doc_id", "shard", "slot") == in_order(sharding.shuffle_into_shards(docs.repartition(3), 5, seed=4), "doc_id", "shard", "slot")


def test_shuffle_moves_rows_uniformly(spark):
    rows = spark.range(4000).withColumnRenamed("id", "doc_id")
    at = sharding.shuffle_into_shards(rows, 4, seed=9).orderBy("doc_id").toPandas()
    position = at["shard"] * 1000 + at["slot"]
    assert sorted(position) == list(range(4000))
    assert abs(np.corrcoef(position, at["doc_id"])[0, 1]) < 0.06
    table = np.histogram2d(position, at["doc_id"], bins=8)[0]
    assert ((table - 62.5) ** 2 / 62.5).sum() < 95


@pytest.mark.parametrize("limit", [10**9, 0])
def test_exchange_matrix_has_exact_sums_and_the_right_mean(limit, monkeypatch):
    monkeypatch.setattr(sharding, "NUMPY_LIMIT", limit)
    rng, sent, received = np.random.default_rng(1), np.array([30, 0, 50, 20]), np.array([10, 60, 30])
    drawn = np.array([sharding.exchange_matrix(rng, sent, received) for _ in range(1500)])
    assert (drawn.sum(axis=2) == sent).all() and (drawn.sum(axis=1) == received).all()
    assert np.allclose(drawn.mean(axis=0), np.outer(sent, received) / 100, atol=0.25)
    assert np.allclose(drawn[:, 0, 0].var(), 30 * 0.1 * 0.9 * 70 / 99, rtol=0.15)


def test_fingerprints_of_edits(spark):
    for name, docs in odd_corpora(spark).items():
        rows = fingerprints.compare_with_edits(docs).collect()
        assert len(rows) == docs.count(), name
        assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    docs = sorted((r.doc_id, r.text or "") for r in corpus(spark).collect())
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(corpus(spark)).collect()}
    for k, (i, text) in enumerate(docs):
        half = len(text) // 2
        edited = text[: len(text) - half] + docs[(k + 1) % len(docs)][1][:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (rows[i].fingerprint == rows[i].edited_fingerprint) == (text == edited)
    by_text = {}
    for i, text in docs:
        assert by_text.setdefault(text, rows[i].fingerprint) == rows[i].fingerprint
    assert len(set(by_text.values())) == len(by_text)


def test_fingerprints_locate_an_edited_paragraph(spark):
    old = "first line\nsecond line\n\nthird line, rather longer than the others\nfourth"
    df = spark.createDataFrame([(old, old.replace("third", "3rd")), (old, old)], "a string, b string")
    df = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df, "a", "x"), "b", "y")
    got = df.select(fingerprints.changed_paragraphs(F.col("x"), F.col("y")).alias("at")).collect()
    assert [r.at for r in got] == [[3], []]


def test_an_added_paragraph_is_reported_alone(spark):
    old = "one\ntwo\n\nthree\nfour\n\nfive"
    news = [old.replace("three", "new\nthree"), old.replace("\n\nfive", "\n\nnew\n\nfive"), old.replace("two", "2"), "new\n\n" + old, old.replace("\nfour", ""), ""]
    df = spark.createDataFrame([(i, old, new) for i, new in enumerate(news)], "i int, a string, b string")
    df = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df, "a", "x"), "b", "y")
    got = df.orderBy("i").select(fingerprints.changed_paragraphs(F.col("x"), F.col("y")), fingerprints.changed_paragraphs(F.col("y"), F.col("x"))).collect()
    assert [tuple(r) for r in got] == [([3], []), ([5], []), ([2], [2]), ([1], []), ([], [4]), ([1], [1, 2, 3, 4, 5])]


def merkle_root(text: str) -> tuple[str, list[str]]:
    """The root and the section hashes of a text, from one hash after another."""

    def chained(values, sizes=()):
        h = 42
        for v, n in [(v, 8) for v in values] + [(v, 4) for v in sizes]:
            h = xxhash.xxh64_intdigest((v % 2 ** (8 * n)).to_bytes(n, "little"), h)
        return h

    def paragraph(line):
        pieces = [xxhash.xxh64_intdigest(line[k : k + 32].encode(), 42) for k in range(0, len(line), 32)]
        h = xxhash.xxh64_intdigest(len(pieces).to_bytes(4, "little"), 42)
        for p in pieces:
            h = xxhash.xxh64_intdigest(p.to_bytes(8, "little"), h)
        return h

    sections = [chained(paragraph(line) for line in s.split("\n")) for s in text.split("\n\n")]
    return f"{chained(sections, [len(sections)]):016X}", [f"{h % 2**32:08X}" for h in sections]


def test_roots_cover_all_levels_of_the_tree(spark):
    texts = ["", "a", "one\ntwo\n\nthree 漢字 😀\n", "\n\n\n", "x" * 100 + "\n" + "y" * 32]
    df = fingerprints.with_fingerprint(spark.createDataFrame([(t, "kept") for t in texts], "text string, _tree string"), "text", "f")
    for row in df.collect():
        root, sections = merkle_root(row.text)
        assert row.f.split(":")[:2] == [root, "/".join(sections)] and row._tree == "kept"
