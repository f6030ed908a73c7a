import hashlib
import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest
from corpus import COLUMNS, corpus, in_order, odd_corpora, sentence

from ledgerflow.llm import exact_dedup, near_dedup, substrings
from ledgerflow.llm.overlaps import linked_groups

WORD = r"[^\x20\x09-\x0D]+"


def expected_groups(rows, best):
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    for i, t in rows:
        ids = [x for x in groups[t or ""] if x is not None]
        keep = best(ids) if ids else None
        yield i, keep, len(groups[t or ""]), i == keep, hashlib.sha256((t or "").encode()).hexdigest()


@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
def test_exact_copies_match_a_dictionary(spark, keep, best):
    for name, docs in odd_corpora(spark).items():
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        got = in_order(exact_dedup.exact_duplicates(docs, keep, fan_in=3, runs=8), "*")
        assert got == sorted(expected_groups(rows, best), key=repr), name


def test_dropping_exact_copies_leaves_each_text_once(spark):
    for name, docs in odd_corpora(spark).items():
        kept = exact_dedup.drop_exact_duplicates(docs)
        assert kept.columns == docs.columns
        texts = [r.text or "" for r in kept.collect()]
        assert sorted(texts) == sorted({r.text or "" for r in docs.collect()}), name


def shingles(text, width):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(WORD, text or "")]
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def linked(rows, width, percent):
    """Smallest reachable id of every document, by comparing all pairs."""
    sets = defaultdict(list)
    for i, t in rows:
        if i is not None:
            sets[i].append(shingles(t, width))
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if any(a and b and 100 * len(a & b) >= percent * len(a | b) for a in sets[i] for b in sets[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in sets}


@pytest.mark.parametrize("width", [2, 5])
def test_near_copies_match_all_pairs(spark, width):
    for name, docs in odd_corpora(spark).items():
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        root = linked(rows, width, 80)
        want = [(i, len(shingles(t, width)), root.get(i), i == root.get(i)) for i, t in rows]
        assert in_order(near_dedup.near_duplicates(docs, width, 80), "*") == sorted(want, key=repr), name


def test_short_near_copies_are_all_found(spark):
    """Made-up pairs of five and six words that share four of five word pairs, which is exactly 80 %."""
    texts = [" ".join(f"w{k}x{j}" for j in range(n)) for k in range(3000) for n in (5, 6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_dedup.near_duplicates(docs, 2, 80).where("component_id = doc_id - doc_id % 2").count()
    assert found == len(texts)


def test_large_clusters_split_into_blocks_give_the_same_groups(spark, monkeypatch):
    docs = corpus(spark)
    whole = in_order(near_dedup.near_duplicates(docs, 2), "*")
    monkeypatch.setattr(near_dedup, "BLOCK", 40)
    assert in_order(near_dedup.near_duplicates(docs, 2), "*") == whole


def test_dropping_near_copies_keeps_columns_and_the_oldest(spark):
    docs = odd_corpora(spark)["clashing"]
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    want = [r.doc_id for r in near_dedup.near_duplicates(docs).where("kept").collect()]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(want)


def without_repeats(rows, window=13):
    """Brute force: looks every window up among those of smaller doc_ids."""
    last = float("inf")
    first = {}
    for i, t in rows:
        words = re.findall(WORD, t or "")
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            first[key] = min(first.get(key, last), last if i is None else i)
    for i, t in rows:
        words = re.findall(WORD, t or "")
        covered = [False] * len(words)
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < (last if i is None else i):
                covered[k : k + window] = [True] * window
        kept = [w for w, c in zip(words, covered) if not c]
        yield i, len(words), len(words) - len(kept), hashlib.sha256(" ".join(kept).encode()).hexdigest()


def test_repeated_passages_match_brute_force(spark):
    for name, docs in odd_corpora(spark).items():
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        assert in_order(substrings.repeat_digests(docs), "*") == sorted(without_repeats(rows), key=repr), name


def test_removing_repeats_returns_the_kept_text_with_all_columns(spark):
    rng = random.Random(8)
    first, shared, last = (sentence(rng, n) for n in (5, 15, 4))
    rows = [(1, f"{shared}\n{first}"), (2, f" {first}\t\n{shared}  {last}\n"), (3, shared), (4, f"{last}  {first}\n"), (5, None)]
    docs = spark.createDataFrame([(i, t, "en", f"s{i}", i) for i, t in rows], COLUMNS)
    kept = substrings.remove_repeats(docs)
    assert kept.schema == docs.schema
    want = {**dict(rows), 2: f" {first}\t\n{last}\n", 3: ""}
    assert in_order(kept, "*") == [(i, want[i], "en", f"s{i}", i) for i, _ in rows]
    for name, odd in odd_corpora(spark).items():
        others = [c for c in odd.columns if c != "text"]
        assert in_order(substrings.remove_repeats(odd), *others) == in_order(odd, *others), name


def test_grouping_time_follows_the_number_of_alike_but_unlinked_sets():
    """Made-up notices of which each has two shingles of its own among eight: no list leads from one to another."""
    seconds = []
    for n in (20_000, 100_000):
        own = np.arange(2 * n, dtype=np.uint64).reshape(n, 2) + np.uint64(1000)
        sets = np.hstack([np.tile(np.arange(6, dtype=np.uint64), (n, 1)), own])
        start = time.perf_counter()
        assert (linked_groups(sets.reshape(-1), np.arange(n + 1) * 8, 80) == np.arange(n)).all()
        seconds.append(time.perf_counter() - start)
    assert seconds[1] < 12 * seconds[0]


def test_ranges_of_anchors_lose_no_repeat(spark):
    docs = corpus(spark)
    size = sum(len((r.text or "").encode()) for r in docs.collect())
    assert substrings.sketch_plan(size, 1 << 14)[1] >= 4
    assert in_order(substrings.remove_repeats(docs, most_cells=1 << 14), "*") == in_order(substrings.remove_repeats(docs), "*")


def test_sketches_have_as_many_cells_a_byte_at_any_size():
    for size in (0, 10**6, 10**9, 10**11, 10**14):
        power, parts = substrings.sketch_plan(size)
        assert parts * 2**power * 4 >= size and 2**power <= substrings.MOST_CELLS


def test_texts_that_share_a_key_without_being_alike_take_few_rounds(spark, monkeypatch):
    rng = np.random.default_rng(1)
    bits = rng.integers(-(2**63), 2**63, (60, near_dedup.LANES * near_dedup.BITS // 64)).tolist()
    rows = [(i, [7], bits[i % 60]) for i in range(120)]  # each text has one other like it
    rounds = []
    written = near_dedup.materialize
    monkeypatch.setattr(near_dedup, "materialize", lambda df, job: rounds.append(job) or written(df, job))
    pairs = near_dedup._alike(spark.createDataFrame(rows, "rep long, bands array<long>, bits array<long>"))
    assert {tuple(sorted(p)) for p in pairs.collect()} == {(i, i + 60) for i in range(60)}
    assert rounds.count("near-unlike") <= 5
