import random

import pytest
from corpus import COLUMNS, corpus, in_order, odd_corpora, sentence
from test_deduplication import linked, shingles

from ledgerflow.llm import shingle_join


def expected(rows, width, percent):
    root = linked(rows, width, percent)
    return sorted(((i, len(shingles(t, width)), root.get(i)) for i, t in rows), key=repr)


def test_links_match_all_pairs(spark):
    for name, docs in odd_corpora(spark).items():
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        assert in_order(shingle_join.linked_documents(docs, 2, 70), "*") == expected(rows, 2, 70), name


def edited(rng, words):
    """A text with up to a tenth of its words changed, left out or doubled."""
    words = list(words)
    for _ in range(rng.randrange(1 + len(words) // 10)):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], ["new"], [words[i]] * 2, [f"w{rng.randrange(9)}"]])
    return words


@pytest.mark.parametrize("boundary,block", [(None, 4_000_000), (0, 300), (9, 300)])
def test_chains_of_edits_of_all_sizes_are_followed(spark, monkeypatch, boundary, block):
    """Made-up families of texts, each edited from a random earlier one, that also share a passage."""
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    rng = random.Random(7)
    passage = sentence(rng, 12).split()
    texts = []
    for size in [*range(1, 26), 40, 70]:
        family = [[f"{size}x{i}" for i in range(size)] + passage * (size > 20)]
        for _ in range(11):
            family.append(edited(rng, rng.choice(family)))
        texts += [" ".join(t) for t in family]
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for width, percent in ((1, 85), (2, 80)):
        got = in_order(shingle_join.linked_documents(docs, width, percent, boundary), "*")
        assert got == expected(list(enumerate(texts)), width, percent)


def test_the_boundary_follows_the_sizes_of_the_sets():
    assert shingle_join._boundary({}, 85) == 0
    assert shingle_join._boundary({5: 1000}, 85) >= 5
    assert 5 <= shingle_join._boundary({5: 1000, 30: 1000}, 85) < 30
    assert shingle_join._boundary({300: 10}, 85) == 0


def test_other_columns_are_not_used(spark):
    docs = corpus(spark)
    assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    assert shingle_join.linked_documents(docs).columns == ["doc_id", "n_shingles", "component_id"]
