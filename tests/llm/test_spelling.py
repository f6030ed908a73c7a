import random
import re
from collections import Counter

import pytest
from corpus import in_order, odd_corpora

from ledgerflow.llm import spelling

WORD = "word string, n long"


def test_words_are_counted_over_whole_texts(spark):
    lower = {c: c + 32 for c in range(65, 91)}
    for name, docs in odd_corpora(spark).items():
        docs = docs.unionByName(docs.selectExpr(*[f"'Éa×É÷ ÀB漢Cé_dÿ-Ā' AS {c}" if c == "text" else c for c in docs.columns]))
        words = Counter(w.translate(lower) for r in docs.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""))
        assert in_order(spelling.word_counts(docs), "*") == sorted(words.items(), key=repr), name


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes two different words equal."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, least_length, least_count, ratio):
    words = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    close = {w: sorted((-words[v], v) for v in words if v != w and near(v, w)) for w in words}
    form = {w: c[0][1] if c and -c[0][0] >= ratio * words[w] else None for w, c in close.items()}
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, n, len(close[w]), words.get(form[w])


def invented(seed=2, letters="abcé"):
    """Made-up words over few letters, so that many are near each other and chains of forms arise."""
    rng = random.Random(seed)
    counts = Counter({"".join(rng.choices(letters, k=rng.randrange(1, 8))): 5 ** rng.randrange(6) for _ in range(500)})
    return counts | {"aaaa": 3, "aaaaa": 100, "漢字漢字": 7, "漢字漢": 70, "😀bcd": 9, "z" * 400: 5, "z" * 401: 50, "": 9}


@pytest.mark.parametrize("most_blocks", [1 << 23, 40])
def test_variants_match_all_pairs(spark, monkeypatch, most_blocks):
    monkeypatch.setattr(spelling, "MOST_BLOCKS", most_blocks)
    counts = invented()
    rows = [(w, n - 1) for w, n in counts.items()] + [(w, 1) for w in counts] + [(None, 50)]
    words = spark.createDataFrame(rows, WORD).selectExpr("*", "'x' AS near", "1 AS root").repartition(4)
    got = in_order(spelling.spelling_variants(words, 3, 4, 5), "*")
    assert got == sorted(expected(counts, 3, 4, 5), key=repr)
    assert any(form and root != form for _, form, root, *_ in got)


def test_small_vocabularies(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], WORD)).count() == 0
    one = spark.createDataFrame([("window", 6), ("lonely", None)], WORD)
    assert in_order(spelling.spelling_variants(one), "*") == [("window", None, "window", 6, 0, None)]
    with pytest.raises(ValueError):
        spelling.spelling_variants(one, ratio=1)
