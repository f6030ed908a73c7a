import random

import numpy as np
import pyarrow as pa
import pytest
from corpus import COLUMNS, odd_corpora, sentence
from pyspark.sql import functions as F

from ledgerflow.llm import quality, toxicity
from ledgerflow.llm.labelled import held_out


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: a quarter shouts or repeats itself, and a fifth contains insults, some disguised."""
    rng, docs, labels = random.Random(1), [], []
    insults = ["blockhead", "nitwit", "bl0ckhead", "n i t w i t", "nitwiiiit"]
    for i in range(900):
        text, good, toxic = sentence(rng, rng.randrange(8, 60)), int(i % 4 > 0), int(i % 5 == 0)
        if not good:
            text = f"{text[:40]} {' '.join(w.upper() + '!!' for w in text.split())}" if i % 8 else " ".join(w for w in text.split() for _ in range(6))
        if toxic:
            words = text.split()
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(insults[: 2 if i % 2 else 5]))
            text = " ".join(words)
        docs.append((i, text, "en", "s", len(text)))
        labels.append((i, good, toxic))
    return spark.createDataFrame(docs, COLUMNS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def held_out_accuracy(scores, labels, label, folds, fold, least):
    rows = scores.join(labels, "doc_id").where(held_out(F.col("doc_id"), folds, fold)).collect()
    return np.mean([(r.score >= least) == r[label] for r in rows])


def test_quality_of_held_out_documents(spark, labelled):
    docs, labels = labelled
    net = quality.fit_quality(docs, labels)
    assert held_out_accuracy(quality.score_quality(docs, net), labels, "quality", 3, 1, 0.5) > 0.95
    for name, odd in odd_corpora(spark).items():
        scores = [r.score for r in quality.score_quality(odd, net).collect()]
        assert len(scores) == odd.count() and all(0 <= s <= 1 for s in scores), name


def test_quality_score_depends_on_the_text_alone(labelled):
    docs, labels = labelled
    net = quality.fit([r.text for r in docs.limit(80).collect()], np.array([r.quality for r in labels.limit(80).collect()]), steps=20)
    texts = [r.text for r in docs.limit(30).collect()] + ["", "x"]
    together = net.scores(*quality.byte_codes(pa.array(texts)))
    assert np.allclose(together, [net.scores(*quality.byte_codes(pa.array([t])))[0] for t in texts], atol=1e-5)


def test_chunks_cover_every_byte():
    rows = np.cumsum([0, 16, 17, 40, 16, 1000])
    starts, _ = quality.chunk_starts(rows)
    seen = {s + k for s in starts.tolist() for k in range(quality.WIDTH)}
    assert seen == set(range(rows[-1]))


def test_toxicity_of_held_out_documents(spark, labelled):
    docs, labels = labelled
    model = toxicity.fit_toxicity(docs, labels)
    assert held_out_accuracy(toxicity.score_toxicity(docs, model), labels, "toxic", 4, 2, 0.3) > 0.95
    for noisy in ["bl0ckhead", "b l o c k h e a d", "b.l.o.c.k.h.e.a.d", "blockheaaaad", "Blockhead!!"]:
        assert "blockhead" in model.words(noisy), noisy
    for name, odd in odd_corpora(spark).items():
        scores = [r.score for r in toxicity.score_toxicity(odd, model).collect()]
        assert len(scores) == odd.count() and all(0 <= s <= 1 for s in scores), name
        kept = toxicity.drop_toxic(odd, model)
        assert kept.columns == odd.columns and kept.count() == sum(s < 0.3 for s in scores)


def test_every_sign_separator_and_doubled_letter_is_restored():
    """Mild insults, disguised for this test in each way that the lattice knows."""
    insults = "oaf idiot loser zany evil ape scum goon trash brute clown".split()
    text = pa.array([" ".join(insults * 200)])
    grams = next(toxicity.count_trigrams(iter([pa.RecordBatch.from_arrays([text], ["text"])])))
    counts = np.full(toxicity.LETTERS**3, 0.1)
    counts[grams["gram"].to_numpy()] += grams["n"].to_numpy()
    counts = counts.reshape((toxicity.LETTERS,) * 3)
    model = toxicity.ToxicityModel(-np.log(counts / counts.sum(axis=2, keepdims=True)), {})
    disguised = [(w, s + w[1:]) for s, letters in toxicity.SIGNS.items() for w in insults if w[0] in letters]
    disguised += [(w, w[:k] + s + w[k + 1 :]) for s, letters in toxicity.SIGNS.items() for w in insults for k in range(1, len(w) - 1) if w[k] in letters]
    disguised += [(w, s.join(w)) for s in toxicity.SEPARATORS for w in ("idiot", "scum")]
    disguised += [("idiot", "idiiot"), ("scum", "sccum"), ("loser", "looser")]
    assert {s for _, d in disguised for s in d if not s.isalpha()} == {*toxicity.SIGNS, *toxicity.SEPARATORS}
    assert [(w, d) for w, d in disguised if w not in model.words(d)] == []
    assert "butt" in model.words("butt")


def test_models_without_labels(spark, labelled):
    docs, labels = labelled
    none = labels.limit(0)
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none)).count() == 900
    assert quality.score_quality(docs, quality.fit_quality(docs, none)).count() == 900
