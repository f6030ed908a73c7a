"""Small corpora made up for these tests, with odd rows among them."""

import random

from pyspark.sql import functions as F

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that operators use for results or inside.
CLASHING = ["score", "rep", "root", "key", "keep_id", "digest", "rate", "size", "shard", "slot", "copies", "ids", "cell", "mark", "label", "kind", "next", "mix", "copy", "group", "place", "block", "row", "_group", "_block", "_place", "_mix_source", "_cell", "_mark", "_id", "_own", "_starts"]
WORDS = "river stone green slow paper under quiet seven walks morning glass table north follow".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ly"]) for _ in range(n))


def texts(seed: int = 3) -> list[str | None]:
    """Plain, copied, nearly copied and edited texts, some empty, one very long."""
    rng = random.Random(seed)
    base = [sentence(rng, rng.randrange(1, 90)) for _ in range(30)]
    near = [t.replace("river", "lake", 1) + " end" for t in base[:8]]
    shared = sentence(rng, 20)
    odd = [None, "", " ", "\n\t ", "one", "ONE", "é ß 漢字 😀", "a\0b", "word " * 4000, "x" * 300_000]
    return base + base[:6] + near + [f"{sentence(rng, 5)} {shared} {sentence(rng, 5)}" for _ in range(4)] + odd


def corpus(spark, seed: int = 3):
    sources = [None, "a", "b", "c"]
    rows = [(i, t, "en", sources[min(3, i % 7)], None) for i, t in enumerate(texts(seed))]
    return spark.createDataFrame(rows, COLUMNS)


def odd_corpora(spark) -> dict:
    """The corpus with repeated rows, rows without ids, clashing columns, and no rows at all."""
    docs = corpus(spark)
    none = docs.limit(6).withColumn("doc_id", F.lit(None).cast("long"))
    return {
        "repeated": docs.unionByName(docs.limit(12)),
        "without ids": docs.unionByName(none),
        "clashing": docs.withColumns({c: F.lit("x") for c in CLASHING}),
        "only nulls": spark.createDataFrame([(None,) * 5] * 3, COLUMNS),
        "empty": docs.limit(0),
    }


def in_order(df, *columns) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)
