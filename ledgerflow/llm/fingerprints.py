"""Merkle tree fingerprints that tell whether, how much and where texts differ.

A text is a tree: sections (parted by a blank line), their paragraphs (lines), and pieces
of a paragraph, 32 characters each. A node's hash covers its children's hashes, and the
root's covers the text. The fingerprint is one string of the tree's four levels with colons
between them: the root, then eight hex digits for each section, eight for each paragraph and
six for each piece, with ``.`` between paragraphs and ``/`` between sections. Equal roots mean
equal texts. Otherwise the branches that differ say where the edits are.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read_documents, unused
from ledgerflow.sources.workspace import materialize

PIECE = r"(?s).{1,32}"
LEAF = "[0-9A-F]{6}"


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the fingerprint of column ``text``; null counts as empty."""
    tree_name, paragraphs_name, sections_name = (unused(df, c) for c in ("_tree", "_paragraphs", "_sections"))
    pieces = lambda p: F.transform(F.regexp_extract_all(p, F.lit(PIECE), F.lit(0)), lambda c: F.xxhash64(c))
    sections = F.split(F.coalesce(F.col(text), F.lit("")), "\n\n", -1)
    tree = F.transform(sections, lambda s: F.transform(F.split(s, "\n", -1), pieces))
    paragraphs = F.transform(tree_name, lambda s: F.transform(s, lambda p: F.xxhash64(F.size(p), p)))
    hashes = F.transform(paragraphs_name, lambda s: F.xxhash64(s))
    digits = lambda h, n: F.right(F.concat(F.lit("0" * (n - 1)), F.hex(h)), F.lit(n))
    joined = lambda nodes, n, by: F.array_join(F.transform(nodes, lambda h: digits(h, n)), by)
    levels = [
        F.lpad(F.hex(F.xxhash64(sections_name, F.size(tree_name))), 16, "0"),
        joined(sections_name, 8, "/"),
        F.array_join(F.transform(paragraphs_name, lambda s: joined(s, 8, ".")), "/"),
        F.array_join(F.transform(tree_name, lambda s: F.array_join(F.transform(s, lambda p: joined(p, 6, "")), ".")), "/"),
    ]
    df = df.withColumn(tree_name, tree).withColumn(paragraphs_name, paragraphs).withColumn(sections_name, hashes)
    return df.withColumn(name, F.concat_ws(":", *levels)).drop(tree_name, paragraphs_name, sections_name)


def _leaves(fingerprint: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.substring_index(fingerprint, ":", -1), F.lit(LEAF), F.lit(0)))


def likeness(a: Column, b: Column) -> Column:
    """Share of pieces that two fingerprints have in common: 0 to 1, and 1 for equal texts."""
    x, y = _leaves(a), _leaves(b)
    share = 2 * F.size(F.array_intersect(x, y)) / F.greatest(F.size(x) + F.size(y), F.lit(1))
    return F.when(a == b, 1.0).otherwise(share.cast("double"))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Numbers (from 1, through all sections) of the paragraphs of ``b`` that were edited or added since ``a``.

    Follows only branches that differ: no section that both have, and in the others no paragraph that
    one of the other text's differing sections has. So paragraphs that moved or came a second time
    aren't reported. With the fingerprints exchanged, it gives the paragraphs that ``a`` lost.
    """
    level = lambda f, n: F.split_part(f, F.lit(":"), F.lit(n))
    sections = lambda f: F.arrays_zip(F.split(level(f, 2), "/", -1).alias("hash"), F.split(level(f, 3), "/", -1).alias("of"))
    old_hashes, new_hashes = F.split(level(a, 2), "/", -1), F.split(level(b, 2), "/", -1)
    lost = F.filter(sections(a), lambda s: ~F.array_contains(new_hashes, s["hash"]))
    known = F.flatten(F.transform(lost, lambda s: F.split(s["of"], "[.]", -1)))
    opened = F.transform(
        sections(b), lambda s: F.transform(F.split(s["of"], "[.]", -1), lambda p: ~F.array_contains(old_hashes, s["hash"]) & ~F.array_contains(known, p))
    )
    numbered = F.transform(F.flatten(opened), lambda new, i: F.when(new, i + 1))
    return F.when(a == b, F.array().cast("array<int>")).otherwise(F.array_compact(numbered))


def with_next(docs: DataFrame, columns: list[str], buckets: int | None = None) -> DataFrame:
    """Rows of (doc_id, ``columns``) with the struct ``next``: the columns of the row that follows.

    Rows follow one another by doc_id, null first; after the last comes the first. They are
    dealt to buckets by quantiles of doc_id, and each bucket also gets the first row of the
    one after it, so no task sees more than a bucket.
    """
    n = buckets or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [k / n for k in range(1, n)], 10 * n)).first()[0] or []
    bounds = F.lit(sorted(set(cuts))) if cuts else F.array().cast("array<long>")
    docs = docs.select("doc_id", *columns)
    dealt = docs.withColumn("_bucket", F.size(F.filter(bounds, lambda c: c < F.col("doc_id"))))
    dealt = dealt.withColumn("_bucket", F.when(F.col("doc_id").isNull(), 0).otherwise(F.col("_bucket")))
    edges = dealt.groupBy("_bucket").agg(F.min(F.struct("doc_id")).alias("_first"))
    around = Window.orderBy("_bucket")
    home = F.coalesce(F.lag("_bucket").over(around), F.max("_bucket").over(Window.partitionBy()))
    edges = materialize(edges.select("_first", home.alias("_home")), "first-rows")
    guests = docs.join(F.broadcast(edges), F.col("_first.doc_id").eqNullSafe(docs["doc_id"]))
    both = dealt.withColumn("_guest", F.lit(False)).unionByName(
        guests.select("doc_id", *columns, F.col("_home").alias("_bucket"), F.lit(True).alias("_guest"))
    )
    order = Window.partitionBy("_bucket").orderBy("_guest", "doc_id")
    return both.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("NOT _guest").drop("_bucket", "_guest")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edit of it, and how alike they are.

    The edit replaces the last floor(n / 2) characters by the first as many of the next
    document. Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next. Null texts count as empty, other columns are not used, and an
    empty table gives an empty result. With repeated doc_ids, any row of the next doc_id is
    the next document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(with_fingerprint(texts, "text", "fingerprint"), ["text", "fingerprint"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next.text", F.lit(1), half))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", F.col("next.fingerprint").alias("following"))
    rows = with_fingerprint(rows, "edited", "edited_fingerprint")
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("following")).alias("near_next"),
    )


def edited_fingerprints(spark, data_dir: str) -> DataFrame:
    """How far fingerprints tell an edited document from an unrelated one, for every document."""
    return compare_with_edits(read_documents(spark, data_dir))
