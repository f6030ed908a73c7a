"""Turns raw documents into token ids ready for training, in five stages.

Each stage takes what the one before it kept. ``run`` writes every stage's result to the
shared checkpoint folder and reads it back, so a lost executor never costs more than the
running stage.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.exact_dedup import drop_exact_duplicates
from ledgerflow.llm.mixing import mix_documents
from ledgerflow.llm.near_dedup import drop_near_duplicates
from ledgerflow.llm.pieces import encode_pieces
from ledgerflow.llm.tables import read_documents
from ledgerflow.llm.toxicity import drop_toxic, fit_toxicity
from ledgerflow.llm.vocab import tokenizer_file
from ledgerflow.sources.workspace import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a classifier, fitted on the labelled ones, takes for toxic."""
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the oldest of all documents with the same text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the oldest of each group of documents that share 80 % of their five-word runs."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes sources by weight; documents of sources that are short of their share come twice."""
    return mix_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the span of the text that each stands for."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``; returns the last one's result."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
