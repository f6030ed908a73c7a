"""Tokenizer files on executors, and encodings of words seen before.

The caller's process reads a tokenizer file once and broadcasts its bytes, so executors
need no copy of the file. Each Python worker keeps what it encoded for later batches.
"""

import os
from collections.abc import Callable, Iterable
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession


def tokenizer_file(name: str) -> str:
    """Path of a file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def share_file(spark: SparkSession, path: str) -> Broadcast:
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class Memo:
    """Remembers the bytes made for each word; missing ones are made together. Forgets all beyond ``most`` words."""

    def __init__(self, make: Callable[[list[str]], Iterable[bytes]], most: int = 1_500_000):
        self.make, self.most, self.known = make, most, {}

    def __call__(self, words: list[str]) -> list[bytes]:
        if len(self.known) > self.most:
            self.known.clear()
        found = list(map(self.known.get, words))
        if None in found:
            new = list({w for w, v in zip(words, found) if v is None})
            self.known.update(zip(new, self.make(new)))
            found = list(map(self.known.get, words))
        return found
