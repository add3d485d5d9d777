"""Reading vocabulary files and tokenizing words, shared by the token operators."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import SparkFiles
from pyspark.sql import SparkSession

CACHED_WORDS = 1_000_000


class WordTable(dict):
    """What ``compute`` gives for a word, kept for the next time; emptied when it grows too large."""

    def __init__(self, compute: Callable, limit: int = CACHED_WORDS):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        self[word] = value = self.compute(word)
        return value


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ship_file(spark: SparkSession, path: str) -> Callable[[], str]:
    """Send a file of the driver to every executor; call the result in a task for its path there."""
    spark.sparkContext.addFile(path)
    name = os.path.basename(path)
    return lambda: SparkFiles.get(name)
