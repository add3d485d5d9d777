"""From raw documents to training text: the stages of the corpus pipeline.

Each stage takes (spark, docs, tables folder) and returns a DataFrame. ``run`` writes what
a stage returns and reads it back for the next, so a lost executor costs one stage at
most. All stages but the last return the columns of ``documents``.

Where a stage asks an operator which documents go, it tells them by a key of id and text,
so documents without an id, or with one that others share, are judged like any other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldline.llm.bpe_codec import encode_documents
from fieldline.llm.decontamination import find_leaks
from fieldline.llm.line_quality import clean_lines
from fieldline.llm.near_duplicates import near_duplicate_groups
from fieldline.llm.substring_dedup import remove_repeats
from fieldline.llm.token_files import delete_folder
from fieldline.llm.word_pieces import tokenizer_file
from fieldline.session import job_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with another column as its text."""
    return docs.withColumns({"text": F.col(text), "n_chars": F.length(text).cast("long")}).select(*COLUMNS)


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take out lines that fail the line rules; drop documents that lose too much or fail the base rules."""
    return _with_text(clean_lines(docs).where("kept"), "clean_text")


def _keyed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` with a ``key`` for each id and text, and the same as documents of that id."""
    docs = docs.withColumn("key", F.xxhash64("doc_id", F.col("doc_id").isNull(), "text"))
    return docs, docs.select(F.col("key").alias("doc_id"), "text")


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of equal rows."""
    docs, texts = _keyed(docs)
    copies = near_duplicate_groups(texts).where("not kept").select(F.col("doc_id").alias("key"))
    return docs.join(copies, "key", "left_anti").dropDuplicates(["key"]).select(*COLUMNS)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take out passages that an earlier document holds; drop documents with nothing left."""
    return _with_text(remove_repeats(docs).where("n_removed < n_words"), "kept_text")


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    docs, texts = _keyed(docs)
    leaks = find_leaks(texts, spark.read.parquet(f"{tables}/benchmark.parquet")).select(F.col("doc_id").alias("key")).distinct()
    return docs.join(leaks, "key", "left_anti").select(*COLUMNS)


def token_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document, and its text as they decode."""
    return encode_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark leaks", benchmark_leaks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    folder = job_folder(spark, f"corpus_{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            delete_folder(spark, f"{folder}/{number - 1}")
    return docs
