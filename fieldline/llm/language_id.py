"""Language identification with a sparse linear model on character n-grams.

A text is a vector of hashed character n-grams (one to three characters, letters in lower
case), weighted by TF-IDF and scaled to length one. A multinomial logistic regression
gives the languages' scores. It is trained one document at a time with follow the
regularised leader: an L1 and an L2 penalty keep weights of useless n-grams at exactly 0.
A temperature, set on documents that the training did not see, turns scores into
probabilities that match how often the model is right.

How many documents hold an n-gram is counted over all labelled documents. The weights are
fitted on at most ``DOCS_PER_LANGUAGE`` of each language, which go through the driver as
n-gram counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 1 << 15
LONGEST = 3
DOCS_PER_LANGUAGE = 600
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.002, 0.01
EPOCHS = 3
_SLICE = 1 << 18  # characters counted at once


def ngram_counts(text: str) -> np.ndarray:
    """How often each slot's n-grams occur in the whole text."""
    counts = np.zeros(SLOTS, np.int64)
    for start in range(0, len(text), _SLICE):
        part = text[max(start - LONGEST + 1, 0):start + _SLICE].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        fresh = min(start, LONGEST - 1)  # n-grams that end before here were counted with the slice before
        hashes = np.zeros(len(codes), np.uint32)
        for n in range(1, LONGEST + 1):
            hashes = hashes[:len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:] * np.uint32(0x9E3779B1) + np.uint32(n)
            mixed = (hashes ^ hashes >> np.uint32(15)) * np.uint32(0x85EBCA6B)
            counts += np.bincount((mixed >> np.uint32(17))[max(fresh - n + 1, 0):], minlength=SLOTS)
    return counts


def _vector(slots: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts)) * idf[slots]
    return values / max(np.sqrt((values * values).sum()), 1e-12)


def document_frequency(docs: DataFrame) -> tuple[np.ndarray, int]:
    """For each slot, how many of ``docs`` hold one of its n-grams; and the number of documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(SLOTS + 1, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen[:SLOTS] += ngram_counts(text.as_py()) > 0
                seen[SLOTS] += 1
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["slot", "n"])

    sums = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(SLOTS + 1, np.int64)
    total[sums["slot"].to_numpy(np.int64)] = sums["n"]
    return total[:SLOTS], int(total[SLOTS])


def training_sample(docs: DataFrame, per_language: int = DOCS_PER_LANGUAGE) -> pd.DataFrame:
    """n-gram counts (lang, slots, counts) of at most ``per_language`` documents of each language."""
    rank = F.xxhash64("text", "doc_id")
    sizes = docs.groupBy("lang").agg(F.count("*").alias("n"))
    share = F.pmod(rank, F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = docs.join(F.broadcast(sizes), "lang").where(share * F.col("n") < 2 * per_language)
    order = Window.partitionBy("lang").orderBy(rank, "doc_id")
    drawn = drawn.withColumn("at", F.row_number().over(order)).where(F.col("at") <= per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [ngram_counts(t.as_py()) for t in batch["text"]]
            slots = [np.flatnonzero(c) for c in counts]
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], pa.array([s.astype(np.int32) for s in slots], pa.list_(pa.int32())),
                 pa.array([c[s].astype(np.int32) for c, s in zip(counts, slots)], pa.list_(pa.int32()))], ["lang", "slots", "counts"])

    sample = drawn.select("lang", "text").mapInArrow(count, "lang string, slots array<int>, counts array<int>").toPandas()
    return sample.iloc[np.random.default_rng(5).permutation(len(sample))]


def train(sample: pd.DataFrame, idf: np.ndarray) -> tuple[list[str], np.ndarray, float]:
    """Languages, weights (slot, language) with a last row for the bias, and the temperature."""
    languages = sorted(set(sample["lang"]))
    wanted = [languages.index(x) for x in sample["lang"]]
    rows = [(np.append(s, SLOTS), np.append(_vector(s, c, idf), 1.0)) for s, c in zip(sample["slots"], sample["counts"])]
    z = np.zeros((SLOTS + 1, len(languages)))
    n = np.zeros_like(z)

    def weights(slots) -> np.ndarray:
        shrunk = np.sign(z[slots]) * np.maximum(np.abs(z[slots]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[slots])) / ALPHA + L2)

    held = len(rows) // 5
    for _ in range(EPOCHS):
        for (slots, values), want in zip(rows[held:], wanted[held:]):
            w = weights(slots)
            scores = values @ w
            chance = np.exp(scores - scores.max())
            chance /= chance.sum()
            chance[want] -= 1
            gradient = values[:, None] * chance
            step = (np.sqrt(n[slots] + gradient ** 2) - np.sqrt(n[slots])) / ALPHA
            z[slots] += gradient - step * w
            n[slots] += gradient ** 2
    learned = weights(slice(None))
    scores = np.array([values @ learned[slots] for slots, values in rows[:held]]).reshape(held, len(languages))

    def loss(temperature: float) -> float:
        scaled = scores / temperature
        top = scaled.max(axis=1, initial=-np.inf)
        return float((np.log(np.exp(scaled - top[:, None]).sum(axis=1)) + top - scaled[np.arange(held), wanted[:held]]).sum())

    return languages, learned.astype(np.float32), min(np.geomspace(0.05, 20, 120), key=loss) if held else 1.0


def identify_languages(docs: DataFrame, learnable: Column) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for every row of ``docs``.

    The model learns from the rows where ``learnable`` holds and ``text`` and ``lang`` are
    not null. A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there is nothing to learn from.
    """
    labelled = docs.where(learnable & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    seen, total = document_frequency(labelled)
    idf = np.log((1 + total) / (1 + seen)) + 1
    sample = training_sample(labelled)
    kind = docs.schema["doc_id"].dataType.simpleString()
    if sample.empty:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    model = docs.sparkSession.sparkContext.broadcast((*train(sample, idf), idf))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, temperature, idf = model.value
        for batch in batches:
            names, chances = [], []
            for text, letters in zip(batch["text"], batch["letters"].to_pylist()):
                if not letters:
                    names.append("und")
                    chances.append(0.0)
                    continue
                counts = ngram_counts(text.as_py())
                slots = np.flatnonzero(counts)
                scores = (_vector(slots, counts[slots], idf) @ weights[slots] + weights[SLOTS]) / temperature
                names.append(languages[int(scores.argmax())])
                chances.append(float(1 / np.exp(scores - scores.max()).sum()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(chances, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", letters.alias("letters")).mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by id, is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    predicted = identify_languages(docs, ~F.coalesce(held_out, F.lit(False)))
    return predicted.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
