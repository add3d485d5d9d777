"""Removing passages that an earlier document, or the same one, already holds.

Every window of twenty words is told by a 64-bit hash. A window is a repeat if its words
also start earlier: in a document of smaller id, or further up in the same one. Each word
that a repeat covers is removed.

Tasks first settle repeats among their own documents, so the most common passage is sent
on once a task, not once a document. What is left is dealt out in shares and travels in
packed arrays, a row for each document and share. A window's share hangs on the smallest
hash of five neighbouring words in it. Equal windows agree on that, and so do most
neighbours, which therefore travel together: however many shares there are, a document is
split into no more rows than it has such smallest hashes. The answers, the hashes that an
earlier document holds, come back the same way and meet the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .line_quality import words as split_words
from .shingles import hash_words, text_slices, window_hashes

WIDTH = 20  # words
GRAM = 5  # words
SHARE_BYTES = 24 << 20  # text for each share of the windows
LEAST_SHARES = 32
SETTLED_BYTES = 12 << 20  # text whose repeats a task settles at once
FIRST_ID = -(1 << 63)  # stands for a null doc_id, so those documents come first

# doc and tie tell a document: its id and a hash of its text
KEYS = "doc long, tie long"


def _windows(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that lie within one text, the text of each, and the word where each starts."""
    counts = np.maximum(np.diff(bounds) - WIDTH + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    starts = bounds[:-1][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return window_hashes(hashes, WIDTH)[starts], owner, starts


def _smallest_grams(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of ``GRAM`` neighbouring words within each window."""
    smallest, left = window_hashes(hashes, GRAM), WIDTH - GRAM
    step = 1
    while left:  # each step doubles the grams that an entry covers, as far as needed
        step = min(step, left)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        left, step = left - step, 2 * step
    return smallest


class _Documents:
    """The documents of some rows, by a rank in the order of (doc, tie)."""

    def __init__(self, doc: np.ndarray, tie: np.ndarray):
        order = np.lexsort((tie, doc))
        new = np.concatenate([[True], (np.diff(doc[order]) != 0) | (np.diff(tie[order]) != 0)])[:len(order)]
        self.doc, self.tie = doc[order][new], tie[order][new]
        self.rank = np.empty(len(order), np.int32)  # of each row
        self.rank[order] = np.cumsum(new) - 1


def _first_of_each(hashes: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries hold the first document of their hash, and which have an earlier one."""
    order = np.lexsort((rank, hashes))
    h, r = hashes[order], rank[order]
    new = np.concatenate([[True], h[1:] != h[:-1]])[:len(h)]
    del h
    later = r != np.repeat(r[new], np.diff(np.append(np.flatnonzero(new), len(r))))
    return order[new], order[later]


def _packed(kind: int, hashes: np.ndarray, share: np.ndarray, rank: np.ndarray, documents: _Documents) -> pa.RecordBatch:
    """A row for each document and share, with its hashes one after another."""
    order = np.lexsort((share, rank))
    hashes, share, rank = hashes[order], share[order], rank[order]
    starts = np.concatenate([[0], np.flatnonzero((np.diff(rank) != 0) | (np.diff(share) != 0)) + 1])[:len(hashes)].astype(np.int64)
    ends = 8 * np.append(starts, len(hashes))
    data = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(hashes.tobytes())])
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(starts), kind, np.int32)), pa.array(share[starts].astype(np.int32)),
                                       pa.array(documents.doc[rank[starts]]), pa.array(documents.tie[rank[starts]]), data.cast(pa.binary())],
                                      ["kind", "share", "doc", "tie", "hashes"])


def repeated_windows(texts: DataFrame, shares: int) -> DataFrame:
    """doc, tie and the packed hashes of windows that an earlier document holds.

    ``texts`` has doc, tie and text (binary). A document can have several rows.
    """
    def claim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = _Documents(batch["doc"].to_numpy(), batch["tie"].to_numpy())
            found, size = [], 0
            for first, data, offsets in text_slices(batch["text"]):
                words = hash_words(data, offsets, fold_case=False)
                hashes, owner, starts = _windows(words.hashes, words.bounds)
                share = (_smallest_grams(words.hashes)[starts] % np.uint64(shares)).astype(np.int32)
                found.append((hashes, documents.rank[owner + first], share))
                size += len(data)
                if size >= SETTLED_BYTES or first + len(offsets) > batch.num_rows:
                    hashes, rank, share = (np.concatenate(x) for x in zip(*found))
                    found, size = [], 0
                    first_here, later = _first_of_each(hashes, rank)
                    yield _packed(0, hashes[first_here], share[first_here], rank[first_here], documents)
                    # settled hashes only travel along, so a document's stay in one row
                    yield _packed(1, hashes[later], rank[later] % shares, rank[later], documents)

    def settle_share(claims: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if claims:
            table = pa.Table.from_batches(claims)
            packed = table["hashes"].to_pylist()
            counts = np.array([len(p) // 8 for p in packed], np.int64)
            hashes = np.frombuffer(b"".join(packed), np.uint64)
            documents = _Documents(table["doc"].to_numpy(), table["tie"].to_numpy())
            del packed, table
            rank = np.repeat(documents.rank, counts)
            _, later = _first_of_each(hashes, rank)
            yield _packed(1, hashes[later], np.zeros(len(later), np.int32), rank[later], documents).select(["doc", "tie", "hashes"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a partition can hold several shares; memory holds one
        claims, current = [], None
        for batch in batches:
            settled = pc.equal(batch["kind"], 1)
            yield batch.filter(settled).select(["doc", "tie", "hashes"])
            batch = batch.filter(pc.invert(settled))
            share = batch["share"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), len(share)] if len(share) else []
            for first, last in zip(cuts, cuts[1:]):
                if share[first] != current:
                    yield from settle_share(claims)
                    claims, current = [], share[first]
                claims.append(batch.slice(first, last - first))
        yield from settle_share(claims)

    claims = texts.mapInArrow(claim, f"kind int, share int, {KEYS}, hashes binary")
    return claims.repartition(shares, "share").sortWithinPartitions("share").mapInArrow(settle, f"{KEYS}, hashes binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``kept_text``, n_words and n_removed.

    ``kept_text`` is the text without its repeated passages. White space around a passage
    stays, so a text without repeats is left as it is. A null text has no words and stays null.
    Rows equal in doc_id and text count as one document; rows of equal doc_id with other
    texts are ordered by a hash of the text, and null doc_ids come first. Existing
    columns with the names added here are replaced.
    """
    docs = docs.drop("kept_text", "n_words", "n_removed")
    text = F.coalesce("text", F.lit(""))
    keyed = docs.withColumns({"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST_ID)), "tie": F.xxhash64(text)})
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = keyed.where("text is not null").select("doc", "tie", F.col("text").cast("binary").alias("text"))
    repeats = repeated_windows(texts, shares=max(LEAST_SHARES, size // SHARE_BYTES + 1))
    repeats = repeats.groupBy("doc", "tie").agg(F.collect_list("hashes").alias("hashes"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeated = batch["hashes"].to_pylist()
            kept, n_words, n_removed = [], [], []
            for first, data, offsets in text_slices(batch["text"].cast(pa.binary())):
                words = hash_words(data, offsets, fold_case=False)
                hashes, owner, _ = _windows(words.hashes, words.bounds)
                cuts = np.searchsorted(owner, np.arange(len(offsets)))
                for i in range(len(offsets) - 1):
                    own, start, stop = hashes[cuts[i]:cuts[i + 1]], words.bounds[i], words.bounds[i + 1]
                    _, firsts = np.unique(own, return_index=True)
                    again = np.ones(len(own), bool)
                    again[firsts] = False
                    if repeated[first + i]:
                        again |= np.isin(own, np.frombuffer(b"".join(repeated[first + i]), np.uint64))
                    steps = np.zeros(stop - start + 1, np.int64)
                    where = np.flatnonzero(again)
                    steps[where] += 1
                    steps[where + WIDTH] -= 1
                    stays = np.cumsum(steps)[:-1] == 0
                    # each run of removed words goes from its first byte to its last
                    edges = start + np.flatnonzero(np.diff(stays, prepend=True, append=True))
                    froms, tos = [offsets[i], *words.ends[edges[1::2] - 1]], [*words.starts[edges[::2]], offsets[i + 1]]
                    kept.append(b"".join(data[a:b].tobytes() for a, b in zip(froms, tos)))
                    n_words.append(int(stop - start))
                    n_removed.append(int(stop - start - stays.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                ["row", "kept_text", "n_words", "n_removed"])

    row = F.struct(*docs.columns)
    schema = docs.select(row.alias("row")).schema.add("kept_text", "string").add("n_words", "long").add("n_removed", "long")
    joined = keyed.join(repeats, ["doc", "tie"], "left").select(row.alias("row"), text.alias("text"), "hashes")
    done = joined.mapInArrow(cut, schema)
    return done.select("row.*", F.when(F.col("row.text").isNotNull(), F.col("kept_text")).alias("kept_text"), "n_words", "n_removed")


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once repeated passages are gone, as counts and a digest."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    # the digest is of the kept words, joined by one space
    kept = F.array_join(split_words(F.coalesce("kept_text", F.lit(""))), " ")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
