"""Finding benchmark passages in documents, exact or slightly changed.

A passage is looked for in windows of its own length. Each window has a SimHash: the
signs of a sum over its five-word shingles, each weighted by how often it occurs. Similar
windows differ in few of its bits. The fingerprints of the items stand in an index by
eight blocks of eight bits. Two fingerprints within the radius differ in few bits of at
least one block, so looking up the near values of every block misses none. Each hit is
then decided by the exact weighted similarity of the shingles.

A similar window shares most of its shingles with an item, so only windows that hold
enough shingles of the benchmark get a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from .shingles import hash_words, text_slices, window_hashes

WIDTH = 5
SIMILARITY = 0.75
RADIUS = 24  # bits of 64; windows of similarity 0.75 differ in 11 on average, with a deviation of 3
BLOCKS = 8
ITEMS_AT_ONCE = 2000  # benchmark items held by one pass over the documents
_BITS = np.arange(64, dtype=np.uint64)
_ONES = np.array([bin(x).count("1") for x in range(256)], np.uint8)


def _signs(shingles: np.ndarray) -> np.ndarray:
    return ((shingles[:, None] >> _BITS & np.uint64(1)).astype(np.int32) << 1) - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    """Eight bytes for each row of 64 sums: their signs."""
    return np.packbits(sums > 0, axis=1)


def _whole_or_windows(words: np.ndarray) -> np.ndarray:
    """Shingles of one text; with fewer words than a shingle has, all of them are one."""
    return window_hashes(words, min(WIDTH, max(len(words), 1)))


class Passages(NamedTuple):
    """Benchmark items and the block index of their fingerprints."""

    ids: list
    n_words: list[int]
    shingles: list[np.ndarray]
    prints: np.ndarray
    near: np.ndarray  # (block, value, item): the item's block is within reach of the value
    known: np.ndarray  # all shingles, sorted
    lengths: dict[int, np.ndarray]  # number of shingles -> items


def index_passages(items: list[tuple]) -> Passages | None:
    """Index of (item_id, text bytes); items without a word are left out."""
    found = []
    for item, text in items:
        data = np.frombuffer(text or b"", np.uint8)
        words = hash_words(data, np.array([0, len(data)]), fold_case=True).hashes
        if len(words):
            found.append((item, len(words), _whole_or_windows(words)))
    if not found:
        return None
    prints = _fingerprints(np.stack([_signs(s).sum(axis=0) for _, _, s in found]))
    apart = _ONES[np.arange(256, dtype=np.uint8)[:, None] ^ prints.T[:, None, :]]
    sizes = np.array([len(s) for _, _, s in found])
    return Passages([i for i, _, _ in found], [n for _, n, _ in found], [s for _, _, s in found], prints, apart <= RADIUS // BLOCKS,
                    np.unique(np.concatenate([s for _, _, s in found])), {int(n): np.flatnonzero(sizes == n) for n in np.unique(sizes)})


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over total weight of two lists of shingles; a shingle weighs as often as it occurs."""
    values, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    left = np.bincount(where[:len(a)], minlength=len(values))
    right = np.bincount(where[len(a):], minlength=len(values))
    return float(np.minimum(left, right).sum() / np.maximum(left, right).sum())


def find_passages(shingles: np.ndarray, passages: Passages) -> Iterator[tuple]:
    """(item, first word, words, similarity) of the best window for each item found in one document."""
    shared = np.flatnonzero(np.isin(shingles, passages.known))
    longest = max(passages.lengths)
    best: dict[int, tuple[float, int]] = {}
    for run in np.split(shared, np.flatnonzero(np.diff(shared) > longest) + 1) if len(shared) else ():
        start, stop = max(run[0] - longest, 0), min(run[-1] + longest, len(shingles))
        sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(_signs(shingles[start:stop]), axis=0, dtype=np.int32)])
        hits = np.concatenate([[0], np.cumsum(np.isin(np.arange(start, stop), run))])
        for size, items in passages.lengths.items():
            least = SIMILARITY / (1 + SIMILARITY) * (size + min(size, len(sums) - 1))
            size = min(size, len(sums) - 1)  # a shorter document is one window
            windows = np.flatnonzero(hits[size:] - hits[:-size] >= least - 1e-9)
            prints = _fingerprints(sums[windows + size] - sums[windows])
            candidates = np.zeros((len(windows), len(items)), bool)
            for block in range(BLOCKS):
                candidates |= passages.near[block][prints[:, block]][:, items]
            for w, i in zip(*np.nonzero(candidates)):
                item, at = int(items[i]), int(windows[w]) + start
                if _ONES[prints[w] ^ passages.prints[item]].sum() <= RADIUS:
                    score = weighted_similarity(shingles[at:at + size], passages.shingles[item])
                    if score >= SIMILARITY and (item not in best or score > best[item][0]):
                        best[item] = (score, at)
    for item, (score, at) in sorted(best.items()):
        yield passages.ids[item], at, passages.n_words[item], score


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item it holds: doc_id, item_id, first_word, n_words, similarity.

    Words are parted by ASCII white space; A to Z count as a to z. A null text holds nothing.
    An item of under five words is held by a document of just these words. The benchmark goes through the driver in parts of ``ITEMS_AT_ONCE``
    items, each of which takes one pass over the documents.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    items = benchmark.where("text is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, "
              "first_word long, n_words long, similarity double")

    def search(passages: Passages | None) -> DataFrame:
        if passages is None:
            return spark.createDataFrame([], schema)
        shared = spark.sparkContext.broadcast(passages)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            quick = np.zeros(1 << 20, bool)  # most shingles of a document are in no item
            quick[(shared.value.known & np.uint64(len(quick) - 1)).astype(np.int64)] = True
            for batch in batches:
                rows = []
                for first, data, offsets in text_slices(batch["text"]):
                    words = hash_words(data, offsets, fold_case=True)
                    shingles = window_hashes(words.hashes, WIDTH)
                    maybe = np.flatnonzero(quick[(shingles & np.uint64(len(quick) - 1)).astype(np.int64)])
                    maybe = maybe[np.isin(shingles[maybe], shared.value.known)]
                    counts = np.diff(words.bounds)
                    short = np.flatnonzero((counts > 0) & (counts < WIDTH))
                    for i in np.union1d(np.searchsorted(words.bounds, maybe, side="right") - 1, short):
                        own = _whole_or_windows(words.hashes[words.bounds[i]:words.bounds[i + 1]])
                        rows += [(batch["doc_id"][first + int(i)].as_py(), *hit) for hit in find_passages(own, shared.value)]
                columns = list(zip(*rows)) or [[]] * 5
                types = [batch.schema.field("doc_id").type, item_type, pa.int64(), pa.int64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 ["doc_id", "item_id", "first_word", "n_words", "similarity"])

        return texts.mapInArrow(find, schema)

    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    parts = -(-items.count() // ITEMS_AT_ONCE) or 1
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        hits = search(index_passages([(r.item_id, bytes(r.text)) for r in rows]))
        found = hits if found is None else found.unionByName(hits)
    return found


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
