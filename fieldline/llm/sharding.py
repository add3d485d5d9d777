"""Shards of near-equal size, cut at splitters taken from a size-weighted sample.

Records are ordered by a key and cut into contiguous key ranges:

1. a sample of keys, each record drawn with a chance proportional to its size, gives
   quantile boundaries, so every range holds about the same number of bytes. There are more
   ranges the larger the input is, so none outgrows a task;
2. a key that fills ranges on its own gets one for itself, which is overfull and is
   subdivided by record id into pieces of the usual size;
3. an exact aggregate of the pieces and running sizes within them place each record.
   Records of one key go where its first one goes, unless the key was subdivided.

The driver holds the sample and one row per piece: 32 keys and about one piece for each
``RANGE_BYTES`` of input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

RANGE_BYTES = 1 << 30
RANGES_PER_SHARD = 128  # at least, so that a key kept whole is a small part of its shard
SAMPLES_PER_RANGE = 32


def _unit_interval(*columns: Column) -> Column:
    """A number in [0, 1) that depends on the record alone, so that retries agree."""
    return F.pmod(F.xxhash64(*columns, F.lit("sample")), F.lit(1 << 40)) / F.lit(float(1 << 40))


def sampled_splitters(rows: DataFrame, total: int, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted boundaries between key ranges of about equal size, and the keys that fill ranges on their own.

    ``rows`` has ``_key``, ``_id`` and ``_size``. About ranges * SAMPLES_PER_RANGE keys
    reach the driver. Each boundary starts a range.
    """
    chance = F.col("_size") * F.lit(ranges * SAMPLES_PER_RANGE / max(total, 1))
    # a record above the sampling step stands for several draws
    drawn = (rows.where(_unit_interval("_key", "_id") < chance)
             .select("_key", F.greatest(F.lit(1.0), chance).alias("weight")).toPandas().sort_values("_key"))
    if drawn.empty:
        return np.array([], np.int64), np.array([], np.int64)
    reached = drawn["weight"].cumsum().to_numpy()
    cuts = drawn["_key"].to_numpy(np.int64)[np.searchsorted(reached, np.linspace(0, reached[-1], ranges + 1)[1:-1])]
    keys, times = np.unique(cuts, return_counts=True)
    full = keys[times > 1]
    return np.union1d(keys, full[full < np.iinfo(np.int64).max] + 1), full


def split_into_shards(records: DataFrame, key: Column, record_id: Column, size: Column, shards: int) -> DataFrame:
    """``records`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``key`` is a long that orders the records; equal keys stay together unless they hold
    more than about a hundredth of a shard. ``size`` must be positive. Null keys come first.
    An empty input gives an empty result; existing columns named ``shard`` or ``slot`` are
    replaced. Whole records are shuffled, so leave out wide columns that are not needed.
    """
    records = records.drop("shard", "slot")
    keyed = records.withColumns({"_key": F.coalesce(key, F.lit(-(1 << 63))), "_id": F.xxhash64(record_id, key),
                                 "_size": size.cast("long")})
    thin = cut_lineage(keyed.select("_key", "_id", "_size"))
    total = thin.agg(F.sum("_size")).first()[0] or 0
    ranges = max(RANGES_PER_SHARD * shards, -(-total // RANGE_BYTES))
    splitters, full = sampled_splitters(thin, total, ranges)

    # pieces are numbered in key order; a range of one full key has several
    in_full = thin.where(F.col("_key").isin(full.tolist())).groupBy("_key").agg(F.sum("_size").alias("bytes")).toPandas()
    pieces_of = np.ones(len(splitters) + 1, np.int64)
    pieces_of[np.searchsorted(splitters, in_full["_key"].to_numpy(np.int64), side="right")] = np.ceil(
        in_full["bytes"].to_numpy(float) * ranges / max(total, 1))
    first_piece = np.cumsum(pieces_of) - pieces_of

    @F.pandas_udf("long")
    def piece_of(rows: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for keys, ids in rows:
            at = np.searchsorted(splitters, keys.to_numpy(np.int64), side="right")
            yield pd.Series(first_piece[at] + ids.to_numpy(np.int64) % pieces_of[at])

    pieces = (thin.groupBy(piece_of("_key", "_id").alias("_piece")).agg(F.sum("_size").alias("bytes"), F.count("*").alias("n"))
              .toPandas().sort_values("_piece"))
    pieces["_bytes_before"] = pieces["bytes"].cumsum() - pieces["bytes"]
    pieces["_rows_before"] = pieces["n"].cumsum() - pieces["n"]
    pieces["_whole"] = pieces_of[np.searchsorted(first_piece, pieces["_piece"].to_numpy(np.int64), side="right") - 1] == 1
    offsets = records.sparkSession.createDataFrame(
        [(int(p), int(b), int(r), bool(w)) for p, b, r, w in pieces[["_piece", "_bytes_before", "_rows_before", "_whole"]].itertuples(index=False)],
        "_piece long, _bytes_before long, _rows_before long, _whole boolean")

    order = Window.partitionBy("_piece").orderBy("_key", "_id", "_size")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    of_key = Window.partitionBy("_piece", "_key").orderBy("_id", "_size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("_bytes_before") + F.sum("_size").over(running) - F.col("_size") / 2
    own = F.least(F.floor(middle * shards / F.lit(float(max(total, 1)))), F.lit(shards - 1)).cast("int")
    ordered = (keyed.withColumn("_piece", piece_of("_key", "_id")).join(F.broadcast(offsets), "_piece")
               .withColumns({"_at": F.col("_rows_before") + F.row_number().over(order) - 1, "_own": own})
               .withColumn("shard", F.when(F.col("_whole"), F.first("_own").over(of_key)).otherwise(F.col("_own"))))
    first = ordered.groupBy("shard").agg(F.min("_at").alias("_first"))  # one row a shard
    return (ordered.join(F.broadcast(first), "shard").withColumn("slot", F.col("_at") - F.col("_first"))
            .select(*records.columns, "shard", "slot"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes; equal texts lie side by side."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key"))
    sharded = split_into_shards(docs, F.col("key"), F.col("doc_id"), F.col("size"), shards=8)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
