"""Per-key row choices and running values, written as partitioned windows.

Every window here is partitioned by a business key, never global. ``keep_one`` is a
``row_number() = 1`` filter, which Spark turns into a partial per-partition top-1
(``WindowGroupLimit``) before the shuffle, so a hot key is thinned out map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import round_half_even


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def keep_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """First row per ``keys`` under ``order`` (a total order makes the choice deterministic)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_version(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """All rows tied at the greatest ``ts`` of their key; if every ``ts`` is null, all rows."""
    w = Window.partitionBy(*keys)
    out = df.withColumn("_top", F.max(ts).over(w))
    # null-safe: when every ``ts`` of the key is null, all its rows are kept
    return out.where(F.col(ts).eqNullSafe(F.col("_top"))).drop("_top")


def share_of_total(df: DataFrame, keys: Sequence[str], col: str, out: str, digits: int = 2) -> DataFrame:
    """Percentage of the partition sum, half-even rounded; null when the sum is 0."""
    tot = F.sum(col).over(Window.partitionBy(*keys)).cast("double")
    v = F.col(col).cast("double")
    return df.withColumn(out, F.when(tot == 0, None).otherwise(round_half_even(v * 100 / tot, digits)))


def last_event_date(df: DataFrame, key: Sequence[str], date: str, flag: str, out: str) -> DataFrame:
    """Latest ``date`` with ``flag`` true on or before each row's date, within ``key``.

    The running date is kept for days, not for rows: a key has at most one row a day in the
    window, and its rows then look up their day, however many tasks they are spread over.
    """
    days = df.groupBy(*key, date).agg(F.max(flag).alias("_hit"))
    w = Window.partitionBy(*key).orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.select(*[F.col(c).alias(f"_day_{c}") for c in [*key, date]], F.max(F.when(F.col("_hit"), F.col(date))).over(w).alias(out))
    same = [F.col(c).eqNullSafe(F.col(f"_day_{c}")) for c in [*key, date]]
    return df.join(days, same).drop(*[f"_day_{c}" for c in [*key, date]])


def next_stop(df: DataFrame, keys: Sequence[str], order: Sequence[Column], cols: Sequence[str],
              prefix: str = "next_") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns({f"{prefix}{c}": F.lead(c).over(w) for c in cols})


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str = "seq") -> DataFrame:
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def attach_group_stats(df: DataFrame, keys: Sequence[str], stats: dict[str, Column]) -> DataFrame:
    w = Window.partitionBy(*keys)
    return df.withColumns({name: agg.over(w) for name, agg in stats.items()})


def dense_number(df: DataFrame, order: Sequence[str], out: str = "n", start: Column | int = 0,
                 buckets: int | None = None) -> DataFrame:
    """Number rows 1..n in a global order without a single-partition window.

    Rows are range-partitioned on ``order`` and numbered within each partition; each
    partition then adds the row count of all partitions before it (a small
    per-partition count table). The partition-numbered rows are checkpointed once,
    so the numbering and the counts see the same partitions (adaptive execution may
    coalesce partitions differently in two separately planned branches).
    ``start`` offsets the numbering, for continuing a stored maximum.
    """
    from ..session import cut_lineage

    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    local = cut_lineage(ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))))
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_cnt").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # one row per partition: bounded by the partition count, never by the data size
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (local.join(F.broadcast(offsets.select("_part", "_off")), "_part")
            .withColumn(out, (F.col("_off") + F.col("_local") + start_col).cast("long"))
            .drop("_part", "_local", "_off"))


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str = "n",
                  buckets: int | None = None) -> DataFrame:
    """Number rows 1..n within each ``keys`` group in ``order``, without one task per group.

    Rows are range-partitioned on (keys, order), so one large group is spread over
    several partitions. Each partition numbers its rows per group; a small table of
    per-(partition, group) counts gives each partition the count of the same
    group's rows in all earlier partitions, which is added as an offset. As in
    ``dense_number``, the partition-numbered rows are checkpointed once.
    """
    from ..session import cut_lineage

    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    kcols = [F.col(k) for k in keys]
    ranged = df.repartitionByRange(n, *kcols, *order).withColumn("_part", F.spark_partition_id())
    # checkpointed once, so the numbering and the counts see the same partitions
    local = cut_lineage(ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", *keys).orderBy(*order))))
    counts = local.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0))).select(
        F.col("_part").alias("_o_part"), *[F.col(k).alias(f"_o_{i}") for i, k in enumerate(keys)], "_off")
    cond = [F.col("_part") == F.col("_o_part")] + [F.col(k).eqNullSafe(F.col(f"_o_{i}")) for i, k in enumerate(keys)]
    j = local.join(offsets, cond, "inner")
    return (j.withColumn(out, (F.col("_off") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_off", "_o_part", *[f"_o_{i}" for i in range(len(keys))]))


def overlay(base: DataFrame, edits: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """Union in which an edited record replaces the base record of the same key.

    Among several edits of one key the first by ``order`` wins.
    """
    tagged = base.withColumn("_edit", F.lit(0)).unionByName(edits.withColumn("_edit", F.lit(1)),
                                                            allowMissingColumns=True)
    return keep_one(tagged, keys, [F.col("_edit").desc(), *(order or [])]).drop("_edit")
