"""Grouped totals, management subtotals, pivots and reshaping.

Subtotals are one ``GROUPING SETS`` aggregate: Spark expands each row once per
set and aggregates everything in a single shuffle, instead of one pass per level.
Pivots take their values explicitly, so the output columns are fixed by the
caller, never discovered from the data with an extra job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import MONEY


def total(col, cast: str = MONEY) -> Column:
    """Sum that skips nulls and is 0 when nothing is summed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(cast)


def totals(df: DataFrame, keys: Sequence[str], cols: Sequence[str], cast: str = MONEY) -> DataFrame:
    return df.groupBy(*keys).agg(*[total(c, cast).alias(c) for c in cols])


def subtotals(df: DataFrame, levels: Sequence[tuple[str, Sequence[str], str | None]],
              measures: dict[str, Column], level_col: str = "level") -> DataFrame:
    """Detail rows plus higher-level subtotal rows in one aggregate.

    ``levels`` lists ``(name, keys, required)``: the level's grouping keys and an
    optional key that must be non-null for the level's rows to be kept (a subtotal
    for a missing manager is dropped). Keys not in a level are null in its rows. A level
    without keys has its one row also when there are no input rows.
    """
    whole, levels = [level for level in levels if not level[1]], [level for level in levels if level[1]]
    all_keys: list[str] = []
    for _, keys, _ in levels:
        for k in keys:
            if k not in all_keys:
                all_keys.append(k)
    sets = [[F.col(k) for k in keys] for _, keys, _ in levels]
    agg = df.groupingSets(sets, *all_keys).agg(
        *[m.alias(n) for n, m in measures.items()], F.grouping_id(*all_keys).alias("_gid"))
    label = None
    keep = None
    for name, keys, required in levels:
        gid = sum(1 << (len(all_keys) - 1 - i) for i, k in enumerate(all_keys) if k not in keys)
        is_level = F.col("_gid") == gid
        label = F.when(is_level, F.lit(name)) if label is None else label.when(is_level, F.lit(name))
        cond = is_level & (F.col(required).isNotNull() if required else F.lit(True))
        keep = cond if keep is None else keep | cond
    out = agg.where(keep).select(label.alias(level_col), *all_keys, *measures.keys())
    for name, _, _ in whole:
        row = df.agg(*[m.alias(n) for n, m in measures.items()])
        out = out.unionByName(row.withColumn(level_col, F.lit(name)), allowMissingColumns=True)
    return out


def pivot_measures(df: DataFrame, keys: Sequence[str], col: str, values: Sequence,
                   measures: dict[str, Column], name=None) -> DataFrame:
    """Long to wide: one column per (value, measure); absent cells are null.

    ``name(value, measure)`` builds the output column names (default
    ``<value>_<measure>``, dots replaced). One aggregate pass for all measures.
    """
    name = name or (lambda v, m: f"{v}_{m}".replace(".", "_"))
    aggs = []
    for v in values:
        hit = F.col(col) == F.lit(v)
        for mname, expr in measures.items():
            aggs.append(expr(hit).alias(name(v, mname)) if callable(expr) else
                        F.max(F.when(hit, expr)).alias(name(v, mname)))
    return df.groupBy(*keys).agg(*aggs)


def melt(df: DataFrame, ids: Sequence[str], cols: Sequence[str], var: str, value: str) -> DataFrame:
    """Wide to long: one row per id and listed column."""
    return df.unpivot(list(ids), list(cols), var, value)


def grand_total(df: DataFrame, measures: dict[str, Column], flag: str = "is_total") -> DataFrame:
    """Append one total row (all other columns null) with ``flag`` true."""
    tot = df.agg(*[m.alias(n) for n, m in measures.items()])
    detail = df.withColumn(flag, F.lit(False))
    return detail.unionByName(tot.withColumn(flag, F.lit(True)), allowMissingColumns=True)


def stack(frames: Sequence[DataFrame], tags: Sequence[str] | None = None, tag_col: str = "source") -> DataFrame:
    """Union by name; missing columns become null; optional source tag per frame."""
    out = None
    for i, f in enumerate(frames):
        if tags is not None:
            f = f.withColumn(tag_col, F.lit(tags[i]))
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    return out


def concat_group(df: DataFrame, keys: Sequence[str], text: Column, order: Sequence[Column],
                 out: str, sep: str = ", ") -> DataFrame:
    """Ordered string aggregation: ``text`` of each group's rows joined in ``order``.

    The rows of a group are sorted inside one aggregate buffer; callers use it on
    already-aggregated rows (one per group member), whose count is small.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [text.alias("_t")]
    return df.groupBy(*keys).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*fields))), lambda s: s["_t"]),
                     sep).alias(out))


def tally(df: DataFrame, keys: Sequence[str], out: str = "n") -> DataFrame:
    """Row counts per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def distinct_counts(df: DataFrame, keys: Sequence[str], cols: dict[str, str]) -> DataFrame:
    """Exact distinct non-null values per group: ``{output name: column}``."""
    return df.groupBy(*keys).agg(*[F.count_distinct(c).alias(n) for n, c in cols.items()])


def conditional_counts(df: DataFrame, keys: Sequence[str], counts: dict[str, Column],
                       distinct: dict[str, tuple[Column, str]] | None = None) -> DataFrame:
    """Counts of rows meeting a predicate, and distinct values among such rows, per group.

    ``counts`` maps an output name to a predicate; ``distinct`` maps an output name
    to (predicate, column).
    """
    aggs = [F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in counts.items()]
    for n, (p, c) in (distinct or {}).items():
        aggs.append(F.count_distinct(F.when(p, F.col(c))).alias(n))
    return df.groupBy(*keys).agg(*aggs)


def group_stats(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Mean, minimum and maximum of ``col`` per group (nulls skipped)."""
    c = F.col(col)
    return df.groupBy(*keys).agg(F.avg(c.cast("double")).alias(f"{col}_mean"), F.min(c).alias(f"{col}_min"),
                                 F.max(c).alias(f"{col}_max"))


def densify(df: DataFrame, keys: Sequence[str], values: DataFrame, col: str) -> DataFrame:
    """Every distinct key of ``df`` paired with every value of ``values[col]``.

    ``values`` must be small and bounded (a fixed list such as the product master):
    it is gathered into one array row, broadcast and exploded next to each key, so
    no shuffle and no unbounded cross join is involved.
    """
    arr = values.where(F.col(col).isNotNull()).agg(F.collect_set(col).alias("_vals"))
    return (df.select(*keys).distinct().join(F.broadcast(arr), F.lit(True), "inner")
            .select(*keys, F.explode("_vals").alias(col)))


def order_rows(df: DataFrame, keys: Sequence[str | Column], descending: Sequence[bool] | None = None) -> DataFrame:
    """Multi-key sort, either direction per key, nulls last."""
    descending = descending or [False] * len(keys)
    cols = []
    for k, d in zip(keys, descending):
        c = F.col(k) if isinstance(k, str) else k
        cols.append(c.desc_nulls_last() if d else c.asc_nulls_last())
    return df.orderBy(*cols)


def order_hierarchy(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Order subtotal rows next to their group: each level key, with its subtotal row last.

    Rows of a subtotal carry nulls in the keys below their level, so sorting every
    key ascending with nulls last puts each subtotal right after its detail rows.
    """
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in levels])
