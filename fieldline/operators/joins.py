"""Equi-joins used by the reports: flattening forms, dimension lookups, remaps, alignment.

Dimension lookups always go through a key-unique dimension (``unique_dim``), so a
lookup never multiplies fact rows. Broadcasting is left to adaptive execution, which
decides from measured sizes; the only explicit broadcasts are of tables whose size is
bounded by construction (noted at the call site).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .windows import keep_one


def flatten_form(lines: DataFrame, header: DataFrame, key: str = "instance_id", how: str = "inner") -> DataFrame:
    """Attach each repeat row to its form header."""
    return lines.join(header, key, how)


def flatten_nested(levels: Sequence[DataFrame], child_key: str = "_PARENT_AURI", parent_key: str = "_URI",
                   how: str = "left") -> DataFrame:
    """Follow the parent chain of a multi-level form: level k+1's ``child_key`` to level k's ``parent_key``."""
    out = levels[0]
    for i, child in enumerate(levels[1:], start=1):
        # each level's own key is renamed so the next level joins to the right parent
        c = child.withColumnRenamed(child_key, f"_parent_{i}")
        if parent_key in child.columns:
            c = c.withColumnRenamed(parent_key, f"_key_{i}")
        out = out.join(c, out[parent_key] == c[f"_parent_{i}"], how).drop(f"_parent_{i}")
        if f"_key_{i}" in c.columns:
            out = out.drop(parent_key).withColumnRenamed(f"_key_{i}", parent_key)
    return out


def unique_dim(dim: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per ``key`` of a dimension, chosen by ``order``."""
    return keep_one(dim.where(F.col(key).isNotNull()), [key], order)


def enrich(df: DataFrame, dim: DataFrame, on, cols: Sequence[str], rename: dict | None = None) -> DataFrame:
    """Left lookup of ``cols`` from a key-unique ``dim``. ``on`` is a column name or {fact: dim}."""
    if isinstance(on, str):
        on = {on: on}
    rename = rename or {}
    d = dim.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(on.values())],
                   *[F.col(c).alias(rename.get(c, c)) for c in cols])
    cond = [df[f] == d[f"_k{i}"] for i, f in enumerate(on.keys())]
    out = df.join(d, cond, "left")
    return out.drop(*[f"_k{i}" for i in range(len(on))])


def remap_ids(df: DataFrame, mapping: DataFrame, col: str, old: str, new: str, out: str | None = None) -> DataFrame:
    """One-hop id replacement: ``col`` becomes ``mapping[new]`` where ``mapping[old]`` matches.

    The result goes to ``out`` (default: ``col`` itself). When an old id has several
    targets the smallest wins; ids without a mapping, and nulls, stay as they are.
    """
    m = (mapping.where(F.col(old).isNotNull() & F.col(new).isNotNull()).groupBy(old)
         .agg(F.min(new).alias("_to")).withColumnRenamed(old, "_from"))
    j = df.join(m, df[col] == m["_from"], "left")
    return j.withColumn(out or col, F.coalesce(F.col("_to"), df[col])).drop("_to", "_from")


def align(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer alignment of aggregates of one grain; null keys match null keys.

    Every frame must be unique on ``keys`` and carry its own measure columns. The
    result equals chained full outer joins on ``keys`` (null-safe), computed as one
    union and one grouped pass: a single shuffle however many frames there are.
    """
    measures = []
    for f in frames:
        measures += [c for c in f.columns if c not in keys and c not in measures]
    stacked = None
    for f in frames:
        part = f.select(*keys, *[(F.col(m) if m in f.columns else F.lit(None)).alias(m) for m in measures])
        stacked = part if stacked is None else stacked.unionByName(part)
    # each key occurs at most once per frame, so each measure has at most one non-null value
    return stacked.groupBy(*keys).agg(*[F.max(m).alias(m) for m in measures])


def without(df: DataFrame, other: DataFrame, on) -> DataFrame:
    return df.join(other, on, "left_anti")


def matching(df: DataFrame, other: DataFrame, on) -> DataFrame:
    return df.join(other, on, "left_semi")


def flag_exists(df: DataFrame, other: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """Boolean column: does a row with the same ``keys`` exist in ``other``."""
    flags = other.select(*keys).distinct().withColumn(out, F.lit(True))
    return df.join(flags, list(keys), "left").withColumn(out, F.coalesce(F.col(out), F.lit(False)))


def join_on_prefix(a: DataFrame, b: DataFrame, a_col: str, b_col: str, n: int, how: str = "left") -> DataFrame:
    """Join on ids cut to their first ``n`` characters."""
    return a.join(b, F.substring(a[a_col], 1, n) == F.substring(b[b_col], 1, n), how)


def spread_nulls(key, *salt) -> Column:
    """A join key for a left lookup in which null keys are spread over all partitions.

    A null key can never match, but a plain join sends every null-key row to one
    reducer. Null keys are replaced by a value no dimension key can hold (a NUL
    character plus a hash of the row's ``salt`` columns), so those rows scatter
    evenly and still find no match. The hash is deterministic, so retried tasks
    route rows the same way.
    """
    k = F.col(key) if isinstance(key, str) else key
    return F.coalesce(k, F.concat(F.lit("\u0000"), F.xxhash64(*salt).cast("string")))


def lookup(df: DataFrame, dim: DataFrame, key: str, dim_key: str, salt: Sequence[str]) -> DataFrame:
    """Left join of ``df`` to a key-unique ``dim`` with null keys spread (see ``spread_nulls``).

    ``dim``'s key column is dropped from the result.
    """
    j = df.withColumn("_lk", spread_nulls(key, *salt))
    return j.join(dim, j["_lk"] == dim[dim_key], "left").drop("_lk", dim_key)
