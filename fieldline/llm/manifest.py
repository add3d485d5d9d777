"""A Merkle manifest of a dataset: one digest for each record, each group and the whole.

Records are the leaves of one tree a group, and the groups' roots are the leaves of a top
tree. A parent is the digest of up to three neighbours. Conditional aggregates spread the
children of each parent over three slot columns: all slots together give the parent's
digest, and all but a record's own give the siblings that prove it.

The rows of a tree are dealt out in blocks of neighbours. A block is sorted once and holds
six levels, so a large group is worked on by many tasks and each round leaves one row a
block for the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.windows import dense_number, number_within
from ..session import cut_lineage

FANOUT = 3
LEVELS = 6  # of a tree in one block
BLOCK = FANOUT ** LEVELS
STEPS = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts, one after another."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value such that neighbours can't run together: its length in UTF-8 bytes, a colon and its text; ``-`` if null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def record_digest(*columns: Column) -> Column:
    return digest(*[field(c) for c in columns])


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to with the siblings of ``steps``."""
    return F.aggregate(steps, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def siblings(steps: Column) -> Column:
    """Digests of all siblings from leaf to root, left to right, one after another."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), "")


def _climb(nodes: DataFrame) -> DataFrame:
    """``nodes`` (_tree, _place, _size, _node) with ``_block``, its digest ``_top`` and the steps that lead there."""
    digits = [f"_digit{level}" for level in range(LEVELS)]
    rows = nodes.withColumns({"_block": F.floor(F.col("_place") / BLOCK), "_top": F.col("_node")} | {
        d: F.floor(F.col("_place") / FANOUT ** level) % FANOUT for level, d in enumerate(digits)})
    # one exchange and one sort serve all levels, as each groups by a prefix of the last one's columns
    rows = rows.repartition("_tree", "_block")
    steps = []
    for level, own in enumerate(digits):
        family = Window.partitionBy("_tree", "_block", *reversed(digits[level + 1:]))
        slots = [f"_slot{level}_{slot}" for slot in range(FANOUT)]
        rows = rows.withColumns({name: F.max(F.when(F.col(own) == slot, F.col("_top"))).over(family) for slot, name in enumerate(slots)})
        has_parent = F.col("_size") > FANOUT ** level  # more than one node is left at this level
        before = F.concat_ws("", *[F.when(F.col(own) > slot, F.col(name)) for slot, name in enumerate(slots)])
        after = F.concat_ws("", *[F.when(F.col(own) < slot, F.col(name)) for slot, name in enumerate(slots)])
        steps.append(F.when(has_parent, F.struct(before.alias("before"), after.alias("after"))))
        rows = rows.withColumn("_top", F.when(has_parent, digest(F.concat_ws("", *slots))).otherwise(F.col("_top")))
    return rows.select(*nodes.columns, "_block", "_top", F.array_compact(F.array(*steps)).alias("_steps"))


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The rounds that lead from the leaves to one node a tree, and those last nodes."""
    rounds = []
    while True:
        rounds.append(_climb(nodes))
        nodes = cut_lineage(rounds[-1].groupBy("_tree", "_block").agg(
            F.any_value("_top").alias("_node"), F.ceil(F.any_value("_size") / BLOCK).alias("_size")).withColumnRenamed("_block", "_place"))
        if not nodes.agg(F.max("_place")).first()[0]:
            return rounds, nodes


def _descend(rounds: list[DataFrame], tops: DataFrame, found: Sequence[str]) -> DataFrame:
    """The leaves with all steps to the root; ``tops`` has _tree, _place, the steps above a tree and ``found``."""
    for climbed in reversed(rounds):
        above = tops.select("_tree", F.col("_place").alias("_block"), F.col("_steps").alias("_above"), *found)
        tops = climbed.join(above, ["_tree", "_block"]).withColumn("_steps", F.concat("_steps", "_above")).drop("_above", "_block", "_top")
    return tops


def merkle_manifest(records: DataFrame, leaf: str, group: str, order: Sequence[str]) -> DataFrame:
    """``records`` with the digests of their group (``subroot``) and of all (``root``), and the proof ``steps``.

    ``leaf`` names the column of record digests. Leaves of a group are ordered by ``order``
    and then by digest, nulls first, so equal records can stand in either order. Groups are
    ordered by their value; records without one are the first group. A group of one record
    has that record's digest. Existing columns named subroot, root or steps are replaced.
    An empty table gives an empty manifest.
    """
    records = records.drop("subroot", "root", "steps")
    leaves = cut_lineage(records.withColumns({"_tree": field(F.col(group)), "_node": F.col(leaf)}))  # reads the records once
    sizes = leaves.groupBy("_tree").agg(F.count("*").alias("_size"))
    placed = number_within(leaves, ["_tree"], [F.col(c) for c in [*order, leaf]], "_place").withColumn("_place", F.col("_place") - 1)
    rounds, subroots = _grow(placed.join(sizes, "_tree"))

    groups = leaves.groupBy("_tree").agg(F.any_value(group).alias("_group"))
    subroots = subroots.select("_tree", F.col("_node").alias("subroot")).join(groups, "_tree")
    subroots = dense_number(subroots, ["_group"], "_place", start=-1)
    top = subroots.select(F.col("_tree").alias("_of"), "subroot", F.lit("").alias("_tree"), "_place",
                          F.lit(groups.count()).alias("_size"), F.col("subroot").alias("_node"))
    top_rounds, root = _grow(top)
    root = root.select("_tree", "_place", F.col("_node").alias("root"), F.array().cast(STEPS).alias("_steps"))
    tops = _descend(top_rounds, root, ["root"]).select(F.col("_of").alias("_tree"), F.lit(0).alias("_place"), "subroot", "root", "_steps")
    return _descend(rounds, tops, ["subroot", "root"]).select(*records.columns, "subroot", "root", F.col("_steps").alias("steps"))


def verified_manifest(docs: DataFrame) -> DataFrame:
    """Check received documents against the manifest of the originals.

    ``docs`` has doc_id, source, lang, n_chars, text and ``received_text``. A document is
    verified if its received form leads to the root with the siblings of the original.
    """
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    digests = docs.select("doc_id", "source", record_digest(*others, F.col("text")).alias("leaf"),
                          record_digest(*others, F.col("received_text")).alias("received"))
    manifest = merkle_manifest(digests, "leaf", "source", ["doc_id"])
    manifest = manifest.withColumn("folded_root", folded(F.col("received"), F.col("steps")))
    return manifest.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("steps")), 256).alias("proof_sha256"),
                           "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
