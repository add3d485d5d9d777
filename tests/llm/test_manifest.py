"""The dataset manifest against trees built node by node."""

import hashlib
import random

from pyspark.sql import functions as F

from fieldline.llm import manifest

SCHEMA = "id long, team string, value string, steps string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    """Root of the nodes, and each one's siblings on the way there."""
    nodes, leaves = list(nodes), [[i] for i in range(len(nodes))]
    proofs = [""] * len(nodes)
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in leaves[k]:
                    proofs[leaf] += "".join(nodes[j] for j in run if j != k)
        nodes, leaves = [sha(*[nodes[k] for k in run]) for run in runs], [sum((leaves[k] for k in run), []) for run in runs]
    return nodes[0], proofs


def check(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    table = table.withColumn("leaf", manifest.record_digest(F.col("id"), F.col("team"), F.col("value")))
    got = manifest.merkle_manifest(table, "leaf", "team", ["id"])
    got = got.select("id", "leaf", "subroot", "root", manifest.siblings(F.col("steps")), manifest.folded(F.col("leaf"), F.col("steps"))).collect()
    teams = {}
    for i, team, value, _ in rows:
        teams.setdefault(team, []).append((i is not None, i or 0, sha(field(i), field(team), field(value)), i))
    order = sorted(teams, key=lambda t: (t is not None, (t or "").encode()))
    subtrees = {t: tree([leaf for _, _, leaf, _ in sorted(teams[t], key=lambda r: r[:3])]) for t in order}
    root, above = tree([subtrees[t][0] for t in order])
    want = [(i, leaf, subtrees[t][0], root, proof + top, root) for t, top in zip(order, above)
            for (_, _, leaf, i), proof in zip(sorted(teams[t], key=lambda r: r[:3]), subtrees[t][1])]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_manifest_with_odd_rows(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "é", "z", None, "-", ""]), rng.choice(["x", None, "", "1:x", "日本"]), "mine") for i in range(60)]
    check(spark, rows + rows[:4] + [(None, "a", None, None), (None, None, None, None), (99, "alone", "x", None)])


def test_one_record_is_its_own_root(spark):
    check(spark, [(1, None, "x", None)])


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA).withColumn("leaf", F.lit("x"))
    assert manifest.merkle_manifest(empty, "leaf", "team", ["id"]).count() == 0


def test_large_group_spans_blocks(spark, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 2)  # blocks of nine records, so that groups take several rounds
    monkeypatch.setattr(manifest, "BLOCK", 9)
    check(spark, [(i, "hot" if i % 3 else str(i % 7), "v", None) for i in range(150)])
