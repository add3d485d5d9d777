"""Connected components against a brute-force union-find."""

import os
import random

from fieldline.operators.graph import components, link_components
from fieldline.plans import masterdata


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for x in list(parent):
        comps.setdefault(find(x), []).append(x)
    return {x: (min(m), len(m)) for m in comps.values() for x in m}


def test_components_on_random_groups(spark):
    rng = random.Random(7)
    # made-up membership: members in groups, some groups large, some singletons
    rows = [(f"m{rng.randrange(300):03d}", f"g{rng.randrange(120)}") for _ in range(500)]
    got = {r.member: r.label for r in components(spark.createDataFrame(rows, "member string, group string")).collect()}
    by_group = {}
    for m, g in rows:
        by_group.setdefault(g, []).append(m)
    pairs = [(ms[0], m) for ms in by_group.values() for m in ms]
    want = union_find(pairs)
    assert got == {m: lab for m, (lab, _) in want.items()}


def test_duplicate_clusters_match_candidate_pairs(spark):
    for name in ("sf0.01", "odd"):
        root = os.path.join(os.environ["TEST_DATA_DIR"], name)
        pairs = [(r.store_id_a, r.store_id_b) for r in masterdata.duplicate_store_candidates(spark, root).collect()]
        got = {r.store_id: (r.cluster_id, r.size) for r in masterdata.duplicate_store_clusters(spark, root).collect()}
        assert got == union_find(pairs)


def test_long_chains_stay_one_component(spark):
    n = 700
    # made-up chains: one of 700 members in random order of ids, one of two, and a member alone
    names = random.Random(3).sample(range(n), n)
    rows = [(names[i + k], f"g{i}") for i in range(n - 1) for k in (0, 1)] + [(n + 1, "p"), (n + 2, "p"), (n + 5, "q"), (None, "q")]
    got = {r.member: r.label for r in components(spark.createDataFrame(rows, "member long, group string")).collect()}
    assert got == {**dict.fromkeys(range(n), 0), n + 1: n + 1, n + 2: n + 1, n + 5: n + 5}


def test_links_spread_over_tasks_meet(spark):
    rng = random.Random(5)
    # made-up links: random ones, a chain, and a member linked to itself
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(140)] + [(i, i + 1) for i in range(400, 480)] + [(999, 999)]
    links = spark.createDataFrame(pairs, "a long, b long").repartition(8)
    got = {r.member: r.label for r in link_components(links, links_per_task=40).collect()}
    assert got == {m: label for m, (label, _) in union_find(pairs).items()}
