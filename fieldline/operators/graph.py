"""Connected components of links or of shared groups, without materialising pairs.

Links are rewritten round by round until every one points from a member to the smallest
member of its component. Each round has two steps. In the first, a member hands its
smallest neighbour to all larger neighbours; in the second, to all smaller ones. Long
chains shorten by a constant factor each round, so the number of rounds grows with the
logarithm of the longest chain, and the loop runs until nothing changes.

Before each round, every task joins up the links it holds. Links that fit in one task are
done by that alone.

Both steps are aggregates with map-side combining and joins that adaptive execution can
split, so a very large group costs one link a member. Each round is written to the shared
checkpoint folder, so a lost executor never replays the whole iteration.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _hand_on(neighbours: DataFrame) -> DataFrame:
    """``neighbours`` (a, b) with ``m``, the smallest of a and all its b."""
    smallest = neighbours.groupBy("a").agg(F.min("b").alias("m"))
    return neighbours.join(smallest.select("a", F.least("a", "m").alias("m")), "a")


def _join_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each member (a) of some links with the smallest member (b) that they join it to."""
    parent: dict = {}

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            parent.setdefault(a, a)
            parent.setdefault(b, b)
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    yield pd.DataFrame({"a": list(parent), "b": [root(x) for x in parent]})


def link_components(links: DataFrame, a: str = "a", b: str = "b", links_per_task: int = 1_000_000) -> DataFrame:
    """``(member, label)`` of every member that stands in a link; label is the smallest of its component.

    Links with a null end are ignored. A link from a member to itself makes it a component.
    """
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    links = cut_lineage(links)
    before = None
    while True:
        # the sum tells two rounds apart whatever the order of their rows
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        tasks = -(-state[0] // links_per_task)
        if state == before or not tasks:
            return links.select(F.col("a").alias("member"), F.col("b").alias("label"))
        before = state
        links = links.coalesce(tasks).mapInPandas(_join_up, links.schema)
        if tasks == 1:
            return links.select(F.col("a").alias("member"), F.col("b").alias("label"))
        alone = links.where("a = b")
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = _hand_on(both).where("b >= a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = _hand_on(up)
        links = (down.select("a", F.col("m").alias("b")).unionByName(down.select(F.col("b").alias("a"), F.col("m").alias("b")))
                 .unionByName(alone).distinct())
        # a member's link to itself says nothing once it has another
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = cut_lineage(links.join(least, "a").where("a > b or least = a").select("a", "b"))


def components(membership: DataFrame, member: str = "member", group: str = "group") -> DataFrame:
    """``(member, label)`` where label is the smallest member id of its component.

    ``membership`` holds (member, group) rows. Two members are connected when they share
    a group, directly or through a chain; members in no group are absent. Each member of
    a group is linked to the group's smallest, so links grow with the rows, not the pairs.
    """
    rows = membership.select(F.col(member).alias("a"), F.col(group).alias("g")).where("a is not null and g is not null").distinct()
    links = rows.join(rows.groupBy("g").agg(F.min("a").alias("b")), "g")
    return link_components(links).select(F.col("member").alias(member), "label")
