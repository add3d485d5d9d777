"""Groups of near-identical documents: a set similarity join along chosen paths.

A document is its set of five-word shingles; equal sets are one class from the start.
Two classes are linked when their sets have a Jaccard similarity of 0.75 or more.

1. Every class has a signature of minwise tokens; two classes agree on each with a chance
   equal to their similarity. It enters one node of each of ``TREES`` independent trees,
   named by one of its tokens.
2. A node with few classes is compared exhaustively by signature. From a larger one each
   class goes on to ``BRANCHES`` child nodes, named by further tokens that the node
   chooses. So unlike classes part and like ones meet again. A node that is still large
   at the last level holds only classes that agreed all the way.
3. Classes that look alike form clusters, with one chain of pairs for each node and never
   all pairs. Within a cluster, whole shingle sets are compared: exact links. A large
   cluster is dealt out in blocks that have a few classes in common, which joins near copies
   of one text across blocks. Only what is still apart then meets the rest of its cluster.

A pair at the threshold is missed with a chance of about one in a hundred thousand, and
less the more alike it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import link_components
from ..session import cut_lineage
from .shingles import hash_words, mix, text_slices, window_hashes

WIDTH = 5
SIMILARITY = 0.75
TOKENS = 128  # of a signature
TREES = 12
BRANCHES = 2
LEVELS = 4
SMALL_NODE = 2000  # classes compared exhaustively
ALIKE = 0.56  # share of equal tokens, five deviations under the threshold
BLOCK = 4000  # classes of a cluster compared at once
SHARED = 16  # classes that all blocks of a large cluster have in common
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each text of a binary column. A text of one to four words is one shingle."""
    for _, data, offsets in text_slices(column):
        words = hash_words(data, offsets, fold_case=True)
        shingles = window_hashes(words.hashes, WIDTH)
        for first, last in zip(words.bounds, words.bounds[1:]):
            if last - first >= WIDTH:
                yield np.unique(shingles[first:last - WIDTH + 1])
            else:
                yield window_hashes(words.hashes[first:last], last - first)[:1] if last > first else np.array([], np.uint64)


def _class_of(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minwise tokens of a non-empty set, 32 bits each."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 2048):
        np.minimum(least, np.multiply.outer(_FACTORS, shingles[start:start + 2048]).min(axis=1), out=least)
    return (mix(least) >> np.uint64(32)).astype(np.uint32)


def classify(docs: DataFrame) -> DataFrame:
    """row, doc_id, n_shingles, class (null for an empty set) and signature (binary) of each row."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes, signatures = [], [], []
            for shingles in shingle_sets(batch["text"]):
                sizes.append(len(shingles))
                classes.append(_class_of(shingles) if len(shingles) else None)
                signatures.append(signature(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                                              pa.array(signatures, pa.binary())], ["row", "doc_id", "n_shingles", "class", "signature"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    return docs.select("row", "doc_id", text).mapInArrow(sketch, f"row long, doc_id {kind}, n_shingles long, class long, signature binary")


def _class_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """class and shingles of each text."""
    for batch in batches:
        sets = {_class_of(shingles): shingles.tobytes() for shingles in shingle_sets(batch["text"])}
        yield pa.RecordBatch.from_arrays([pa.array([*sets], pa.int64()), pa.array([*sets.values()], pa.binary())], ["class", "shingles"])


def _tokens(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, TOKENS)


def _enter_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = _tokens(batch["signature"])[:, :TREES].astype(np.uint64)
        nodes = mix(tokens + (np.arange(1, TREES + 1, dtype=np.uint64) << np.uint64(40)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes.reshape(-1).view(np.int64)),
                                          pa.array(np.repeat(batch["class"].to_numpy(), TREES))], ["node", "class"])


def _branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, nodes = _tokens(batch["signature"]), batch["node"].to_numpy().view(np.uint64)
        children = []
        for k in range(1, BRANCHES + 1):
            chosen = (mix(nodes + np.uint64(k)) % np.uint64(TOKENS)).astype(np.int64)  # the same for all in the node
            children.append(mix(mix(nodes ^ chosen.astype(np.uint64)) + tokens[np.arange(len(nodes)), chosen]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(children).view(np.int64)),
                                          pa.array(np.tile(batch["class"].to_numpy(), BRANCHES))], ["node", "class"])


def in_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of rows with an equal ``key``, from batches sorted by it."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        keys = rows[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        for first, last in zip(cuts, cuts[1:]):
            yield rows.slice(first, last - first)
        rest = rows.slice(cuts[-1])
    if rest is not None and rest.num_rows:
        yield rest


def _joined(n: int, neighbours: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join every connected group of 0 to n - 1: each member to the one that reached it.

    ``neighbours`` gives the linked ones among the members not reached yet.
    """
    links = []
    waiting = np.arange(n)
    while len(waiting):
        reached = [waiting[0]]
        waiting = waiting[1:]
        while reached and len(waiting):
            one = reached.pop()
            new = neighbours(one, waiting)
            links += [(one, x) for x in new]
            reached += new.tolist()
            waiting = np.setdiff1d(waiting, new, assume_unique=True)
    return links


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for node in in_groups(batches, "node"):
        tokens = np.frombuffer(b"".join(node["sketch"].to_pylist()), np.uint8).reshape(-1, TOKENS)
        classes = node["class"].to_numpy()
        links = _joined(len(classes), lambda one, others: others[(tokens[others] == tokens[one]).mean(axis=1) >= ALIKE])
        if links:
            a, b = zip(*links)
            yield pa.RecordBatch.from_arrays([pa.array(classes[list(a)]), pa.array(classes[list(b)])], ["a", "b"])


def _low_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = _tokens(batch["signature"]).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([batch["node"], batch["class"], pa.array([r.tobytes() for r in rows], pa.binary())],
                                         ["node", "class", "sketch"])


def similar_classes(classes: DataFrame) -> DataFrame:
    """Links (a, b) that join all classes (class, signature) that look alike."""
    members = classes.mapInArrow(_enter_trees, "node long, class long")
    found = None
    for level in range(1, LEVELS + 1):
        sizes = members.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
        shared = cut_lineage(members.join(sizes, "node"))
        small = shared.where(F.col("n") <= SMALL_NODE).join(classes, "class").select("node", "class", "signature")
        links = (small.mapInArrow(_low_bytes, "node long, class long, sketch binary")
                 .repartition("node").sortWithinPartitions("node").mapInArrow(_alike, "a long, b long"))
        large = shared.where(F.col("n") > SMALL_NODE)
        if level == LEVELS:
            first = large.groupBy("node").agg(F.min("class").alias("a"))
            links = links.unionByName(large.join(first, "node").select("a", F.col("class").alias("b")))
        found = links if found is None else found.unionByName(links)
        if level == LEVELS or large.isEmpty():
            return found
        members = large.join(classes, "class").select("node", "class", "signature").mapInArrow(_branch, "node long, class long")


def _exact_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join the classes of each cluster with similar shingle sets."""
    for cluster in in_groups(batches, "part"):
        classes = cluster["class"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in cluster["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        starts = np.concatenate([[0], np.cumsum(sizes)])
        values, ids = np.unique(np.concatenate(sets), return_inverse=True)
        marked = np.zeros(len(values), np.int32)

        def similar(one: int, others: np.ndarray) -> np.ndarray:
            others = others[(sizes[others] * SIMILARITY <= sizes[one]) & (sizes[one] * SIMILARITY <= sizes[others])]
            if not len(others):
                return others
            marked[ids[starts[one]:starts[one + 1]]] = 1
            if 2 * len(others) > len(sets):
                common = np.add.reduceat(marked[ids], starts[:-1])[others]
            else:
                common = np.array([marked[ids[starts[o]:starts[o + 1]]].sum() for o in others])
            marked[ids[starts[one]:starts[one + 1]]] = 0
            return others[100 * common >= round(100 * SIMILARITY) * (sizes[one] + sizes[others] - common)]

        links = _joined(len(classes), similar)
        if links:
            a, b = zip(*links)
            yield pa.RecordBatch.from_arrays([pa.array(classes[list(a)]), pa.array(classes[list(b)])], ["a", "b"])


def _linked(sets: DataFrame, parts: DataFrame) -> DataFrame:
    """Exact links between the classes (class, part) of each part."""
    return (sets.join(parts, "class").repartition("part").sortWithinPartitions("part")
            .mapInArrow(_exact_links, "a long, b long"))


def _first_parts(clusters: DataFrame) -> DataFrame:
    """class, label, blocks and part: each cluster as one part, or as blocks that have about ``SHARED`` classes in common."""
    sizes = clusters.groupBy("label").agg(F.count("*").alias("n"))
    members = clusters.join(sizes, "label").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    shared = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("member", F.lit("shared")), F.col("n")) < SHARED)
    own = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    dealt = F.when(shared, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    return (members.select(F.col("member").alias("class"), "label", "blocks", F.explode(dealt).alias("block"))
            .select("class", "label", "blocks", F.xxhash64("label", "block").alias("part")))


def _second_parts(members: DataFrame, groups: DataFrame) -> DataFrame:
    """class and part, so that all ``members`` (class, label) of a cluster meet that ``groups`` (class, group) leave apart.

    Classes of one large group are never brought together again. So a cluster costs its
    size times what lies outside its largest group, and nothing if that is all of it.
    """
    placed = members.join(groups, "class", "left").withColumn("group", F.coalesce("group", "class"))
    sizes = placed.groupBy("label", "group").agg(F.count("*").alias("n"))
    small = F.col("n") < BLOCK
    clusters = sizes.groupBy("label").agg(F.count("*").alias("groups"), F.max(F.struct("n", "group"))["group"].alias("largest"),
                                          F.sum(F.when(small, F.col("n"))).alias("rest")).where("groups > 1")
    # a large group has packs of its own; the small ones share packs, whose owner is null
    packs = F.ceil(F.when(small, F.col("rest")).otherwise(F.col("n")) / BLOCK)
    packed = (placed.join(sizes.join(clusters, "label"), ["label", "group"])
              .select("class", "label", "largest", F.when(~small, F.col("group")).alias("owner"), F.pmod(F.xxhash64("class"), packs).alias("pack"))
              .withColumn("pack", F.xxhash64("label", F.col("owner").isNull(), "owner", "pack")))
    packed = cut_lineage(packed)
    every = packed.select("label", "largest", "owner", "pack").distinct()
    outside = every.where(~F.col("owner").eqNullSafe(F.col("largest"))).select("label", F.col("owner").alias("other"), F.col("pack").alias("with"))
    pairs = every.join(outside, "label").where("owner is null or other is null or owner != other")
    ends = pairs.select(F.xxhash64(F.least("pack", "with"), F.greatest("pack", "with")).alias("part"), F.explode(F.array("pack", "with")).alias("pack"))
    return packed.select("class", "pack").join(ends.distinct(), "pack").select("class", "part")


def similar_groups(sets: DataFrame, clusters: DataFrame) -> DataFrame:
    """(class, group) of all classes with an exact link; ``sets`` has the shingles of each class in ``clusters``."""
    parts = cut_lineage(_first_parts(clusters))
    links = cut_lineage(_linked(sets, parts.select("class", "part")))
    groups = link_components(links).select(F.col("member").alias("class"), F.col("label").alias("group"))
    large = parts.where("blocks > 1").select("class", "label").distinct()
    if large.isEmpty():
        return groups
    more = _linked(sets, _second_parts(large, groups))
    return link_components(links.unionByName(more)).select(F.col("member").alias("class"), F.col("label").alias("group"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links reach; kept marks the row that has it.
    A text without words has an empty set and is linked with nothing. Rows without a
    doc_id take part, and are kept only if their whole group has none.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    rows = cut_lineage(classify(docs))
    classes = cut_lineage(rows.where("class is not null").groupBy("class")
                          .agg(F.min("signature").alias("signature"), F.min("row").alias("row")))
    clusters = cut_lineage(link_components(similar_classes(classes.select("class", "signature"))))

    # whole sets are made for one row of each class in a cluster
    wanted = classes.join(clusters.select(F.col("member").alias("class")), "class", "left_semi").select("row")
    texts = docs.join(wanted, "row", "left_semi").select(F.col("text").cast("binary").alias("text"))
    sets = cut_lineage(texts.mapInArrow(_class_sets, "class long, shingles binary").dropDuplicates(["class"]))
    groups = similar_groups(sets, clusters)

    thin = rows.select("doc_id", "n_shingles", "class")
    firsts = thin.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first"))
    firsts = firsts.join(groups, "class", "left").withColumn("group", F.coalesce("group", "class"))
    smallest = firsts.groupBy("group").agg(F.min("first").alias("component"))
    labelled = thin.join(firsts.join(smallest, "group").select("class", "component"), "class", "left")
    component = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component"))
    return labelled.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))
