"""URL filtering with two character language models.

One variable-order Markov model learns the URLs that the path rules allow, another
those that they block. A URL that no rule decides gets the difference of the two
log-likelihoods per character, held against a threshold calibrated on the decided URLs.

The models are exact counts of n-grams, in tables that grow with the URLs. The probability
of a character after a context blends in the one after the next shorter context, the more
so the rarer the context is. URLs are dealt out in small blocks: a block asks for each of
its n-grams once, so those that all URLs share do not pile up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import lookup
from ..session import cut_lineage

#: host, start of the path, verdict
PATH_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
ORDER = 5  # longest context, in bytes
SYMBOL_BITS = 9  # a symbol is a byte plus one, START or END
START, END = 0, 257
BLEND = 4.0  # weight of the shorter context, in observations
BLOCK = 64  # URLs
BINS = 400  # of the calibration histogram, over scores from -2 to 2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules=PATH_RULES) -> Column:
    """(rule, verdict) of the longest rule that fits the host or a parent domain, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for domain, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):  # the longest is tested first
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_ngrams(urls: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each character to predict, the index of its URL and its n-gram of the highest order.

    An n-gram has its characters from high to low bits, so the low bits are those of lower orders.
    """
    lengths = np.fromiter((len(u) + 1 for u in urls), np.int64, len(urls))
    owner = np.repeat(np.arange(len(urls)), lengths)
    at = np.arange(len(owner)) + ORDER * (owner + 1)
    data = np.frombuffer(b"".join(b"\0" * ORDER + u + b"\0" for u in urls), np.uint8)
    symbols = np.full(len(data), START, np.int64)
    symbols[at] = data[at] + np.int64(1)
    symbols[np.cumsum(lengths + ORDER) - 1] = END
    ngrams = np.zeros(len(at), np.int64)
    for back in range(ORDER + 1):
        ngrams |= symbols[at - back] << SYMBOL_BITS * back
    return owner, ngrams


def _of_order(ngram: str, order: int) -> Column:
    return F.col(ngram).bitwiseAND(F.lit((1 << SYMBOL_BITS * (order + 1)) - 1))


def block_ngrams(urls: DataFrame) -> DataFrame:
    """block, ngram and its count in each model (n0, n1), for ``urls``: block, url, model (0, 1 or -1) and n, how often it stands."""
    def count(table: pa.Table) -> pa.Table:
        owner, ngrams = url_ngrams(table["url"].cast(pa.binary()).to_pylist())
        model, n = table["model"].to_numpy()[owner], table["n"].to_numpy()[owner]
        found, where = np.unique(ngrams, return_inverse=True)
        sums = [np.bincount(where, n * (model == which), len(found)).astype(np.int64) for which in (0, 1)]
        return pa.table([np.full(len(found), table["block"][0].as_py()), found, *sums], ["block", "ngram", "n0", "n1"])

    return urls.groupBy("block").applyInArrow(count, "block long, ngram long, n0 long, n1 long")


def count_ngrams(found: DataFrame) -> DataFrame:
    """order, ngram, its count in each model (n0, n1) and that of its context (of0, of1)."""
    orders = F.array(*(F.struct(F.lit(k).alias("order"), _of_order("ngram", k).alias("ngram")) for k in range(ORDER + 1)))
    counts = found.select("n0", "n1", F.inline(orders)).groupBy("order", "ngram").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    counts = counts.withColumn("context", F.shiftright("ngram", SYMBOL_BITS))
    contexts = counts.groupBy("order", "context").agg(F.sum("n0").alias("of0"), F.sum("n1").alias("of1"))
    return counts.join(contexts, ["order", "context"]).drop("context")


def ngram_scores(counts: DataFrame) -> DataFrame:
    """ngram of the highest order and the log-likelihood of its last character under model 1 less that under model 0.

    ``free`` is for URLs in neither model. ``own0`` and ``own1`` are for those counted in
    one: there one occurrence is left out.
    """
    chances = None
    for order in range(ORDER + 1):
        rows = counts.where(F.col("order") == order)
        if order:
            rows = rows.withColumn("shorter", _of_order("ngram", order - 1)).join(chances, "shorter")

        def chance(model: int, own: int) -> Column:
            name = f"p{model}{own}"
            shorter = F.col(name) if order else F.lit(1 / END)  # any byte or the end
            left = lambda n: F.greatest(F.col(f"{n}{model}") - own, F.lit(0))
            return ((left("n") + BLEND * shorter) / (left("of") + BLEND)).alias(name)

        chances = rows.select(F.col("ngram").alias("shorter"), *(chance(model, own) for model in (0, 1) for own in (0, 1)))
    return chances.select(F.col("shorter").alias("ngram"), (F.log("p10") - F.log("p00")).alias("free"),
                          (F.log("p10") - F.log("p01")).alias("own0"), (F.log("p11") - F.log("p00")).alias("own1"))


def score_urls(urls: DataFrame) -> DataFrame:
    """url, model, n and score of distinct ``urls``: url, model (0, 1 or -1) and n, how often it stands.

    The score is the log-likelihood per character under model 1 less that under model 0.
    A URL's own characters do not count in its model.
    """
    urls = cut_lineage(urls)
    urls = urls.withColumn("block", F.pmod(F.xxhash64("url"), F.lit(urls.count() // BLOCK + 1)))
    found = cut_lineage(block_ngrams(urls))
    scores = found.select("block", "ngram").join(ngram_scores(cut_lineage(count_ngrams(found))), "ngram")

    def score(table: pa.Table, values: pa.Table) -> pa.Table:
        owner, ngrams = url_ngrams(table["url"].cast(pa.binary()).to_pylist())
        known = values["ngram"].to_numpy()
        order = np.argsort(known)
        at = order[np.searchsorted(known, ngrams, sorter=order)]
        each = np.stack([values[c].to_numpy() for c in ("free", "own0", "own1")])[table["model"].to_numpy()[owner] + 1, at]
        mean = np.bincount(owner, each, table.num_rows) / np.bincount(owner, minlength=table.num_rows)
        return table.select(["url", "model", "n"]).append_column("score", pa.array(mean))

    return urls.groupBy("block").cogroup(scores.groupBy("block")).applyInArrow(score, "url string, model int, n long, score double")


def calibrated_threshold(scored: DataFrame) -> float:
    """The score that best parts the URLs of the two models, each model counting the same.

    ``scored`` has ``model``, ``score`` and ``n``, how often the URL stands. With URLs of one
    model only, or none: 0.
    """
    bins = F.floor((F.least(F.greatest("score", F.lit(-2.0)), F.lit(1.999)) + 2) * (BINS / 4)).cast("int")
    counts = np.zeros((2, BINS))
    for model, at, n in scored.groupBy("model", bins.alias("bin")).agg(F.sum("n")).collect():  # 2 * BINS rows at most
        counts[model, at] = n
    if not counts.sum(axis=1).all():
        return 0.0
    below = np.cumsum(counts / counts.sum(axis=1, keepdims=True), axis=1)
    wrong = below[1] + 1 - below[0]  # allowed URLs under the threshold, blocked ones over it
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    return float((best[len(best) // 2] + 1) * 4 / BINS - 2)


def filter_urls(pages: DataFrame, rules=PATH_RULES) -> DataFrame:
    """``pages`` (with ``url``) plus host, path, rule, verdict and score.

    A URL that a rule decides keeps the rule's verdict. A null URL has no characters, so
    its score is null and it is blocked.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "score")
    host, path = url_parts(F.col("url"))
    parted = pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})
    parted = parted.withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    model = F.when(F.col("_rule.verdict") == "allow", 1).when(F.col("_rule.verdict") == "block", 0)
    urls = parted.where("url is not null").groupBy("url", F.coalesce(model, F.lit(-1)).alias("model")).agg(F.count("*").alias("n"))
    scores = cut_lineage(score_urls(urls))
    threshold = calibrated_threshold(scores.where("model >= 0"))
    salt = [c for c, kind in pages.dtypes if "map<" not in kind]  # maps have no hash
    scored = lookup(parted, scores.select(F.col("url").alias("_url"), "score"), "url", "_url", salt)
    judged = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return (scored.withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce(F.col("_rule.verdict"), judged)})
            .drop("_rule"))


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on every page's URL."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
