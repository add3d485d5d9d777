"""URL rules and the language-model verdict."""

import math
import random
from collections import Counter

import pytest

from fieldline.llm.url_filter import BLEND, ORDER, filter_urls


def test_parts_rules_and_learned_verdicts(spark):
    rng = random.Random(2)
    # made-up sites: the rules block one path style, which the models then meet on hosts without a rule
    urls = [f"https://site{rng.randrange(50)}.com/{rng.choice(['fr', 'de'])}/{rng.randrange(999)}" for _ in range(400)]
    free = [f"https://site{rng.randrange(50)}.net/{lang}/{rng.randrange(999)}" for lang in ("fr", "de") * 20]
    odd = {"http://A.Example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
           "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
           "x://org/en": ("org", "/en", "org/", "allow"), "http://notorg/": ("notorg", "/", None, None),
           "http://x.org?a/b": ("x.org", "", None, None), "no scheme": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, "block")}
    pages = spark.createDataFrame([(u, "taken") for u in [*urls, *free, *odd, None]], "url string, host string")
    rows = filter_urls(pages).collect()
    assert len(rows) == len(urls) + len(free) + len(odd) + 1
    got = {r.url: r for r in rows}
    for url, (host, path, rule, verdict) in odd.items():
        assert (got[url].host, got[url].path, got[url].rule) == (host, path, rule)
        assert got[url].verdict in ([verdict] if verdict else ["allow", "block"])
    right = [got[u].verdict == ("allow" if "/fr/" in u else "block") for u in free]
    assert sum(right) >= 0.95 * len(right)


def test_scores_rest_on_exact_counts_of_many_ngrams(spark):
    rng = random.Random(5)
    # made-up paths of random letters: more different n-grams than a table of fixed size keeps apart
    path = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=60))
    urls = [f"http://{rng.choice(['a.com/fr', 'a.com/de', 'a.net'])}/{path()}" for _ in range(6000)]
    urls += urls[:50]
    symbols = lambda u: ["start"] * ORDER + list(u) + ["end"]
    counts = {"/fr/": Counter(), "/de/": Counter()}
    for u in urls:
        for part in counts:
            if f"a.com{part}" in u:
                s = symbols(u)
                for at in range(ORDER, len(s)):
                    for order in range(ORDER + 1):
                        counts[part][tuple(s[at - order:at + 1])] += 1
                        counts[part][order, tuple(s[at - order:at])] += 1

    def likelihood(u, part):
        s, total, own = symbols(u), 0.0, f"a.com{part}" in u
        for at in range(ORDER, len(s)):
            chance = 1 / 257
            for order in range(ORDER + 1):
                seen, hits = counts[part][order, tuple(s[at - order:at])], counts[part][tuple(s[at - order:at + 1])]
                chance = (max(hits - own, 0) + BLEND * chance) / (max(seen - own, 0) + BLEND)
            total += math.log(chance)
        return total / (len(s) - ORDER)

    got = filter_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    assert Counter(r.url for r in got) == Counter(urls)
    for row in got[::20]:
        assert row.score == pytest.approx(likelihood(row.url, "/fr/") - likelihood(row.url, "/de/"), abs=1e-9)


def test_without_rows(spark):
    assert filter_urls(spark.createDataFrame([], "url string")).count() == 0
