"""Licence labels against a search over lists of words."""

import random
import re

from fieldline.llm import licenses

from .texts import documents, lower, prose, table


def brute_base(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    found = [(i, label) for phrase, label in licenses.BASE_PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split(" "))] == phrase.split(" ")]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found}))


def test_licenses(spark):
    rng = random.Random(2)
    notices = {
        "Released under the MIT License.": "mit",
        "Licensed under the Apache License,\nVersion 2.0": "apache",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "licensed under CC-BY 4.0": "cc-by",
        "Licensed under the GNU Affero General Public License": "agpl,gpl",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that": "bsd",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
        # no licence is named: words too far apart, another order, half a phrase
        "The Apache people have a license": "", "license mit": "", "general public": "", "permission is granted to this person": "",
        "mit license": "", "CC by the way, 4.0 is out": "",
        # a phrase alone, twice, and cut by a word's other characters
        "mit license, MIT-LICENSE": "mit", "emit license": "",
    }
    rows = [(40_000 + i, f"{prose(rng, 30 * (i % 3))}\n{n} {prose(rng, 5)}") for i, n in enumerate(notices)]
    rows += [(50_000 + i, n) for i, n in enumerate(notices)]
    got = licenses.find_licenses(table(spark, documents() + rows)).collect()
    assert len(got) == len(documents() + rows) and {r.kept for r in got} == {"mine"}
    texts = dict(documents() + rows)
    for r in got:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute_base(texts[r.doc_id])
        assert 0 <= r.score <= 1 and (r.score > 0) == (r.labels != "")
    labels = {r.doc_id: r.labels for r in got}
    assert [labels[i] for i, _ in rows] == [*notices.values()] * 2
    assert {labels[i] for i, _ in documents()} == {""}


def test_no_documents(spark):
    assert licenses.find_licenses(table(spark, [])).count() == 0
