"""Licence notices in documents, found through a positional index of their rarest words.

Each template notice names phrases that it can't do without, and is indexed by the words of
them that fewest documents hold. A document's words are looked up there; two or more that
stand as far apart as in the template mark a place where the notice may stand. Its label
counts if the phrases are found there word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shingles import hash_words, text_slices

# label, a notice of the licence, and the phrases in it that must be there
NOTICES = [
    ("agpl", "licensed under the gnu affero general public license", ["affero general public license"]),
    ("agpl", "under the terms of the gnu affero general public license as published by the free software foundation",
     ["affero general public license"]),
    ("apache", "licensed under the apache license version 2 0", ["apache license"]),
    ("apache", "you may not use this file except in compliance with the license", ["except in compliance with the license"]),
    ("bsd", "released under the bsd license", ["bsd license"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
            "following conditions are met", ["redistribution and use in source and binary forms", "are permitted provided that"]),
    ("cc-by", "licensed under cc by 4 0", ["cc by 4 0"]),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", ["creative commons attribution 4 0"]),
    ("cc-by-nc", "licensed under cc by nc 4 0", ["cc by nc"]),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
     ["creative commons attribution noncommercial"]),
    ("cc-by-sa", "licensed under cc by sa 4 0", ["cc by sa"]),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license",
     ["creative commons attribution sharealike"]),
    ("cc0", "released under cc0 1 0 universal", ["cc0 1 0"]),
    ("gpl", "this work is licensed under the gnu general public license version 3", ["gnu general public license"]),
    ("gpl", "under the terms of the gnu general public license as published by the free software foundation",
     ["gnu general public license"]),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
     ["permission to use copy modify", "with or without fee is hereby granted"]),
    ("lgpl", "licensed under the gnu lesser general public license", ["lesser general public license"]),
    ("mit", "released under the mit license", ["mit license"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files", ["permission is hereby granted free of charge", "obtaining a copy of this software"]),
    ("mpl", "subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
    ("unlicense", "this is free and unencumbered software released into the public domain", ["free and unencumbered software"]),
]
# phrases that count wherever they stand
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
RARE_WORDS = 4  # of each notice in the index
AGREEING = 2  # of them that must stand as far apart as in the notice

# ASCII letters are folded to lower case; bytes that are no part of a word become spaces
_FOLD = np.full(256, ord(" "), np.uint8)
for _byte in [*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]:
    _FOLD[_byte] = _byte
_FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def _hashes(words: list[str]) -> np.ndarray:
    data = " ".join(words).encode()
    return hash_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]), fold_case=False).hashes


class _Vocabulary:
    """Numbers of the words of all notices and phrases, told by their hashes."""

    def __init__(self):
        texts = [notice for _, notice, _ in NOTICES] + [p for _, _, phrases in NOTICES for p in phrases] + list(BASE_PHRASES)
        words = sorted({word for text in texts for word in text.split(" ")})
        hashes = _hashes(words)
        order = np.argsort(hashes)
        self.words = [words[i] for i in order]
        self.number = {word: i for i, word in enumerate(self.words)}
        self._hashes = hashes[order]
        self._likely = np.zeros(1 << 16, bool)
        self._likely[hashes >> np.uint64(48)] = True

    def ids(self, text: str) -> np.ndarray:
        return np.array([self.number[word] for word in text.split(" ")])

    def read(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word of some texts, -1 if it is in no notice, and where each text begins."""
        words = hash_words(_FOLD[data], offsets, fold_case=False)
        ids = np.full(len(words.hashes), -1, np.int16)
        at = np.flatnonzero(self._likely[words.hashes >> np.uint64(48)])
        found = np.minimum(np.searchsorted(self._hashes, words.hashes[at]), len(self._hashes) - 1)
        known = self._hashes[found] == words.hashes[at]
        ids[at[known]] = found[known]
        return ids, words.bounds


class _Notice(NamedTuple):
    label: str
    words: np.ndarray
    weights: np.ndarray  # of the words; they add up to 1
    rare: np.ndarray  # places of the indexed words
    phrases: list[tuple[int, np.ndarray]]  # place and words of each phrase


def _places(ids: np.ndarray, phrase: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``starts`` begin the phrase; ``ends`` are the ends of their texts."""
    fits = (starts >= 0) & (starts + len(phrase) <= ends)
    for k, word in enumerate(phrase):
        fits[fits] = ids[starts[fits] + k] == word
    return fits


def _index(vocabulary: _Vocabulary, weight: dict[int, float]) -> list[_Notice]:
    notices = []
    for label, text, phrases in NOTICES:
        words = vocabulary.ids(text)
        weights = np.array([weight[w] for w in words])
        at = [f" {text} ".index(f" {phrase} ") for phrase in phrases]
        found = [(text[:start].count(" "), vocabulary.ids(phrase)) for start, phrase in zip(at, phrases)]
        # words of the phrases, as those stand wherever the notice counts
        required = np.concatenate([np.arange(place, place + len(phrase)) for place, phrase in found])
        rare = required[np.lexsort((required, -weights[required]))][:RARE_WORDS]
        notices.append(_Notice(label, words, weights / weights.sum(), rare, found))
    return notices


def _find_notice(notice: _Notice, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts that hold the notice, and the share of its weight that stands in place there."""
    # each rare word votes for the place where the notice would start
    found = [np.flatnonzero(ids == notice.words[place]) for place in notice.rare]
    owners = np.searchsorted(bounds, np.concatenate(found), side="right") - 1
    starts = np.concatenate([at - place for at, place in zip(found, notice.rare)])
    (owners, starts), agreeing = np.unique(np.stack([owners, starts]), axis=1, return_counts=True)
    enough = agreeing >= AGREEING
    owners, starts = owners[enough], starts[enough]
    for place, phrase in notice.phrases:
        there = _places(ids, phrase, starts + place, bounds[owners + 1]) & (starts + place >= bounds[owners])
        owners, starts = owners[there], starts[there]
    share = np.zeros(len(starts))
    for place, (word, weight) in enumerate(zip(notice.words, notice.weights)):
        at = starts + place
        inside = (at >= bounds[owners]) & (at < bounds[owners + 1])
        share[inside] += weight * (ids[at[inside]] == word)
    return owners, share


def _word_weights(texts: DataFrame, vocabulary: _Vocabulary) -> dict[int, float]:
    """Inverse document frequency of each word of the notices, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary.words) + 1, np.int64)  # the last one counts the texts
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"]):
                ids, bounds = vocabulary.read(data, offsets)
                at = np.flatnonzero(ids >= 0)
                owners = np.searchsorted(bounds, at, side="right") - 1
                total += np.bincount(np.unique(owners * len(total) + ids[at]) % len(total), minlength=len(total))
                total[-1] += len(offsets) - 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])

    # one row a word of the notices
    counts = {r.word: r.n for r in texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    n_texts = counts.get(len(vocabulary.words), 0)
    return {w: float(np.log((2 + n_texts) / (1 + counts.get(w, 0)))) for w in range(len(vocabulary.words))}


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licence labels of each document; the result has the columns of ``docs`` but ``text``.

    Words are runs of letters and digits (ASCII ones in lower case, and all other characters
    beyond ASCII). Added are ``n_words``; ``n_base``, the places of a base phrase, with
    ``first_word`` and ``last_word``, the least and greatest word where one starts (null
    without one); ``base_labels``; ``labels``, which has those of notices too; and ``score``,
    the greatest share of a notice's weight that stands in place, 1 for a base phrase. Labels
    are sorted and parted by commas. A null text is taken as an empty one. Existing columns
    with the names added here are replaced; repeated rows stay.
    """
    vocabulary = _Vocabulary()
    added = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    names = [part.split(" ")[0] for part in added.split(", ")]
    docs = docs.drop(*names)
    others = [c for c in docs.columns if c != "text"]
    text: Column = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    notices = _index(vocabulary, _word_weights(docs.select(text), vocabulary))
    phrases = [(label, vocabulary.ids(phrase)) for phrase, label in BASE_PHRASES.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            n_words, n_base, score = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n)
            first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
            base, labels = [set() for _ in range(n)], [set() for _ in range(n)]
            for row, data, offsets in text_slices(batch["text"]):
                ids, bounds = vocabulary.read(data, offsets)
                n_words[row:row + len(bounds) - 1] = np.diff(bounds)
                for label, phrase in phrases:
                    starts = np.flatnonzero(ids == phrase[0])
                    owners = np.searchsorted(bounds, starts, side="right") - 1
                    there = _places(ids, phrase, starts, bounds[owners + 1])
                    owners, starts = owners[there], starts[there] - bounds[owners[there]]
                    np.add.at(n_base, row + owners, 1)
                    np.minimum.at(first, row + owners, starts)
                    np.maximum.at(last, row + owners, starts)
                    for owner in set(owners.tolist()):
                        base[row + owner].add(label)
                for notice in notices:
                    owners, share = _find_notice(notice, ids, bounds)
                    np.maximum.at(score, row + owners, share)
                    for owner in set(owners.tolist()):
                        labels[row + owner].add(notice.label)
            found = n_base > 0
            columns = [pa.array(n_words), pa.array(n_base), pa.array(first, mask=~found), pa.array(last, mask=~found),
                       pa.array([",".join(sorted(b)) for b in base]), pa.array([",".join(sorted(b | m)) for b, m in zip(base, labels)]),
                       pa.array(np.where(found, 1.0, np.minimum(score, 1.0)))]
            yield pa.RecordBatch.from_arrays([batch["row"], *columns], ["row", *names])

    row = F.struct(F.lit(True).alias("_row"), *others).alias("row")
    schema = docs.select(row).schema
    for part in added.split(", "):
        schema = schema.add(*part.split(" "))
    found = docs.select(row, text).mapInArrow(scan, schema)
    return found.select(*[F.col("row").getField(c).alias(c) for c in others], *names)


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that the documents name."""
    return find_licenses(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
