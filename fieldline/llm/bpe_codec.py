"""Byte-pair encoding in linear time by backtracking, and decoding by an offset table.

An encoding is right when each two neighbouring tokens are what merging gives for their
joined bytes. The encoder walks through a word, takes the longest token that starts at
each place (all matches come from one Aho-Corasick pass) and checks it against the token
before it in a table of compatible pairs. If they don't fit it tries the next shorter
token, and if none fits it steps back. Places found dead are not tried twice, so the
work stays linear in the length.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .word_pieces import WordTable, ship_file, tokenizer_file

#: How the byte-level vocabulary cuts a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# a space followed by white space does not start a word of its own
JOINED_SPACES = regex.compile(r" \s|\s $")


def byte_characters() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PairEncoder:
    """Encodes words of bytes, given as str of one character a byte."""

    def __init__(self, ids: dict[str, int], merges: list[tuple[str, str]]):
        self.ids = ids
        self.texts = {i: text for text, i in ids.items()}
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.matches = ahocorasick.Automaton()
        for text, i in ids.items():
            self.matches.add_word(text, (len(text), i))
        self.matches.make_automaton()
        self.shorter = WordTable(self._shorter, limit=len(ids) + 1)
        self.compatible = WordTable(self._compatible, limit=2_000_000)

    def merge(self, text: str) -> list[str]:
        """The definition: join the neighbours of the best rank, the leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _shorter(self, token: int) -> int | None:
        text = self.texts[token]
        return next((self.ids[text[:k]] for k in range(len(text) - 1, 0, -1) if text[:k] in self.ids), None)

    def _compatible(self, pair: tuple[int, int]) -> bool:
        a, b = self.texts[pair[0]], self.texts[pair[1]]
        return self.merge(a + b) == [a, b]

    def encode(self, word: str) -> list[int]:
        # most words need no step back: the longest matches, end to end, fit as they are
        tokens = [token for _, (_, token) in self.matches.iter_long(word)]
        if all(map(self.compatible.__getitem__, zip(tokens, tokens[1:]))):
            return tokens
        longest: list = [None] * (len(word) + 1)
        for end, (length, token) in self.matches.iter(word):
            start = end + 1 - length
            if longest[start] is None or length > longest[start][0]:
                longest[start] = (length, token)
        dead = set()
        tokens = []
        at, token = 0, longest[0] and longest[0][1]
        while at < len(word):
            while token is not None:
                end = at + len(self.texts[token])
                if end not in dead and (not tokens or self.compatible[tokens[-1], token]):
                    break
                token = self.shorter[token]
            if token is None:  # nothing fits from here
                dead.add(at)
                token = tokens.pop()
                at -= len(self.texts[token])
            else:
                tokens.append(token)
                at = end
                token = longest[at] and longest[at][1]
        return tokens


class TextCodec:
    """Whole texts to token ids, as little-endian unsigned 32-bit integers, and back."""

    def __init__(self, vocabulary: dict):
        model = vocabulary["model"]
        to_byte = {c: chr(b) for c, b in byte_characters().items()}
        plain = lambda token: "".join(map(to_byte.__getitem__, token))
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.encoder = PairEncoder({plain(t): i for t, i in model["vocab"].items()}, [(plain(a), plain(b)) for a, b in pairs])
        self.special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        texts = {i: t.encode("latin-1") for i, t in self.encoder.texts.items()} | {i: t.encode() for t, i in self.special.items()}
        lengths = np.array([len(texts.get(i, b"")) for i in range(max(texts) + 1)], np.int64)
        self.lengths, self.offsets = lengths, np.cumsum(lengths) - lengths
        self.bytes = np.frombuffer(b"".join(texts.get(i, b"") for i in range(len(lengths))), np.uint8)
        self.after_space = WordTable(lambda word: self._pack(" " + word))

    def _pack(self, text: str) -> bytes:
        """Ids of a text in which every cut is known."""
        ids, at = [], 0
        for found in [*self.special_pattern.finditer(text), None]:
            for word in SPLIT.findall(text, at, found.start() if found else len(text)):
                ids += self.encoder.encode(word.encode().decode("latin-1"))
            if found:
                ids.append(self.special[found[0]])
                at = found.end()
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if JOINED_SPACES.search(text):
            return self._pack(text)
        first, *rest = text.split(" ")
        return self._pack(first) + b"".join(map(self.after_space.__getitem__, rest))

    def decode(self, packed: bytes) -> bytes:
        ids = np.frombuffer(packed, "<u4")
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        within = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)
        return self.bytes[np.repeat(self.offsets[ids], lengths) + within].tobytes()


@lru_cache(maxsize=2)
def text_codec(path: str) -> TextCodec:
    """One codec for each worker process and vocabulary file."""
    with open(path, encoding="utf-8") as file:
        return TextCodec(json.load(file))


def encode_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """doc_id, ``token_ids`` (binary, little-endian unsigned 32-bit integers) and ``decoded`` text.

    ``vocabulary_file`` is a byte-level BPE vocabulary in JSON. Special tokens written in
    a text become their ids. A null text counts as an empty one: no ids, empty text.
    """
    shipped = ship_file(docs.sparkSession, vocabulary_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = text_codec(shipped())
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                packed = [codec.encode(t.as_py()) for t in part["text"]]
                texts = [codec.decode(p) for p in packed]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(packed, pa.binary()), pa.array(texts, pa.binary())],
                                                 ["doc_id", "token_ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    coded = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .mapInArrow(encode, f"doc_id {kind}, token_ids binary, decoded binary"))
    return coded.withColumn("decoded", F.decode("decoded", "UTF-8"))


def document_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Number of tokens and digests of ids and decoded text of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    coded = encode_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
