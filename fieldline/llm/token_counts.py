"""Token counts of documents from a vocabulary compiled to a finite-state transducer.

Merging the best-ranked pair again and again gives, for each beginning of a word, a last
token that depends only on the few characters still open to a merge. These open endings
are the states of a deterministic transducer over characters. Each transition carries
the change in the number of tokens. States are compiled when a word first reaches them.

No token spans the border between a character and a following space, so the transducer
is back in its first state there. The map of a chunk of text, from the state before it to
the state and count after it, is therefore known but for the word pieces at its two ends,
and maps compose associatively. A long text is cut at any place and its chunks composed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .word_pieces import WordTable, ship_file, tokenizer_file

SPACE = "▁"  # stands for a space in the vocabulary
CHUNK = 1 << 16  # characters
MOST_STATES = 200_000
SPACED_WORD = re.compile(" +[^ ]*")


class Transducer:
    """Token counts of words, for a vocabulary of pieces with scores (higher merges first)."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.open = {piece[:k] for piece in scores for k in range(1, len(piece))}
        self.follows = WordTable(lambda pair: self.merge(pair[0] + pair[1]) == list(pair))
        self._restart()

    def merge(self, text: str) -> list[str]:
        """The definition: join the neighbours whose union scores best, the leftmost first."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores),
                       default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _restart(self) -> None:
        # an ending: characters still open to a merge, the token before them, tokens up to there less those up to here
        start = (("", None, 0),)
        self.states, self.ids, self.next = [start], {start: 0}, [{}]

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        if char not in self.scores:  # written as its bytes, which merge with nothing
            change, endings = len(char.encode()), (("", None, 0),)
        else:
            for text, before, count in self.states[state]:
                token = text + char
                if token in self.scores and (before is None or self.follows[before, token]):
                    change = count + 1
                    break
            endings = (*((text + char, before, count - change) for text, before, count in self.states[state]
                         if text + char in self.open), ("", token, 0))
        if endings not in self.ids:
            self.ids[endings] = len(self.states)
            self.states.append(endings)
            self.next.append({})
        self.next[state][char] = step = (self.ids[endings], change)
        return step

    def count(self, word: str) -> int:
        if len(self.states) > MOST_STATES:
            self._restart()
        state = total = 0
        for char in word:
            state, change = self.next[state].get(char) or self._compile(state, char)
            total += change
        return total


class ChunkMap(NamedTuple):
    """What a chunk does to the count: text up to its first word border, tokens between, text from its last."""

    head: str
    tokens: int | None  # None: no border inside
    tail: str


class TextCounter:
    """Token counts of whole texts."""

    def __init__(self, scores: dict[str, float]):
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError("a piece holds a space after another character, so words can't be counted apart")
        transducer = Transducer(scores)
        # a word is kept without its first space
        self.words = WordTable(lambda word: transducer.count(SPACE + word.replace(" ", SPACE)))

    def chunk_map(self, chunk: str) -> ChunkMap:
        if "  " in chunk:
            first = re.search("(?<=[^ ]) ", chunk)
            if not first:
                return ChunkMap(chunk, None, "")
            parts = [chunk[:first.start()], *(x[1:] for x in SPACED_WORD.findall(chunk, first.start()))]
        else:
            parts = chunk.split(" ")
            if parts[0] == "" and len(parts) > 1:  # a space at the start may belong to earlier ones
                parts[:2] = [" " + parts[1]]
            if len(parts) == 1:
                return ChunkMap(chunk, None, "")
        return ChunkMap(parts[0], sum(map(self.words.__getitem__, parts[1:-1])), " " + parts[-1])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.tokens is None and b.tokens is None:
            return self.chunk_map(a.head + b.head)
        if a.tokens is None:
            start = self.chunk_map(a.head + b.head)
            return b._replace(head=start.head) if start.tokens is None else ChunkMap(
                start.head, start.tokens + self.words[start.tail[1:]] + b.tokens, b.tail)
        middle = self.chunk_map(a.tail + b.head)
        if b.tokens is None:
            return a._replace(tail=middle.head) if middle.tokens is None else ChunkMap(
                a.head, a.tokens + self.words[middle.head[1:]] + middle.tokens, middle.tail)
        between = self.words[middle.head[1:]]
        if middle.tokens is not None:
            between += middle.tokens + self.words[middle.tail[1:]]
        return ChunkMap(a.head, a.tokens + between + b.tokens, b.tail)

    def count(self, text: str) -> int:
        if not text:
            return 0
        text = " " + text.replace(SPACE, " ")  # the vocabulary counts a text as if a space stood before it
        whole = reduce(self.compose, (self.chunk_map(text[i:i + CHUNK]) for i in range(0, len(text), CHUNK)))
        return self.words[whole.head[1:]] + (0 if whole.tokens is None else whole.tokens + self.words[whole.tail[1:]])


@lru_cache(maxsize=2)
def text_counter(model_file: str) -> TextCounter:
    """One counter for each worker process and vocabulary file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    plain = (i for i in range(model.get_piece_size())
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)))
    return TextCounter({model.id_to_piece(i): model.get_score(i) for i in plain})


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) for each row of ``docs``.

    ``model_file`` is a sentencepiece BPE vocabulary with byte fallback and no
    normalisation. A null text counts as an empty one: no bytes, no tokens.
    """
    shipped = ship_file(docs.sparkSession, model_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = text_counter(shipped())
        for batch in batches:
            tokens = pa.array([counter.count(t.as_py()) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], tokens], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
               .mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document under the 32,000-piece vocabulary."""
    return count_tokens(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file("piece_bpe_32k.model"))
