"""Token ids on disk, in a compact binary form that numpy decodes by table lookup.

Ids are replaced by their rank in frequency over the whole corpus, so frequent tokens
have small numbers. A rank takes as many whole bytes as it needs, one to four. The
lengths stand apart from the data, as two bits each in control bytes of four. Decoding
looks up each control byte in a table for its four lengths and then gathers the data.

A written folder holds three tables. The files of ``documents``, taken by name, have the
documents in ascending order of doc_id: part, doc_id, start (ids before the document in its
part), n_tokens, control and data. ``parts`` has the ids before each part, and ``ranks``
the id of each rank.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_folder
from .bpe_codec import byte_characters
from .word_pieces import WordTable, ship_file, tokenizer_file

# white space that the split keeps together
LONG_SPACE = re.compile(r"\s\s(?:\s|$)")
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
SLICE_ROWS = 512  # encoded or packed at once
LENGTHS = np.array([[1 + (control >> 2 * k & 3) for k in range(4)] for control in range(256)], np.uint8)
USED_BYTES = np.array([0, 0x1, 0x101, 0x10101, 0x1010101], "<u4")  # by length: true for each byte of four that a rank takes


def _starts(counts: np.ndarray) -> np.ndarray:
    """Where each of some neighbouring runs begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def _binary(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A binary column whose row i has the bytes from ``starts[i]`` to ``starts[i + 1]``."""
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts.tobytes()), pa.py_buffer(data.tobytes())]).cast(pa.binary())


def _filled(counts: np.ndarray) -> np.ndarray:
    """Which lengths of the documents' control bytes belong to a rank: up to three at the end of each don't."""
    ends, spare = 4 * np.cumsum(-(-counts // 4)), -counts % 4
    filled = np.ones(ends[-1] if len(ends) else 0, bool)
    for k in (1, 2, 3):
        filled[ends[spare >= k] - k] = False
    return filled


def pack_ranks(ranks: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control bytes and data bytes of documents, whose ranks below 2**32 stand end to end."""
    lengths = 1 + (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    controls, filled = _starts(-(-counts // 4)), _filled(counts)
    fours = np.zeros(len(filled), np.uint8)
    fours[filled] = lengths - 1
    control = fours[::4] | fours[1::4] << 2 | fours[2::4] << 4 | fours[3::4] << 6
    data = ranks.astype("<u4").view(np.uint8)[USED_BYTES[lengths].view(bool)]
    return _binary(control, controls), _binary(data, _starts(lengths)[_starts(counts)])


def unpack_ranks(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranks that ``pack_ranks`` packed, from the bytes of its columns."""
    lengths = LENGTHS[control].reshape(-1)[_filled(counts)]
    ranks = np.zeros(4 * len(lengths), np.uint8)
    ranks[USED_BYTES[lengths].view(bool)] = data
    return ranks.view("<u4")


def _bytes(column: pa.Array) -> np.ndarray:
    """All bytes of a binary column without nulls."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Some rows at a time, and their token counts."""
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(first, SLICE_ROWS)
            yield part, part["n_tokens"].to_numpy()


class WordEncoder:
    """Encodes texts with the tokenizers library, each distinct word once.

    A word is what follows a space, or a line break with what follows it. The byte-level
    split cuts there as well, so the words' ids end to end are the text's ids. Only longer
    runs of white space are one piece. Texts that hold them or an added token are encoded
    whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        ids = 1 + max(self.tokenizer.get_vocab().values())
        self.type = np.dtype("<u2" if ids <= 1 << 16 else "<u4")  # short ids halve the copying
        self.packed = [i.to_bytes(self.type.itemsize, "little") for i in range(ids)]
        self.to_characters = {byte: character for character, byte in byte_characters().items()}
        self.space, self.line_break = map(self.to_characters.__getitem__, b" \n")
        self.pieces = WordTable(self._piece)  # a run of letters with or without a space before it, or of punctuation
        self.words = WordTable(self._word)

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.type).tobytes()

    def _piece(self, piece: str) -> bytes:
        if piece.isascii():  # only white space has other characters there
            characters = piece.replace(" ", self.space).replace("\n", self.line_break)
        else:
            characters = piece.encode().decode("latin-1").translate(self.to_characters)
        return b"".join([self.packed[token.id] for token in self.model.tokenize(characters)])

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [self._pack(e.ids) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _word(self, word: str) -> bytes:
        letters = word.rstrip(PUNCTUATION)
        if letters.isalpha():
            ids = self.pieces[" " + letters]
        elif letters[:1] == "\n" and letters[1:].isalpha():
            ids = self.pieces["\n"] + self.pieces[letters[1:]]
        else:
            return self._encode([word if word[:1] == "\n" else " " + word])[0]
        return ids + self.pieces[word[len(letters):]] if len(letters) < len(word) else ids

    def _whole(self, text: str) -> bool:
        """Whether a text can't be taken apart into words."""
        # most texts have no white space but single spaces and line breaks, which is quick to see
        plain = text.replace("\n", "").isprintable() and not any(pair in text for pair in ("  ", " \n", "\n ", "\n\n"))
        return not plain and LONG_SPACE.search(text) is not None or any(token in text for token in self.added)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, in the bytes of ``type``."""
        apart = [[t] if self._whole(t) else t.replace("\n", " \n").split(" ") for t in texts]
        starts = self._encode([words[0] for words in apart])
        return [start + b"".join(map(self.words.__getitem__, words[1:])) for start, words in zip(starts, apart)]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker process and vocabulary file."""
    return WordEncoder(path)


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run has made and no longer needs."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def write_token_files(docs: DataFrame, vocabulary_file: str, end_id: int, folder: str) -> None:
    """Encode ``docs`` (doc_id, text) and write them to the new ``folder``.

    Every document ends with ``end_id``; a null text has that id alone. Null doc_ids come
    first, and rows of equal doc_id are ordered by their text.
    """
    spark = docs.sparkSession
    shipped = ship_file(spark, vocabulary_file)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shipped())
        end = end_id.to_bytes(encoder.type.itemsize, "little")
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                ids = [packed + end for packed in encoder.encode(part["text"].to_pylist())]
                counts = [len(x) // len(end) for x in ids]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["tie"], pa.array(counts, pa.int64()), pa.array(ids, pa.binary())],
                                                 ["doc_id", "tie", "n_tokens", "ids"])

    text = F.coalesce("text", F.lit(""))
    raw = f"{folder}/_ids"
    (docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("tie")).mapInArrow(encode, f"doc_id {kind}, tie long, n_tokens long, ids binary")
     .write.option("compression", "zstd").parquet(raw))
    ids = spark.read.parquet(raw)

    def unpack(column: pa.Array, counts: np.ndarray) -> np.ndarray:
        data = _bytes(column)
        return data.view("<u2" if len(data) == 2 * counts.sum() else "<u4")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1, np.int64)
        for part, counts in _slices(batches):
            seen = np.bincount(unpack(part["ids"], counts))
            if len(seen) > len(table):
                table = np.pad(table, (0, len(seen) - len(table)))
            table[:len(seen)] += seen
        used = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(table[used])], ["id", "n"])

    # one row for each id of the vocabulary
    counts = ids.select("ids", "n_tokens").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    by_rank = counts.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(np.int64)
    ranks = np.zeros(by_rank.max(initial=0) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for part, counts in _slices(batches):
            starts = before + _starts(counts)
            before = starts[-1]
            yield pa.RecordBatch.from_arrays(
                [part["part"], part["doc_id"], pa.array(starts[:-1]), part["n_tokens"], *pack_ranks(ranks[unpack(part["ids"], counts)], counts)],
                ["part", "doc_id", "start", "n_tokens", "control", "data"])

    # sorted last and written at once, so that the files are in order
    ordered = (ids.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
               .select(F.spark_partition_id().alias("part"), "doc_id", "n_tokens", "ids"))
    (ordered.mapInArrow(pack, f"part int, doc_id {kind}, start long, n_tokens long, control binary, data binary")
     .write.option("compression", "zstd").parquet(f"{folder}/documents"))
    parts = spark.read.parquet(f"{folder}/documents").groupBy("part").agg(F.sum("n_tokens").alias("n")).toPandas().sort_values("part")
    parts["before"] = parts["n"].cumsum() - parts["n"]
    for name, rows, schema in (("parts", parts[["part", "before"]].itertuples(index=False), "part long, before long"),
                               ("ranks", enumerate(by_rank), "rank long, id long")):
        spark.createDataFrame([tuple(map(int, row)) for row in rows], schema).coalesce(1).write.parquet(f"{folder}/{name}")
    delete_folder(spark, raw)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ``ids`` (little-endian unsigned 32-bit integers) from written files."""
    files = spark.read.parquet(f"{folder}/documents")
    by_rank = np.array([r.id for r in spark.read.parquet(f"{folder}/ranks").sort("rank").collect()], "<u4")
    before = {r.part: r.before for r in spark.read.parquet(f"{folder}/parts").collect()}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, counts in _slices(batches):
            ids = by_rank[unpack_ranks(_bytes(part["control"]), _bytes(part["data"]), counts)]
            starts = part["start"].to_numpy() + np.array([before[p] for p in part["part"].to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(starts), part["n_tokens"], _binary(ids.view(np.uint8), 4 * _starts(counts))],
                                             ["doc_id", "start", "n_tokens", "ids"])

    kind = files.schema["doc_id"].dataType.simpleString()
    return files.mapInArrow(decode, f"doc_id {kind}, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files, read them back and give each document's place and checksum."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    folder = job_folder(spark, f"token_files_{uuid.uuid4().hex}")
    write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2, folder=folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
