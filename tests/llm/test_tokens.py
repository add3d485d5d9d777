"""Token operators against the tokenizer libraries."""

import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fieldline.llm import bpe_codec, token_counts, token_files

from .texts import documents, table


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def odd_strings():
    rng = random.Random(2)
    parts = [*" \n\tabcdeéß.,!'12|<>▁日😀\x1f", "th", "ing", " the", "<|endoftext|>", "  "]
    return ["".join(rng.choices(parts, k=rng.randrange(50))) for _ in range(1500)]


def test_bpe_codec_equals_library_and_round_trips(spark, folder):
    path = f"{folder}/byte_bpe_50k.json"
    library, codec = Tokenizer.from_file(path), bpe_codec.text_codec(path)
    for text in odd_strings():
        packed = codec.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(packed).decode() == text
    rows = bpe_codec.encode_documents(table(spark), path).collect()
    assert sorted((r.doc_id, r.decoded) for r in rows) == sorted((i, t or "") for i, t in documents())
    assert bpe_codec.encode_documents(table(spark, []), path).count() == 0


def test_token_counts_equal_library_for_any_chunk_size(spark, folder, monkeypatch):
    path = f"{folder}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=path)
    for chunk in (1 << 16, 5):
        monkeypatch.setattr(token_counts, "CHUNK", chunk)
        counter = token_counts.text_counter(path)
        assert [counter.count(t) for t in odd_strings()] == [len(library.encode(t)) for t in odd_strings()]
    got = token_counts.count_tokens(table(spark), path, limit=100).collect()
    want = [(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in documents()]
    assert sorted(map(tuple, got)) == sorted((*w, w[2] > 100) for w in want)


def test_packed_ranks():
    ranks = np.array([0, 255, 256, 65535, 65536, (1 << 24) - 1, 1 << 24, (1 << 32) - 1, 7], np.uint32)
    for counts in ([9], [0, 4, 0, 5], [1, 2, 3, 3, 0], [1] * 9, []):
        counts = np.array(counts, np.int64)
        used = ranks[:counts.sum()]
        control, data = token_files.pack_ranks(used, counts)
        assert [len(c) for c in control.to_pylist()] == [-(-n // 4) for n in counts]
        joined = [np.frombuffer(b"".join(column.to_pylist()), np.uint8) for column in (control, data)]
        assert token_files.unpack_ranks(*joined, counts).tolist() == used.tolist()
    assert len(token_files.pack_ranks(ranks, np.array([9]))[1][0].as_py()) == 1 + 1 + 2 + 2 + 3 + 3 + 4 + 4 + 1


def test_word_encoder_equals_library(folder):
    path = f"{folder}/byte_bpe_50k.json"
    library, encoder = Tokenizer.from_file(path), token_files.WordEncoder(path)
    for text, packed in zip(odd_strings(), encoder.encode(odd_strings())):
        assert np.frombuffer(packed, encoder.type).tolist() == library.encode(text, add_special_tokens=False).ids


def test_word_encoder_keeps_few_words(folder):
    path = f"{folder}/byte_bpe_50k.json"
    library, encoder = Tokenizer.from_file(path), token_files.WordEncoder(path)
    encoder.words.limit = 20
    text = " ".join(f"word{i} wörd{i}, {i}" for i in range(99))
    assert np.frombuffer(encoder.encode([text])[0], encoder.type).tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(encoder.words) <= 20


@pytest.mark.parametrize("rows", [None, []])
def test_token_files_hold_every_document_in_order(spark, folder, tmp_path, rows):
    path = f"{folder}/byte_bpe_50k.json"
    token_files.write_token_files(table(spark, rows), path, end_id=2, folder=f"file://{tmp_path}/ids")
    got = sorted(token_files.read_token_files(spark, f"file://{tmp_path}/ids").collect(), key=lambda r: r.start)
    library, start = Tokenizer.from_file(path), 0
    want = sorted(documents() if rows is None else rows, key=lambda r: r[0])
    assert [r.doc_id for r in got] == [i for i, _ in want]
    for row, (_, text) in zip(got, want):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_token_files_are_in_order_by_name(spark, folder, tmp_path):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # so that few documents fill several files
    try:
        token_files.write_token_files(table(spark), f"{folder}/byte_bpe_50k.json", end_id=2, folder=f"file://{tmp_path}/ids")
    finally:
        spark.conf.unset(setting)
    files = sorted((tmp_path / "ids" / "documents").glob("part-*.parquet"))
    ids = [i for file in files for i in pq.read_table(file)["doc_id"].to_pylist()]
    assert len(files) > 2 and ids == sorted(i for i, _ in documents())
