"""Document operators against brute force on small made-up texts."""

import hashlib
import random
from collections import Counter

import pytest

import corpus_pipeline
from fieldline.llm import decontamination, language_id, line_quality, near_duplicates, sharding, substring_dedup

from .texts import WORD, documents, lower, prose, table


def test_line_quality_counts(spark):
    got = {(r.doc_id, r.text): r for r in line_quality.clean_lines(table(spark)).collect()}
    assert len(got) == len(set(documents()))
    for (_, text), row in got.items():
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        twice = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(5)} if len(words) < 500 else None
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(words), len("".join(words)), len(lines) - len(set(lines)))
        assert row.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
        assert twice is None or row.n_repeat_words == len(twice)
    assert line_quality.clean_lines(table(spark, [])).count() == 0


def test_line_quality_verdicts(spark):
    rng = random.Random(8)
    good, bad = [prose(rng, 40) for _ in range(5)], ["Home | About us | News | Contact | Help", "We use cookies. See our privacy policy."]
    # made-up page furniture: little of it goes with its line, much of it takes the document along
    rows = [(1, "\n".join(good + bad[:1])), (2, "\n".join([good[0][:80] + "."] + bad * 6)), (3, "\n".join(good))]
    got = {r.doc_id: r for r in line_quality.clean_lines(table(spark, rows)).collect()}
    assert (got[1].kept, got[1].clean_text) == (True, "\n".join(good))
    assert (got[2].kept, got[3].kept, got[3].lost) == (False, True, 0.0)


def test_navigation_is_told_at_any_length(spark):
    rng = random.Random(12)
    # made-up menus that end in a full stop, and prose of the same length with three separators
    menus = [" | ".join(prose(rng, 2)[:-1] for _ in range(n)) + "." for n in (5, 60, 400)]
    asides = " · ".join(prose(rng, 60) for _ in range(4))
    assert len(menus[1]) > 300 and len(asides) > 300
    got = {r.doc_id: r for r in line_quality.clean_lines(table(spark, [*enumerate(menus), (9, asides)])).collect()}
    assert [got[i].clean_text for i in (0, 1, 2, 9)] == ["", "", "", asides]
    assert [got[i].kept for i in (1, 2, 9)] == [False, False, True]


def test_verdicts_of_lines_hang_on_no_length(spark):
    rng = random.Random(14)
    good, notice = prose(rng, 60), "All rights reserved."
    # made-up lines: white space and quotes behind the full stop; one phrase in long prose, and phrases all along
    texts = [good + " " * 9, good + "'" * 9 + ")\t", f"{notice} {prose(rng, 60)}", " ".join([notice] * 3), " ".join([notice] * 300)]
    got = {r.doc_id: r.clean_text for r in line_quality.clean_lines(table(spark, enumerate(texts))).collect()}
    assert len(texts[2]) > 300 and [got[i] for i in range(5)] == [*texts[:3], "", ""]


def brute_groups(rows):
    sets, group = [], list(range(len(rows)))
    for _, text in rows:
        words = WORD.findall(lower(text))
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [(i, len(s), min(r[0] for r, h in zip(rows, group) if h == g)) for (i, _), s, g in zip(rows, sets, group)]


@pytest.mark.parametrize("small_node, block", [(2000, 4000), (3, 4)])
def test_near_duplicate_groups(spark, monkeypatch, small_node, block):
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", small_node)  # the second case branches nodes and deals out blocks
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(6)
    base = prose(rng, 200).split(" ")
    copies = [(20_000 + i, " ".join(w if rng.random() > 0.01 else "new" for w in base)) for i in range(12)]
    rows = documents() + copies
    got = near_duplicates.near_duplicate_groups(table(spark, rows)).collect()
    assert sorted(map(tuple, got)) == sorted((*w, w[0] == w[2]) for w in brute_groups(rows))
    assert near_duplicates.near_duplicate_groups(table(spark, [])).count() == 0


@pytest.mark.parametrize("shared", [0, 2])
def test_large_clusters_are_joined_across_blocks(spark, monkeypatch, shared):
    import numpy as np

    monkeypatch.setattr(near_duplicates, "BLOCK", 5)
    monkeypatch.setattr(near_duplicates, "SHARED", shared)
    # one cluster: 30 near copies of one set, 7 of another, a chain that only neighbours link, and two sets alone
    sets = [[*range(100), 1000 + i] for i in range(30)] + [[*range(200, 260), 2000 + i] for i in range(7)]
    sets += [range(300 + 10 * i, 400 + 10 * i) for i in range(12)] + [range(5000, 5010), range(6000, 6010)]
    rows = [(i, bytearray(np.array(sorted(s), np.uint64).tobytes())) for i, s in enumerate(sets)]
    clusters = spark.createDataFrame([(i, 0) for i in range(len(sets))], "member long, label long")
    got = near_duplicates.similar_groups(spark.createDataFrame(rows, "class long, shingles binary"), clusters)
    want = {i: 0 if i < 30 else 30 if i < 37 else 37 for i in range(49)}
    assert {r["class"]: r.group for r in got.collect()} == want


@pytest.mark.parametrize("share_bytes", [1 << 24, 100])
def test_repeated_passages(spark, monkeypatch, share_bytes):
    monkeypatch.setattr(substring_dedup, "SHARE_BYTES", share_bytes)
    seen, want = set(), {}
    for doc, text in sorted(set(documents()), key=lambda r: r[0]):
        places = list(WORD.finditer(text or ""))
        words, gone, cut = [m[0] for m in places], set(), set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        for i in gone:  # a word goes, and so does the space between two that go
            cut |= set(range(places[i].start(), places[i + 1].start() if i + 1 in gone else places[i].end()))
        kept = None if text is None else "".join(c for at, c in enumerate(text) if at not in cut)
        want[doc] = (kept, len(words), len(gone))
    got = substring_dedup.remove_repeats(table(spark)).collect()
    assert len(got) == len(documents()) and {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in got} == want
    assert {r.kept for r in got} == {"mine"} and substring_dedup.remove_repeats(table(spark, [])).count() == 0


def test_removed_passages_leave_the_layout(spark, tmp_path):
    rng = random.Random(13)
    passage, lines = prose(rng, 25), [prose(rng, 8) for _ in range(4)]
    first = f"{lines[0]}\n\n\t{passage}\n  {lines[1]}\n"
    rows = [(1, first), (2, f"{lines[2]}\n\n{passage}\n\t{lines[3]}"), (3, f" {passage}\n")]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = corpus_pipeline.repeated_passages(spark, table(spark, rows).select(*corpus_pipeline.COLUMNS), str(tmp_path)).collect()
    assert {r.doc_id: r.text for r in got} == {1: first, 2: f"{lines[2]}\n\n\n\t{lines[3]}"}
    # digests are of the words that stay, whatever parts them
    want = {1: " ".join(first.split()), 2: f"{lines[2]} {lines[3]}", 3: ""}
    digests = {r.doc_id: r.kept_sha256 for r in substring_dedup.document_repeats(spark, str(tmp_path)).collect()}
    assert digests == {i: hashlib.sha256(text.encode()).hexdigest() for i, text in want.items()}


def test_benchmark_leaks(spark):
    rng = random.Random(9)
    items = [(i, prose(rng, rng.randint(14, 50))) for i in range(8)] + [(8, None), (9, "too short"), (10, "")]
    changed = items[3][1].split(" ")
    changed[0] = "other"
    # made-up leaks: an item inside a text, one with a changed word, one alone in upper case; and half an item
    leaks = [(30_000, f"{prose(rng, 70)} {items[1][1]}\n{prose(rng, 9)}"), (30_001, f"{prose(rng, 5)} {' '.join(changed)}"),
             (30_002, items[5][1].replace("a", "A")), (30_003, " ".join(items[2][1].split(" ")[:len(items[2][1].split(" ")) // 2])),
             (30_004, " Too\nshort "), (30_005, "much too short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_leaks(table(spark, documents() + leaks), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(30_000, 1), (30_001, 3), (30_002, 5), (30_004, 9)}
    assert {r.doc_id: r.first_word for r in got} == {30_000: 70, 30_001: 5, 30_002: 0, 30_004: 0}
    assert decontamination.find_leaks(table(spark), benchmark.limit(0)).count() == 0


def test_shards_are_even_and_gapless_with_a_hot_text(spark):
    from pyspark.sql import functions as F

    rng = random.Random(1)
    rows = [(i, "hot text" * 4 if i % 3 == 0 else prose(rng, 20)) for i in range(3000)] + [(None, None), (None, "")]
    text = F.coalesce("text", F.lit(""))
    split = lambda docs: sharding.split_into_shards(docs, F.xxhash64(text), F.col("doc_id"), F.octet_length(text) + 1, 8)
    got = split(table(spark, rows)).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    sizes = [sum(len((r.text or "").encode()) + 1 for r in got if r.shard == s) for s in range(8)]
    assert max(sizes) - min(sizes) < 600
    for s in range(8):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))
    assert split(table(spark, [])).count() == 0


def test_equal_keys_share_a_shard(spark):
    from pyspark.sql import functions as F

    # 600 keys of 1 to 9 records, a null key, and one key with a third of all records
    rows = [(i, k, 10 + i % 7) for i, k in enumerate(k * 7919 % 100_003 for k in range(600) for _ in range(1 + k % 9))]
    rows += [(10_000 + i, 50_000, 12) for i in range(1500)] + [(None, None, 5)]
    records = spark.createDataFrame(rows, "id long, k long, size long")
    got = sharding.split_into_shards(records, F.col("k"), F.col("id"), F.col("size"), 4).collect()
    assert Counter(tuple(r)[:3] for r in got) == Counter(rows)
    placed = {}
    for r in got:
        placed.setdefault(r.k, set()).add(r.shard)
    assert len(placed.pop(50_000)) > 1 and all(len(s) == 1 for s in placed.values())
    sizes = [sum(r.size for r in got if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) < 2 * 9 * 16
    for s in range(4):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))


def test_languages_of_held_out_texts(spark):
    from pyspark.sql import functions as F

    rng = random.Random(3)
    syllables = {"north": ("sk", "ør", "und", "et"), "south": ("la", "ño", "que", "re")}
    rows = [(i, prose(rng, rng.randint(3, 40), syllables[lang]), lang) for i in range(300) for lang in [rng.choice(["north", "south"])]]
    odd = [(900, None, "north"), (901, "", "south"), (902, "12 !?", "north"), (903, "und skund", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify_languages(docs, F.col("doc_id") % 4 != 2).collect()}
    held = [(i, lang) for i, _, lang in rows if i % 4 == 2]
    assert sum(got[i].lang_pred == lang for i, lang in held) >= 0.97 * len(held)
    assert [(got[i].lang_pred, got[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3 and got[903].lang_pred == "north"
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in language_id.identify_languages(docs, F.lit(False)).collect()} == {"und"}
