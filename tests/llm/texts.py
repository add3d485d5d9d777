"""Made-up documents for the tests: words from a small seeded vocabulary, copies, and odd rows."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, kept string"


def prose(rng, n, syllables=("ta", "ri", "mo", "vel", "sun", "dor", "ka", "é", "lin", "Per")):
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)]
    return " ".join(w + ("." if rng.random() < 0.1 else "") for w in words) + "."


def documents():
    """(doc_id, text) with near copies, a shared passage and odd rows."""
    rng = random.Random(4)
    texts = [prose(rng, rng.randint(5, 120)) for _ in range(40)]
    passage = prose(rng, 60)
    for i in range(0, 20, 4):
        words = texts[i].split(" ")
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))  # a near copy
        texts.append(texts[i])  # an exact copy
        texts.append(f"{prose(rng, 30)}\n{passage} {prose(rng, 30)}")
    texts += [None, None, "", " \n\t ", "one", "one two", "One TWO", "a b c d e f g h i j k", "<|endoftext|> in  a text ",
              "▁ \x1f😀 日本語\x0b\x0c x", "same same " * 40, "ab\n" * 30, prose(rng, 6000), "#|* & $" * 9]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    return rows + rows[:2]  # two rows stand twice


def table(spark, rows=None):
    """The documents as a DataFrame, with columns named like ones that operators add."""
    rows = documents() if rows is None else rows
    return spark.createDataFrame([(i, t, "xx", None, None, 7, "mine") for i, t in rows], SCHEMA).repartition(3)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
