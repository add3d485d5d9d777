"""Conversation repair against a plain search over single turns; all chat turns are made up for the test."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from fieldline.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
INSERTABLE = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def brute_repair(turns):
    """(cost, letters, lines) of the cheapest repair of [(role, text, fault)]."""

    @lru_cache(maxsize=None)
    def best(i, last, inserted):
        found = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        if inserted < 3:
            cost, letters, lines = best(i, INSERTABLE[last][0], inserted + 1)
            found.append((cost + 3, "I" + letters, (INSERTABLE[last] + ":",) + lines))
        if i < len(turns):
            role, text, fault = turns[i]
            cost, letters, lines = best(i + 1, last, 0)
            found.append((cost + 4, "D" + letters, lines))
            if fault not in ("blank", "duplicate"):
                more, first = 3 * (fault == "truncated"), (role or "")[:1]
                for edit, price, name in [("K", 0, role), ("R", 3, "user"), ("R", 3, "assistant")]:
                    if last + (name or "")[:1] in ("s", "u", "su", "ua", "au") and (edit == "R" or first):
                        cost, letters, lines = best(i + 1, name[0], 0)
                        found.append((cost + price + more, edit + letters, (f"{name}:{text}",) + lines))
        return min(found, default=(10 ** 9, "", ()))

    return best(0, "", 0)


def brute_report(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", hashlib.md5((r[2] or "").encode()).hexdigest()))
    seen, turns, numbers = set(), [], {t for t, _, _ in rows if t is not None}
    for _, role, text in rows:
        body = re.sub(r"[\x20\x09-\x0D]+\Z", "", text or "")
        fault = "blank" if not body else "duplicate" if (role or "", text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.add((role or "", text))
        turns.append((role or "", text, fault))
    initials = [role[:1] for role, _, _ in turns]
    cost, audit, lines = brute_repair(tuple(turns))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[sum(f == fault for _, _, f in turns) for fault in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("piece", [1 << 16, 2])
def test_repairs_are_cheapest(spark, monkeypatch, piece):
    monkeypatch.setattr(conversations, "PIECE", piece)
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "and then", "", None, " \n", "Cut off. \x0b\n", "so. ", "é?"]
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", None, "", "User"]
    chats = {i: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"Turn {k}.")
                 for k in range(rng.randint(1, 9))] for i in range(300)}
    chats[500] = [(k, "user", f"Again {k}.") for k in range(37)]  # long runs of one role
    chats[501] = [(k, "ua"[k // 20 % 2] + "x", f"cut {k}") for k in range(90)]
    rows = [(i, *turn, "mine") for i, chat in chats.items() for turn in chat]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    ids = spark.createDataFrame([(i,) for i in [*chats, 900, 900]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(table, ids).collect()}
    assert got == {i: brute_report(chat) for i, chat in chats.items()} | {900: (0,) * 6 + ("", hashlib.sha256(b"").hexdigest())}


def test_repaired_turns_alternate(spark):
    rows = [(1, 4, "assistant", "Good."), (1, 2, "user", "How is it?"), (1, 3, "user", "Tell me."), (None, 1, "system", "Be kind.")]
    table = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    plans = conversations.plan_repairs(table)
    got = sorted(map(tuple, conversations.repaired_turns(table, plans).collect()), key=str)
    assert got == [(1, 0, 2, "user", "How is it?", "K"), (1, 1, None, "assistant", "", "I"), (1, 2, 3, "user", "Tell me.", "K"),
                   (1, 3, 4, "assistant", "Good.", "K")]
    assert {r.audit for r in plans.collect()} == {"D", "KIKK"}


def test_no_turns(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert conversations.repair_report(table, table).count() == 0
