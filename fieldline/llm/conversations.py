"""Repair of conversations whose turns are missing, repeated, empty or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Each turn can be kept, given another role or deleted, and empty turns
can be inserted; the cheapest edits win.

What a turn costs depends on its role and fault alone, so a conversation is a string of
symbols. Runs of one symbol are advanced at once: the costs from each state to each other
one form a matrix under (min, +), whose powers of two are kept. The choices are then
unrolled from the first turn on.

Planning takes a few bytes a turn and leaves the texts out. Texts meet their edits in a
sorted stream, so a conversation of any length passes through a task without being held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
START, SYSTEM, USER, ASSISTANT = range(4)  # the last turn so far
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
FOLLOWS = {START: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}  # initials that may come next
FINISH = (0, 2 * INSERT_COST, INSERT_COST, 0)  # cost of inserting what is missing at the end
NEEDED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # turn that an insertion or a new role makes
ROLES = {USER: "user", ASSISTANT: "assistant"}
PIECE = 1 << 16  # turns whose costs are held at once
OUTPUT_ROWS, OUTPUT_CHARS = 10_000, 16 << 20  # of a batch

BLANKS = " \t\n\x0b\x0c\r"
# a turn's symbol is its role's initial (x for other roles): in upper case if the text is cut
# off, and as a digit if the turn has to go
INITIALS, CUT_OFF, GONE = "suax", "SUAX", "0123"
_to_initials = str.maketrans(CUT_OFF + GONE, INITIALS * 2)

PLANS = pa.schema([("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
                   ("truncated", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])
REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("turn", pa.int64()), ("role", pa.string()),
                      ("text", pa.string()), ("edit", pa.string())])
DIGESTS = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of all that can happen to a turn."""
    yield DELETE, DELETE_COST, state
    if symbol not in GONE:
        extra, initial = TRUNCATED_COST if symbol in CUT_OFF else 0, symbol.lower()
        if initial in FOLLOWS[state]:
            yield KEEP, extra, AFTER[initial]
        yield REROLE, REROLE_COST + extra, NEEDED[state]


@lru_cache(maxsize=None)
def _power(symbol: str, exponent: int) -> tuple[tuple[float, ...], ...]:
    """Least costs from state to state over 2 ** exponent turns of one symbol."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return tuple(tuple(min(row[k] + half[k][to] for k in range(4)) for to in range(4)) for row in half)
    rows = []
    for state in range(4):
        row, inserted = [float("inf")] * 4, 0
        for _ in range(4):  # turns can be inserted first
            for _, cost, to in _edits(symbol, state):
                row[to] = min(row[to], inserted + cost)
            state, inserted = NEEDED[state], inserted + INSERT_COST
        rows.append(tuple(row))
    return tuple(rows)


def _before(symbol: str, exponent: int, after: tuple[float, ...]) -> tuple[float, ...]:
    """Costs to the end from in front of 2 ** exponent turns, given those from behind them."""
    return tuple(min(cost + rest for cost, rest in zip(row, after)) for row in _power(symbol, exponent))


@lru_cache(maxsize=4096)
def _choose(symbol: str, state: int, after: tuple[float, ...]) -> tuple[str, int]:
    """The cheapest edits up to and with one turn, first in the alphabet, and the state they lead to."""
    letters, costs = "", _before(symbol, 0, after)
    while True:
        options = [(edit, cost + after[to], to) for edit, cost, to in _edits(symbol, state)]
        options.append((INSERT, INSERT_COST + costs[NEEDED[state]], NEEDED[state]))
        letter, _, state = min(o for o in options if o[1] == costs[state])
        letters += letter
        if letter != INSERT:
            return letters, state


def _unroll(symbol: str, length: int, state: int, after: tuple[float, ...], letters: list[str]) -> int:
    """Append the edits of a run to ``letters``; returns the state they lead to."""
    if length == 1:
        least = min(after)
        letter, state = _choose(symbol, state, tuple(cost - least for cost in after))
        letters.append(letter)
        return state
    exponent = (length - 1).bit_length() - 1
    state = _unroll(symbol, length - (1 << exponent), state, _before(symbol, exponent, after), letters)
    return _unroll(symbol, 1 << exponent, state, after, letters)


def _run_costs(symbols: str, after: tuple[float, ...]) -> list[tuple[str, int, tuple[float, ...]]]:
    """(symbol, length, costs from behind it) of each run, last one first, and the costs from the front."""
    found = []
    for symbol, run in groupby(reversed(symbols)):
        length = sum(1 for _ in run)
        found.append((symbol, length, after))
        for exponent in range(length.bit_length()):
            if length >> exponent & 1:
                after = _before(symbol, exponent, after)
    return [*found, ("", 0, after)]


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones the first in the alphabet."""
    pieces = [symbols[i:i + PIECE] for i in range(0, len(symbols), PIECE)]
    ends = [FINISH]
    for piece in reversed(pieces):
        ends.append(_run_costs(piece, ends[-1])[-1][2])
    letters, state = [], START
    for piece, end in zip(pieces, ends[-2::-1]):
        found = []
        for symbol, length, after in _run_costs(piece, end)[-2::-1]:
            state = _unroll(symbol, length, state, after, found)
        letters.append("".join(found))
    return int(ends[-1][START]), "".join(letters) + INSERT * (FINISH[state] // INSERT_COST)


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    return groupby(rows, key=itemgetter(0))


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of a bounded size; long texts stand in one of the last two columns."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(cell) for cell in row[-2:] if isinstance(cell, str))
        if len(held) == OUTPUT_ROWS or chars > OUTPUT_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _plan(conv_id: int, turns: Iterator[tuple]) -> tuple:
    """The row of ``PLANS`` for one conversation, whose turns come in order."""
    symbols, faults = [], {"blank": 0, "duplicate": 0, "truncated": 0}
    first = last = None
    distinct = 0
    for _, turn, symbol, fault in turns:
        symbols.append(symbol)
        if fault:
            faults[fault] += 1
        if turn is not None and turn != last:
            first, last, distinct = turn if distinct == 0 else first, turn, distinct + 1
    symbols = "".join(symbols)
    illegal = sum(b not in FOLLOWS[AFTER[a]] if a in AFTER else True for a, b in pairwise(symbols.translate(_to_initials)))
    gaps = last - first + 1 - distinct if distinct else 0
    return conv_id, gaps, *faults.values(), illegal, *cheapest_edits(symbols.translate(str.maketrans("123", "000")))


def _repair(conv_id: int, turns: Iterator[tuple]) -> Iterator[tuple]:
    """Rows of ``REPAIRED`` for one conversation: its audit comes first, then its turns in order."""
    audit, place, state = next(turns)[-1], 0, START
    for edit in audit:
        turn, role, text = (None, None, "") if edit == INSERT else next(turns)[1:4]
        if edit == DELETE:
            continue
        state = AFTER[role[0]] if edit == KEEP else NEEDED[state]
        yield conv_id, place, turn, role if edit == KEEP else ROLES[state], text, edit
        place += 1


def _digest(conv_id: int, turns: Iterator[tuple]) -> tuple[int, str]:
    digest, between = hashlib.sha256(), b""
    for _, _, _, role, text, _ in turns:
        digest.update(between + f"{role}:{text}".encode())
        between = b"\n"
    return conv_id, digest.hexdigest()


def _text_key() -> Column:
    return F.md5(F.coalesce("text", F.lit(""))).alias("text_key")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation; ``turns`` has conv_id, turn, role and text.

    Turns are taken in the order of ``turn``, nulls first, then of role and a hash of the
    text. Each turn counts for its first fault: ``blank`` (no text, or white space alone),
    ``duplicate`` (role and text stood earlier) or ``truncated`` (does not end in a full
    stop, question or exclamation mark). ``gaps`` are numbers missing between the first and
    the last turn, ``illegal`` neighbours that can't follow each other. ``audit`` has a
    letter for each edit in order. Other columns are ignored; no turns, no rows.
    """
    ending = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    light = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), _text_key(),
                         (ending == "").alias("empty"), F.right(ending, F.lit(1)).isin(".", "!", "?").alias("ends"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text_key").orderBy("turn")) > 1
    fault = F.when(F.col("empty"), "blank").when(earlier, "duplicate").when(~F.col("ends"), "truncated")
    light = light.withColumn("fault", fault)
    kind = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x")
    symbol = (F.when(F.col("fault") == "truncated", F.upper(kind)).when(F.col("fault").isNotNull(), F.translate(kind, INITIALS, GONE))
              .otherwise(kind))
    ordered = (light.withColumn("symbol", symbol).repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text_key").select("conv_id", "turn", "symbol", "fault"))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_plan(*group) for group in _by_conversation(batches)), PLANS)

    return ordered.mapInArrow(plan, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the repairs that ``plan_repairs`` found for them, numbered by ``place`` from 0.

    ``edit`` tells turns that were kept, inserted or given a role. A conversation's turns lie
    together and in order in one partition.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), "text", F.lit(None).cast("string").alias("audit"), _text_key())
    both = turns.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    ordered = (both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text_key")
               .select("conv_id", "turn", "role", "text", "audit"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((row for group in _by_conversation(batches) for row in _repair(*group)), REPAIRED)

    return ordered.mapInArrow(repair, "conv_id long, place long, turn long, role string, text string, edit string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``plan_repairs`` for every conv_id of ``conversations``, with a digest of the repaired turns.

    ``repaired_sha256`` is that of ``role:text`` of all turns, one a line. A conversation without
    turns has no faults and the digest of an empty text.
    """
    plans = cut_lineage(plan_repairs(turns))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_digest(*group) for group in _by_conversation(batches)), DIGESTS)

    repaired = repaired_turns(turns, plans).mapInArrow(digests, "conv_id long, repaired_sha256 string")
    every = plans.unionByName(repaired, allowMissingColumns=True).unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    counts = [F.coalesce(F.max(c), F.lit(0)).alias(c) for c in PLANS.names[1:-1]]
    return every.groupBy("conv_id").agg(*counts, F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
                                        F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
