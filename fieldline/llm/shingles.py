"""Hashes of words and word windows for many texts at once, in numpy.

Words are runs of bytes other than ASCII white space (space, tab to carriage return). A
word's 64-bit hash is a sum over its bytes of random table values times powers of an odd
number, so running sums over a whole batch give all of them without a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20)
_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _VALUES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_SLICE_BYTES = 1 << 20
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 2 * _SLICE_BYTES), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ x >> np.uint64(32)


class Words(NamedTuple):
    """Words of some texts one after another; text i has words ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray  # in bytes, from the start of the first text
    ends: np.ndarray


def hash_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool) -> Words:
    """Words of the texts whose UTF-8 bytes ``data`` holds from ``offsets[i]`` to ``offsets[i + 1]``.

    ``fold_case`` takes A to Z as a to z.
    """
    solid = ~_BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid & (np.concatenate([[True], ~solid[:-1]])[:len(data)] | edge[:-1]))
    ends = np.flatnonzero(solid & (np.concatenate([~solid[1:], [True]])[:len(data)] | edge[1:])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _VALUES)[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    back = _powers_of(pow(_BASE, -1, 1 << 64), len(data) + 1)
    return Words(mix((sums[ends] - sums[starts]) * back[starts]), np.searchsorted(starts, offsets), starts, ends)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each ``width`` neighbouring words; mind that windows may span two texts."""
    n = max(len(words) - width + 1, 0)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(0xA0761D6478BD642F) + words[k:k + n]
    return mix(total)


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of rows of a binary column, of about a megabyte each.

    A longer text is a run of its own. The column must have no nulls.
    """
    column = column.cast(pa.large_binary())
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + _SLICE_BYTES, side="right")) - 1)
        yield first, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last
