"""Splitting whole texts into words and hashing them, on Arrow buffers.

A word is a run of characters other than space and the control characters tab
to carriage return. ``A-Z`` are folded to lower case. All work is vectorised
over the UTF-8 bytes of many texts at once, in slices of bounded size, so a
task's memory does not depend on how many rows a batch holds (only on its
longest single text).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93


class Words(NamedTuple):
    """Words of consecutive texts: text ``i`` owns ``bounds[i]:bounds[i + 1]``."""

    first: int  # row of the first text within the column
    hashes: np.ndarray  # uint64
    bounds: np.ndarray
    starts: np.ndarray  # byte positions in ``data``
    ends: np.ndarray
    data: np.ndarray  # UTF-8 bytes
    offsets: np.ndarray  # byte bounds of the texts
    prefixes: tuple[np.ndarray, ...]  # hashes of each word's first bytes, for every length asked for


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys, so that any of them can select a bucket."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _codes() -> np.ndarray:
    """A fixed random 64-bit value for each byte, equal for upper and lower A-Z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes[65:91] = codes[97:123]
    return codes


def column_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of a string column, in slices of about
    ``SLICE_BYTES``. NULL texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        end = min(end, len(column))
        yield row, raw[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def split_words(
    columns: Iterator[pa.Array], letters_only: bool = False, prefixes: tuple[int, ...] = ()
) -> Iterator[tuple[int, Words]]:
    """(column number, words) for every slice of the given string columns. With
    ``letters_only``, ASCII characters other than letters and digits also end a
    word. A word no longer than a prefix length is its own prefix."""
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    if letters_only:
        space[:128] = [not chr(i).isalnum() for i in range(128)]
    codes, inverse_base = _codes(), pow(_BASE, -1, 1 << 64)
    up = down = np.zeros(0, np.uint64)
    for number, column in enumerate(columns):
        for first, data, offsets in column_slices(column):
            if len(data) > len(up):
                up, down = _powers(_BASE, len(data)), _powers(inverse_base, len(data))
            inside = np.zeros(len(data) + 2, bool)
            inside[1:-1] = ~space[data]
            edge = np.zeros(len(data) + 1, bool)
            edge[offsets] = True  # between texts every word ends
            starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
            ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(codes[data] * up[:len(data)], out=sums[1:])
            before, back = sums[starts], down[starts]
            hashes = mix((sums[ends] - before) * back)
            short = tuple(mix((sums[np.minimum(ends, starts + n)] - before) * back) for n in prefixes)
            yield number, Words(first, hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets, short)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within each text, and the bounds
    of each text's runs. A text of fewer words has one run of all its words;
    an empty text has none."""
    n = np.diff(bounds)
    kept = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    out_bounds = np.concatenate([[0], np.cumsum(kept)])
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    row = np.repeat(np.arange(len(n)), kept)
    at = np.arange(out_bounds[-1]) - out_bounds[row] + bounds[:-1][row]
    total = np.zeros(len(at), np.uint64)
    last = bounds[1:][row]
    weight = 1
    for j in range(size):
        word = padded[at + j] if n.min(initial=size) >= size else np.where(at + j < last, padded[at + j], np.uint64(0))
        total += word * np.uint64(weight)
        weight = weight * _STEP % (1 << 64)
    return mix(total), out_bounds


class Lookup:
    """Positions of 64-bit keys in a sorted table. A bitmap spares most absent keys the search."""

    def __init__(self, table: np.ndarray):
        self.table = np.asarray(table, np.uint64)
        self.shift = np.uint64(64 - max(16, min(26, int(len(self.table)).bit_length() + 4)))
        self.seen = np.zeros(1 << (64 - int(self.shift)), bool)
        self.seen[self.table >> self.shift] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(positions in ``keys`` that are in the table, where they are in it)."""
        at = np.flatnonzero(self.seen[keys >> self.shift])
        where = np.searchsorted(self.table, keys[at])
        where[where == len(self.table)] = 0
        there = self.table[where] == keys[at] if len(self.table) else np.zeros(0, bool)
        return at[there], where[there]
