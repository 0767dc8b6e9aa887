"""Periodic runs: stretches of a text in which the same words come again and again.

A run of period ``p`` repeats its first ``p`` words at least once more.  It holds
some block of a power of two of words, at a multiple of its size, that occurs
again exactly one period later.  So for every such block the occurrences in the
window behind it are looked up:

* the positions of a block are a range of the suffix array;
* a wavelet tree over that array gives the next position in the range;
* positions closer than half a block form a progression, which is stepped over
  as a whole.

The distances are the candidate periods.  Each is extended to both sides as far
as words one period apart are equal, which proves or refutes the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from trackshape.llm import words

MIN_WORDS = 12
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class _WaveletTree:
    """The smallest value from some number on within a range of an array that holds 0 .. n-1 in any order."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(max(1, int(len(values)).bit_length()) - 1, -1, -1):
            high = (values >> bit & 1).astype(bool)
            zeros = np.zeros(len(values) + 1, np.int64)
            np.cumsum(~high, out=zeros[1:])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~high], values[high]])

    def successor(self, lo: np.ndarray, hi: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value of at least ``least`` at the places ``lo .. hi - 1``, or -1."""
        smaller, a, b = np.zeros(len(lo), np.int64), lo, hi
        for bit, zeros in self.levels:
            high, za, zb = (least >> bit & 1).astype(bool), zeros[a], zeros[b]
            smaller += np.where(high, zb - za, 0)
            a, b = np.where(high, zeros[-1] + a - za, za), np.where(high, zeros[-1] + b - zb, zb)
        found = (smaller < hi - lo) & (least >> len(self.levels) == 0)
        value, a, b = np.zeros(len(lo), np.int64), lo, hi
        for bit, zeros in self.levels:
            za, zb = zeros[a], zeros[b]
            high = smaller >= zb - za
            smaller -= np.where(high, zb - za, 0)
            value |= high.astype(np.int64) << bit
            a, b = np.where(high, zeros[-1] + a - za, za), np.where(high, zeros[-1] + b - zb, zb)
        return np.where(found, value, -1)


class _Words:
    """The word hashes of several texts, one after another."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray):
        self.hash, self.bounds = words.RangeHash(hashes), bounds
        self.begin, self.end = (np.repeat(x, np.diff(bounds)) for x in (bounds[:-1], bounds[1:]))

    def _reach(self, most: np.ndarray, same) -> np.ndarray:
        reach = np.zeros(len(most), np.int64)
        for bit in range(int(most.max(initial=0)).bit_length() - 1, -1, -1):
            longer = np.minimum(reach + (1 << bit), most)
            reach = np.where(same(longer), longer, reach)
        return reach

    def ahead(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many words from ``x`` on equal those from ``y`` on, in the text of both; ``x < y``."""
        return self._reach(self.end[y] - y, lambda n: self.hash(x, x + n) == self.hash(y, y + n))

    def behind(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many words before ``x`` equal those before ``y``."""
        return self._reach(x - self.begin[x], lambda n: self.hash(x - n, x) == self.hash(y - n, y))


def _blocks(symbols: np.ndarray, longest: int, min_words: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """The suffix array, and per block size the blocks that occur again, with their range in that array.

    Suffixes are sorted by doubling, no deeper than the largest block needs.
    """
    rank, size, found = symbols, 1, []
    while True:
        counts = np.bincount(rank)
        if 4 * size > (min_words + 1) // 2:
            i = np.arange(0, len(rank), size)
            i = i[counts[rank[i]] > 1]
            lo = (np.cumsum(counts) - counts)[rank[i]]
            found.append((size, i, lo, lo + counts[rank[i]]))
        if len(counts) == len(rank) or 4 * size - 1 > max(longest // 2, min_words):
            return np.argsort(rank, kind="stable"), found
        after = np.zeros(len(rank), np.int64)
        after[:-size] = rank[size:] + 1
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
        size *= 2


def _candidates(text: _Words, tree: _WaveletTree, size: int, i: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of ``size`` words and their candidate periods, of less than four times the size."""
    far, at = 4 * size - 2, i
    while len(i):
        y = tree.successor(lo, hi, at + 1)
        near = (y >= 0) & (y - i <= far) & (y + size <= text.end[i])
        i, lo, hi, at, y = (x[near] for x in (i, lo, hi, at, y))
        yield i, y - i
        close = np.flatnonzero(2 * (y - at) <= size)
        if len(close):
            # The block has period d.  Its copies d apart lie in one stretch of that period, the block itself in another or the same.
            k, x, d = i[close], at[close], (y - at)[close]
            start, end = x - text.behind(x, x + d), x + d + text.ahead(x, x + d)
            own_start, own_end = k - text.behind(k, k + d), k + d + text.ahead(k, k + d)
            steps = (end - size - x) // d
            other = start != own_start
            # Apart from each other, two stretches only agree further where their ends meet.
            for q in (end - own_end, start - own_start):
                fits = other & (q > 0) & (q <= far)
                yield k[fits], q[fits]
            # Stretches that touch are a run at every step.
            n = np.where(other & (own_end >= start), np.minimum(steps, (far - x + k) // d), 0)
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + 1
            yield np.repeat(k, n), np.repeat(x - k, n) + step * np.repeat(d, n)
            y[close] = x + steps * d
        at = y


def find_runs(hashes: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, ...]:
    """First word, number of words and period of every run of the texts whose words begin at ``bounds``."""
    nothing = np.zeros(0, np.int64)
    if len(hashes) < 2:
        return nothing, nothing, nothing
    text = _Words(hashes, bounds)
    array, blocks = _blocks(np.unique(hashes, return_inverse=True)[1], int(np.diff(bounds).max()), min_words)
    tree = _WaveletTree(array)
    found = [c for block in blocks for c in _candidates(text, tree, *block)]
    i, period = np.unique(np.concatenate([np.stack(c) for c in found] or [np.zeros((2, 0), np.int64)], axis=1), axis=1)
    start, end = i - text.behind(i, i + period), i + period + text.ahead(i, i + period)
    runs = np.stack([start, end, period])[:, end - start >= np.maximum(min_words, 2 * period)]
    start, end, period = np.unique(runs, axis=1)
    # A multiple of the period gives the same stretch again.
    least = np.ones(len(start), bool)
    least[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[least], end[least], period[least]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def periodic_runs(text: Column | str, min_words: int = MIN_WORDS) -> Column:
    """The runs of each text: an array of ``struct<start, length, period>``, in words from 0, by start and period.

    Words are separated by ASCII white space and compared exactly.  A run has at
    least ``min_words`` words and two periods, its period is the smallest, and no
    neighbouring word continues it.  Null, empty and short texts have no runs.
    """

    @F.arrow_udf("array<struct<start:bigint,length:bigint,period:bigint>>")
    def runs(texts: pa.Array) -> pa.Array:
        columns, sizes = [], [np.zeros(1, np.int64)]
        for block in words.blocks(texts, fold_case=False):
            start, length, period = find_runs(block.hashes(), block.bounds, min_words)
            row = np.searchsorted(block.bounds, start, "right") - 1
            columns.append(np.stack([start - block.bounds[row], length, period]))
            sizes.append(np.bincount(row, minlength=len(block.bounds) - 1))
        fields = [pa.array(x) for x in (np.concatenate(columns, axis=1) if columns else np.zeros((3, 0), np.int64))]
        offsets = pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32))
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, fields=list(_RUNS.value_type)))

    return runs(text)


def collapse_runs(text: Column | str, runs: Column | str) -> Column:
    """Each text with only the first period of every run, its words joined by single spaces; null gives an empty text."""

    @F.arrow_udf("string")
    def collapse(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts, found, strict=True):
            kept = (text.as_py() or "").encode().split()
            dropped = np.zeros(len(kept), bool)
            for run in spans.as_py() or ():
                dropped[run["start"] + run["period"] : run["start"] + run["length"]] = True
            if dropped.any():
                kept = [kept[i] for i in np.flatnonzero(~dropped)]
            out.append(b" ".join(kept).decode())
        return pa.array(out, pa.string())

    return collapse(text, runs)
