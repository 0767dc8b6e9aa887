"""Hashes of words, word runs and character runs for whole Arrow batches of texts.

The text operators need a number for every word (or short run of characters)
of every document.  Splitting texts into Python strings costs about a
microsecond a word, so the functions here work on the UTF-8 bytes of a batch
with numpy instead: the hash of any byte range comes from two entries of one
running sum.  Texts are taken whole, in blocks of rows that bound the memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
SPACES = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C13
_MASK = (1 << 64) - 1


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit numbers evenly; each seed gives another order of the same numbers."""
    x = x ^ np.uint64((seed * 0xD1B54A32D192ED03) & _MASK)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK_BYTES + 1024)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                x = np.full(size, base, np.uint64)
                x[0] = 1
                setattr(cls, name, np.cumprod(x, dtype=np.uint64))
        return cls.up, cls.down


class RangeHash:
    """Hashes of ranges ``[start, end)`` of a sequence of 64-bit numbers."""

    def __init__(self, values: np.ndarray):
        self.up, self.down = _Powers.get(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64), 7)
    if fold_case:
        values[65:91] = values[97:123]
    return values


_EXACT, _FOLDED = _byte_values(False), _byte_values(True)


def _byte_set(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


SPACE_BYTES = _byte_set(SPACES)
#: ASCII characters that are no letters; words between them lose digits and symbols.
NON_LETTERS = _byte_set(bytes(b for b in range(128) if not chr(b).isalpha()))
#: ASCII characters that are neither letters nor digits.
PUNCTUATION = _byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass
class Block:
    """Words of rows ``first .. first + len(bounds) - 1`` of a batch."""

    first: int
    data: np.ndarray
    """UTF-8 bytes of the rows, one after another."""
    rows: np.ndarray
    """Where each row's bytes begin in ``data``, and the end of the last."""
    starts: np.ndarray
    ends: np.ndarray
    """Byte range of each word in ``data``."""
    bounds: np.ndarray
    """Where each row's words begin in ``starts``, and the end of the last."""
    byte_hash: RangeHash

    def hashes(self) -> np.ndarray:
        return self.byte_hash(self.starts, self.ends)


def blocks(texts: pa.Array, separators: np.ndarray = SPACE_BYTES, fold_case: bool = True) -> Iterator[Block]:
    """Words of a batch of texts, block by block; a null text has no words.

    Words are runs of bytes outside ``separators``; ``fold_case`` makes A-Z
    equal to a-z.  A block holds whole rows of about 256 kB together, or
    one longer text.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    raw = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    values = _FOLDED if fold_case else _EXACT
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        data = raw[offsets[first] : offsets[last]]
        rows = offsets[first : last + 1] - offsets[first]
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = ~separators[data]
        step = np.diff(inside)
        begins, stops = step == 1, step == -1
        edges = rows[1:-1]
        joined = edges[(inside[edges] == 1) & (inside[edges + 1] == 1)] if len(data) else edges[:0]
        begins[joined] = True
        stops[joined] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        yield Block(first, data, rows, starts, ends, np.searchsorted(starts, rows), RangeHash(values[data]))
        first = last


def word_runs(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and where each row's runs begin.

    A row of fewer words (but at least one) has its whole sequence as one run.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(runs)])
    starts = np.arange(at[-1]) - np.repeat(at[:-1] - bounds[:-1], runs)
    ends = starts + np.repeat(np.minimum(counts, size), runs)
    return RangeHash(hashes)(starts, ends), at
