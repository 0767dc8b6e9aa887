"""Exact repeats of long byte strings, found by sorting suffixes with a difference cover.

Every byte that lies in a string of ``min_bytes`` bytes which also starts
anywhere else is removed.  Suffixes are ordered only as deep as that needs:

1. Texts are cut into phrases where their own bytes say so, hence at the same
   places inside equal strings; only suffixes that begin a phrase are sorted.
2. Two of any three neighbouring suffixes are sampled (the difference cover
   {1, 2} modulo 3) and named by their first three phrases.  The names are
   sorted; one that occurs once belongs to no repeat.
3. The names that follow a suffix decide how it goes on: it stays only if all
   those that a twin must share with it, in one sampled class, are repeated.
4. The remaining suffixes are merged by their common prefix, and equal strings
   next to each other in that order are repeats.  Where the strings around equal
   prefixes differ, every start there is compared by itself, so that cut edges
   are exact to the byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackshape.llm import words
from trackshape.llm.hash_filter import HashFilter

MIN_BYTES = 400
_GRAM = 16
_NO_BREAKS = np.zeros(256, bool)
#: A string travels as its start times this, plus the bytes that it has beyond the least number; they are fewer than a window.
_LONGER = 64


def _sliding(pick: np.ufunc, x: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (a minimum or maximum) over every window of ``size`` neighbours."""
    span = 1
    while 2 * span <= size:
        x = pick(x[:-span], x[span:])
        span *= 2
    return pick(x[: len(x) - size + span], x[size - span :])


def _phrases(block: words.Block, window: int) -> np.ndarray:
    """Where phrases begin: at each place whose next bytes have the least hash of some window inside a text.

    Any ``window`` neighbouring places hold such a begin, and whether a place is
    one depends on no byte further away than that.
    """
    n = len(block.data) - _GRAM + 1
    if n < window:
        return np.zeros(0, np.int64)
    sums, down = block.byte_hash.sums, block.byte_hash.down
    order = ((sums[_GRAM:] - sums[:-_GRAM]) * down[:n] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    least = _sliding(np.minimum, order, window)
    across = (block.rows[1:, None] - np.arange(1, window + _GRAM - 1)).ravel()
    least[across[(across >= 0) & (across < len(least))]] = 0
    edge = np.zeros(window - 1, np.uint32)
    return np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, least, edge]), window) == order)


class _Suffixes:
    """The suffixes of a block of texts that begin a phrase."""

    def __init__(self, block: words.Block, min_bytes: int):
        # Three windows and a few bytes must fit into a repeat for both copies to be cut alike.
        self.window = window = min(48, (min_bytes - _GRAM) // 8)
        self.block, self.hash = block, block.byte_hash
        self.at = at = _phrases(block, window)
        self.row = np.searchsorted(block.rows, at, "right") - 1
        self.number = np.arange(len(at)) - np.searchsorted(at, block.rows)[self.row]
        # A repeat belongs to the first phrase that begins at least one window behind its start.
        before = np.concatenate([[-1], at[:-1]])
        before[self.number == 0] = -1
        begin, end = block.rows[self.row], block.rows[self.row + 1]
        self.first = np.maximum(np.maximum(at - 2 * window + 2, begin), before - window + 2)
        self.last = np.minimum(at - window + 1, end - min_bytes)
        self.shared_from, self.shared_to = at - window + 1, at - 2 * window + 2 + min_bytes

    def names(self) -> tuple[np.ndarray, np.ndarray]:
        """The sampled suffixes and the names of their first three phrases."""
        i = np.flatnonzero((self.number[:-3] % 3 > 0) & (self.row[3:] == self.row[:-3])) if len(self.at) > 3 else np.zeros(0, np.int64)
        return i, self.hash(self.at[i], self.at[i + 3])

    def remaining(self, repeated: HashFilter) -> np.ndarray:
        """Suffixes that may have a twin, by the names that follow them."""
        i, names = self.names()
        unique = i[~repeated(names)]
        until = np.searchsorted(self.at, self.shared_to - self.window - _GRAM + 1, "right") - 3
        open_ = np.zeros(len(self.at), bool)
        for kind in (1, 2):
            gone = np.zeros(len(self.at) + 1, np.int64)
            gone[1:] = np.cumsum(np.bincount(unique[self.number[unique] % 3 == kind], minlength=len(self.at)))
            here = np.arange(len(self.at))
            open_ |= gone[np.maximum(until, here)] == gone[here]
        return np.flatnonzero(open_ & (self.first <= self.last))


def _by_text(schema: pa.Schema, found: Callable[[_Suffixes], tuple[np.ndarray, ...]], min_bytes: int):
    """A step over batches of texts, the last column.

    ``found`` gives the row of each result, by which the columns before the text are repeated, and the results.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *keys, texts = batch.columns
            for block in words.blocks(texts, separators=_NO_BREAKS, fold_case=False):
                rows, *columns = found(_Suffixes(block, min_bytes))
                values = [k.take(pa.array(rows + block.first)) for k in keys] + [pa.array(x.astype(np.int64)) for x in columns]
                yield pa.RecordBatch.from_arrays(values, schema=schema)

    return step


def _strings(s: _Suffixes, i: np.ndarray, branching: HashFilter, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Strings that are repeats if they occur twice: all starts of a suffix in one, and each by itself where twins differ."""
    start, end, row = s.first[i], s.last[i] + min_bytes, s.row[i]
    apart = i[branching(s.hash(s.shared_from[i], s.shared_to[i])) & (s.first[i] < s.last[i])]
    n = s.last[apart] - s.first[apart] + 1
    each = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(s.first[apart], n)
    start, end = np.concatenate([start, each]), np.concatenate([end, each + min_bytes])
    row = np.concatenate([row, np.repeat(s.row[apart], n)])
    return row, s.hash(start, end), (start - s.block.rows[row]) * _LONGER + end - start - min_bytes


_CUT = "struct<spans:array<struct<start:bigint,end:bigint>>,kept:binary>"


def _without(texts: pa.Array, covered: pa.Array, min_bytes: pa.Array) -> pa.Array:
    out = []
    for text, spans, least in zip(texts, covered, min_bytes, strict=True):
        if not spans.is_valid:
            out.append(None)
            continue
        data = text.as_py().encode()
        strings = np.sort(spans.values.to_numpy())
        start = strings // _LONGER
        end = np.maximum.accumulate(start + strings % _LONGER + least.as_py())
        new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
        start, end = start[new], end[np.append(new[1:], len(end)) - 1]
        kept = b"".join(data[a:b] for a, b in zip([0, *end], [*start, len(data)], strict=True))
        out.append({"spans": [{"start": a, "end": b} for a, b in zip(start, end, strict=True)], "kept": kept})
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.array(out, pa.struct([("spans", pa.list_(span)), ("kept", pa.binary())]))


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``(doc_id, spans, kept)`` for each row of ``docs(doc_id, text)``.

    ``spans`` are the removed byte ranges of the UTF-8 text, in order and apart
    from each other; ``kept`` holds the other bytes (a cut may split a
    character).  All copies of a repeat go, the first one too, also within one
    text; overlapping copies count.  A null text is empty.  Repeated rows count
    as copies of each other, whatever their ids; other columns are ignored.
    Strings, and texts with their ids, are told apart by 64-bit hashes.  ``min_bytes`` is at least 100.
    """
    if min_bytes < 100:
        raise ValueError("min_bytes must be at least 100")
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    one, two = pa.schema([("hash", pa.int64())]), pa.schema([("hash", pa.int64()), ("string", pa.int64())])
    names = docs.select("text").mapInArrow(_by_text(one, lambda s: s.names(), min_bytes), "hash bigint")
    repeated = HashFilter(names.groupBy("hash").count().filter("count > 1"))

    def prefixes(s: _Suffixes) -> tuple[np.ndarray, ...]:
        i = s.remaining(repeated)
        return s.row[i], s.hash(s.shared_from[i], s.shared_to[i]), s.hash(s.first[i], s.last[i] + min_bytes)

    merged = docs.select("text").mapInArrow(_by_text(two, prefixes, min_bytes), "hash bigint, string bigint")
    branching = HashFilter(merged.groupBy("hash").agg(F.min("string").alias("a"), F.max("string").alias("b")).filter("a < b"))

    docs = docs.withColumn("doc", F.xxhash64("doc_id", "text"))
    place = pa.schema([("doc", pa.int64()), ("hash", pa.int64()), ("place", pa.int64())])
    step = _by_text(place, lambda s: _strings(s, s.remaining(repeated), branching, min_bytes), min_bytes)
    strings = docs.select("doc", "text").mapInArrow(step, "doc bigint, hash bigint, place bigint")
    often = strings.groupBy("hash").count().filter("count > 1").select("hash")
    covered = strings.join(often, "hash").groupBy("doc").agg(F.collect_set("place").alias("covered"))

    touched = F.when(F.col("covered").isNotNull(), F.col("text"))
    joined = docs.join(covered, "doc", "left").withColumn("cut", F.arrow_udf(_without, _CUT)(touched, "covered", F.lit(min_bytes)))
    return joined.select(
        "doc_id",
        F.coalesce("cut.spans", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("spans"),
        F.coalesce("cut.kept", F.encode("text", "UTF-8")).alias("kept"),
    )
