"""Collocations: phrases whose words stand together more often than their parts would by chance.

All phrases of up to ``MAX_WORDS`` words are counted from suffixes, partitioned
by how they begin:

1. Pairs of words are counted.  Those that occur often enough are the prefixes
   to follow; a suffix ends where a pair of it is rare.
2. Prefixes are grouped so that a group's suffixes fit into ``GROUP_SUFFIXES``
   rows.  A prefix with more suffixes than that is first split by its next word.
3. Each group sorts its suffixes on its own, which puts the leaves of every
   subtree next to each other.  The count of a phrase is the total of its leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackshape.llm import words
from trackshape.llm.hash_filter import HashFilter
from trackshape.llm.lineage import saved

MAX_WORDS = 5
MIN_COUNT = 100
BEST = 2000
GROUP_SUFFIXES = 1_000_000
_CHUNK_WORDS = 1_500_000
_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_SEPARATORS = _BREAKS.copy()
_SEPARATORS[list(b" \t")] = True


def _coded(batch: pa.RecordBatch) -> Iterator[tuple[words.Block, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of ``(language hash, text)`` rows, with the row, the code and the piece of text of each word."""
    languages = batch.column(0).to_numpy().view(np.uint64)
    for block in words.blocks(batch.column(1), separators=_SEPARATORS):
        row = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))
        breaks = np.concatenate([[0], np.cumsum(_BREAKS[block.data])])
        yield block, row, words.mix(block.hashes() ^ languages[block.first + row]), breaks[block.starts] + row


class _Chunk:
    """The words of many texts: language, code, and how many words of the same piece begin here, up to ``MAX_WORDS``."""

    def __init__(self, parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.language, self.codes, piece = (np.concatenate(x) for x in zip(*parts, strict=True))
        self.hash = words.RangeHash(self.codes)
        self.room = np.ones(len(piece), np.int64)
        for n in range(1, MAX_WORDS):
            self.room[:-n] += piece[n:] == piece[:-n]

    def names(self, at: np.ndarray, n: np.ndarray | int) -> np.ndarray:
        """Names of the phrases of ``n`` words from ``at`` on."""
        return self.hash(at, at + n)

    def follow(self, often: HashFilter) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes that begin with a frequent pair, and their number of words up to the first rare one."""
        at = np.flatnonzero(self.room > 1)
        linked = np.zeros(len(self.codes) + MAX_WORDS, bool)
        linked[at] = often(self.names(at, 2))
        at = np.flatnonzero(linked)
        n, going = np.full(len(at), 2), np.ones(len(at), bool)
        for i in range(1, MAX_WORDS - 1):
            going &= linked[at + i]
            n += going
        return at, n


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
    waiting, n, pieces = [], 0, 0
    for batch in batches:
        languages = batch.column(0).to_numpy()
        for block, row, code, piece in _coded(batch):
            waiting.append((languages[block.first + row], code, piece + pieces))
            pieces += len(block.data) + len(block.bounds)
            n += len(code)
            if n >= _CHUNK_WORDS:
                yield _Chunk(waiting)
                waiting, n = [], 0
    if n:
        yield _Chunk(waiting)


_COUNTS = pa.schema([("language", pa.int64()), ("hash", pa.int64()), ("n", pa.int64())])


def _count(often: HashFilter | None = None):
    """Counts of all words, or of the pairs of frequent words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            at = np.arange(len(chunk.codes)) if often is None else np.flatnonzero(chunk.room > 1)
            names = chunk.names(at, 1)
            if often is not None:
                known = np.append(often(chunk.names(np.arange(len(chunk.codes)), 1)), False)
                at = at[known[at] & known[at + 1]]
                names = chunk.names(at, 2)
            names, first, n = np.unique(names, return_index=True, return_counts=True)
            columns = [chunk.language[at[first]], names.view(np.int64), n]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], schema=_COUNTS)

    return count


_PACKED = pa.schema([("part", pa.int32()), ("suffixes", pa.binary())])


def _suffixes(often: HashFilter, heavy: list[HashFilter], parts: int):
    """Distinct suffixes of each chunk with their number, packed by group.

    ``heavy[i]`` holds the prefixes of ``i + 2`` words that are too many for one group.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            at, n = chunk.follow(often)
            _, first, total = np.unique(chunk.names(at, n), return_index=True, return_counts=True)
            at, n = at[first], n[first]
            depth = np.full(len(at), 2)
            for level, many in enumerate(heavy):
                depth += (depth == level + 2) & (n > depth) & many(chunk.names(at, depth))
            part = (chunk.names(at, depth) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            codes = [np.where(i < n, chunk.codes[np.minimum(at + i, len(chunk.codes) - 1)], 0) for i in range(MAX_WORDS)]
            order = np.lexsort((*codes[::-1], part))
            table = np.stack([c.view(np.int64)[order] for c in codes] + [n[order], depth[order], total[order]])
            present, begin = np.unique(part[order], return_index=True)
            packed = [np.ascontiguousarray(table[:, a:b]).tobytes() for a, b in zip(begin, [*begin[1:], len(order)], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(present.astype(np.int32)), pa.array(packed, pa.binary())], schema=_PACKED)

    return pack


_PHRASES = pa.schema(
    [("hash", pa.int64()), ("words", pa.list_(pa.int64())), ("first", pa.list_(pa.int64())), ("rest", pa.list_(pa.int64())), ("a", pa.int64())]
)


def _subtree(min_count: int):
    """Phrases of one group, counted by their leaves: their words, and the names of both sides of every cut."""

    def read(table: pa.Table) -> pa.Table:
        packed = [np.frombuffer(x.as_py(), np.int64).reshape(MAX_WORDS + 3, -1) for x in table["suffixes"]]
        *codes, n, depth, total = np.concatenate(packed, axis=1)
        order = np.lexsort(codes[::-1])
        codes, n, depth, total = np.stack(codes)[:, order], n[order], depth[order], total[order]
        new, out = np.zeros(len(order), bool), []
        new[:1] = True
        new[1:] |= codes[0, 1:] != codes[0, :-1]
        for size in range(2, MAX_WORDS + 1):
            new[1:] |= codes[size - 1, 1:] != codes[size - 1, :-1]
            begin = np.flatnonzero(new)
            if not len(begin):
                break
            a = np.add.reduceat(np.where(n >= size, total, 0), begin)
            # The leaves of a split prefix lie in several groups; each gives its part of the total.
            split = np.maximum.reduceat(depth, begin) > size
            chosen = (a >= min_count) | (split & (a > 0))
            begin, a = begin[chosen], a[chosen]
            flat = np.ascontiguousarray(codes[:size, begin].T).ravel()
            name, at = words.RangeHash(flat.view(np.uint64)), np.arange(len(begin)) * size
            cuts = np.arange(1, size)
            first, rest = name(at[:, None], at[:, None] + cuts), name(at[:, None] + cuts, at[:, None] + size)
            lists = [
                pa.ListArray.from_arrays(pa.array(np.arange(len(begin) + 1, dtype=np.int32) * x.size // max(len(begin), 1), pa.int32()), x.ravel().view(np.int64))
                for x in (flat, first, rest)
            ]
            out.append(pa.Table.from_arrays([pa.array(name(at, at + size).view(np.int64)), *lists, pa.array(a)], schema=_PHRASES))
        return pa.concat_tables(out) if out else _PHRASES.empty_table()

    return read


def _spell(wanted: HashFilter):
    """The text of every word whose code may be wanted, once for each task."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, np.uint64)
        for batch in batches:
            for block, _, code, _ in _coded(batch):
                code, first = np.unique(code, return_index=True)
                new = wanted(code) & ~np.isin(code, known)
                code, first = code[new], first[new]
                known = np.concatenate([known, code])
                texts = [block.data[block.starts[i] : block.ends[i]].tobytes().lower().decode() for i in first]
                yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(texts, pa.string())], ["code", "word"])

    return spell


def count_phrases(coded: DataFrame, min_count: int, group_suffixes: int) -> tuple[DataFrame, DataFrame]:
    """Counts of all words ``(language, hash, n)`` and of the phrases that occur ``min_count`` times, from ``(language, text)`` rows."""
    kinds = "language bigint, hash bigint, n bigint"

    def total(counts: DataFrame, least: int) -> DataFrame:
        return saved(counts.groupBy("hash").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))

    each = saved(coded.mapInArrow(_count(), kinds).groupBy("language", "hash").agg(F.sum("n").alias("n")))
    pairs = total(coded.mapInArrow(_count(HashFilter(each.filter(F.col("n") >= min_count))), kinds), min_count)
    often = HashFilter(pairs)

    heavy, many = [], pairs.filter(F.col("n") > group_suffixes)
    while len(heavy) < MAX_WORDS - 2 and not many.isEmpty():
        heavy.append(HashFilter(many))
        many = total(coded.mapInArrow(_longer(often, heavy), kinds), group_suffixes + 1)
    suffixes = pairs.agg(F.sum("n")).first()[0] or 0
    parts = max(int(coded.sparkSession.conf.get("spark.sql.shuffle.partitions")), suffixes // group_suffixes + 1)
    packed = coded.mapInArrow(_suffixes(often, heavy, parts), "part int, suffixes binary")
    kind = "hash bigint, words array<bigint>, first array<bigint>, rest array<bigint>, a bigint"
    found = packed.groupBy("part").applyInArrow(_subtree(min_count), kind)
    sides = [F.first(c).alias(c) for c in ("words", "first", "rest")]
    return each, saved(found.groupBy("hash").agg(*sides, F.sum("a").alias("a")).filter(F.col("a") >= min_count))


def _longer(often: HashFilter, heavy: list[HashFilter]):
    """Counts of the prefixes one word longer than the last of ``heavy``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(heavy) + 2
        for chunk in _chunks(batches):
            at, n = chunk.follow(often)
            at = at[n >= size]
            for level, many in enumerate(heavy):
                at = at[many(chunk.names(at, level + 2))]
            names, first, n = np.unique(chunk.names(at, size), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (chunk.language[at[first]], names.view(np.int64), n)], schema=_COUNTS)

    return count


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, best: int = BEST, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``best`` phrases of each language of ``docs(lang, text)``.

    Phrases have two to ``MAX_WORDS`` words of one piece of text between
    punctuation marks or line ends, with A-Z lower-cased, and occur ``a`` times,
    at least ``min_count``.  ``score`` is 1000 times how much more often they occur
    than both sides of the cut that explains them best would meet by chance,
    with ``l`` and ``r`` occurrences of the sides and ``n`` words in all.  Phrases
    that only occur inside one longer phrase are left out.  Ties are ordered by
    ``a``, then by text.  A null language is ``und``; null and empty texts have no
    words; repeated rows count each time; other columns are ignored.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    coded = docs.select(F.xxhash64(lang).alias("language"), F.col("text").cast("string").alias("text"))
    each, phrases = count_phrases(coded, min_count, group_suffixes)
    # A phrase always inside a longer one is always inside one that is a single word longer.
    longer = phrases.filter(F.size("words") > 2)
    inner = longer.select(F.explode(F.array(F.element_at("first", -1), F.element_at("rest", 1))).alias("hash"), F.col("a").alias("longer"))
    free = phrases.join(inner.groupBy("hash").agg(F.max("longer").alias("longer")), "hash", "left").filter("longer is null or longer < a")

    counts = each.filter(F.col("n") >= min_count).select("hash", "n", "language").unionByName(phrases.select("hash", F.col("a").alias("n")), True)
    cuts = free.select(F.col("hash").alias("phrase"), "words", "a", F.posexplode(F.arrays_zip("first", "rest")).alias("cut", "side"))
    left = counts.select(F.col("hash").alias("left"), F.col("n").alias("l"), "language")
    right = counts.select(F.col("hash").alias("right"), F.col("n").alias("r"))
    sided = cuts.join(left, F.col("side.first") == F.col("left")).join(right, F.col("side.rest") == F.col("right"))
    # The first cut has a single word on its left, whose language is known.
    languages = each.groupBy("language").agg(F.sum("n").alias("n"))
    known = sided.filter("cut = 0").select("phrase", "language").join(F.broadcast(languages), "language")
    score = F.expr("(1000 * cast(a as decimal(18, 0)) * cast(n as decimal(16, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = sided.drop("language").join(known, "phrase").withColumn("score", score)
    lowest = scored.groupBy("phrase").agg(F.min_by(F.struct("language", "words", "a", "l", "r", "n", "score"), F.struct("score", "cut")).alias("p"))
    order = [F.col("score").desc(), F.col("a").desc()]
    # All phrases that tie with the last one stay until their texts are known.
    top = saved(lowest.select("p.*").withColumn("place", F.rank().over(Window.partitionBy("language").orderBy(*order))).filter(F.col("place") <= best))

    codes = top.select(F.explode("words").alias("hash")).distinct()
    spelled = coded.mapInArrow(_spell(HashFilter(codes)), "code bigint, word string").groupBy("code").agg(F.first("word").alias("word"))
    each_word = top.select("language", "words", F.posexplode("words").alias("i", "code")).join(spelled, "code")
    texts = each_word.groupBy("words").agg(F.array_join(F.sort_array(F.collect_list(F.struct("i", "word")))["word"], " ").alias("phrase"))
    named = top.join(texts, "words").join(F.broadcast(docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language")).distinct()), "language")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    ranked = named.withColumn("rank", place.cast("bigint")).filter(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
