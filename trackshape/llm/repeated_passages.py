"""Passages that repeat across documents, found as spans of consecutive sentences.

A passage may lie inside one long sentence or begin and end within sentences,
so sentences are first cut into pieces of at most ``PIECE_WORDS`` words, at
words that their neighbours decide: equal passages are cut at the same words,
wherever these stand.  From every piece a span goes on over the next ones until
it has ``min_words`` words, and another one leads up to every end of a sentence.
Spans are hashed and compared over all texts, and what lies in any but the
first of its kind is removed.  Every passage of ``min_words + 3 * PIECE_WORDS``
words or more holds such a span; next to an edge that is no end of a sentence,
up to ``2 * PIECE_WORDS`` words of it can stay.  Letters, in any case, and
digits count: other punctuation or spacing does not hide a repeat, but
sentences that differ in a number are different.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackshape.llm import words
from trackshape.llm.hash_filter import HashFilter
from trackshape.llm.lineage import saved

MIN_WORDS = 25
#: A shorter text counts as one span if it has this many words.
MIN_TEXT_WORDS = 12
PIECE_WORDS = 8
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?\n")] = True
#: A span travels as its first word times this, plus its number of words.
_LONGEST = 1 << 16
_SPANS = pa.list_(pa.struct([("hash", pa.int64()), ("place", pa.int64())]))


def _sentences(block: words.Block) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each sentence (and the end of the last), and the first sentence of each row (and the end)."""
    stops = np.concatenate([[0], np.cumsum(_ENDS[block.data])])
    new = np.ones(len(block.starts), bool)
    if len(new):
        new[1:] = stops[block.starts[1:]] > stops[block.ends[:-1]]
        new[block.bounds[:-1][block.bounds[:-1] < len(new)]] = True
    first = np.flatnonzero(new)
    return np.append(first, len(new)), np.searchsorted(first, block.bounds)


def _pieces(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words that start a piece: those with the least hash, of themselves and the next word, in some window of a row."""
    n = len(hashes) - PIECE_WORDS
    if n <= 0:
        return np.zeros(0, np.int64)
    at = np.arange(len(hashes) - 1)
    least = np.lib.stride_tricks.sliding_window_view(words.RangeHash(hashes)(at, at + 2), PIECE_WORDS).argmin(axis=1)[:n] + np.arange(n)
    inside = np.arange(n) + PIECE_WORDS < np.repeat(bounds[1:], np.diff(bounds))[:n]
    return np.unique(least[inside])


def _spans(block: words.Block, hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and ends of the spans of a block, by place."""
    bounds = block.bounds
    sentences, _ = _sentences(block)
    cuts = np.union1d(sentences, _pieces(hashes, bounds))
    least = np.clip(np.diff(bounds), min(MIN_TEXT_WORDS, min_words), min_words)

    start = cuts[:-1]
    row = np.searchsorted(bounds, start, "right") - 1
    on = start + least[row] <= bounds[row + 1]
    start = start[on]
    end = cuts[np.searchsorted(cuts, start + least[row[on]])]

    stop = sentences[1:]
    row = np.searchsorted(bounds, stop - 1, "right") - 1
    back = stop - least[row] >= bounds[row]
    stop = stop[back]
    since = cuts[np.searchsorted(cuts, stop - least[row[back]], "right") - 1]
    both = np.unique(np.concatenate([start, since]) << 32 | np.concatenate([end, stop]))
    return both >> 32, both & 0xFFFFFFFF


def _hashed(min_words: int, repeated: HashFilter | None = None):
    """The spans of each text with their hashes; with ``repeated``, only those that it lets pass."""

    @F.arrow_udf("array<struct<hash:bigint,place:bigint>>")
    def spans(texts: pa.Array) -> pa.Array:
        columns, sizes = [], []
        for block in words.blocks(texts, separators=words.PUNCTUATION):
            hashes = block.hashes()
            start, end = _spans(block, hashes, min_words)
            found = words.RangeHash(hashes)(start, end)
            if repeated:
                again = repeated(found)
                start, end, found = start[again], end[again], found[again]
            begin = block.bounds[np.searchsorted(block.bounds, start, "right") - 1]
            columns.append((found.astype(np.int64), (start - begin) * _LONGEST + end - start))
            sizes.append(np.diff(np.searchsorted(start, block.bounds)))
        found = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in (list(zip(*columns, strict=True)) or [(), ()])]
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes) if sizes else [])]).astype(np.int32)
        fields = [pa.array(x, f.type) for x, f in zip(found, _SPANS.value_type, strict=True)]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, fields=list(_SPANS.value_type)))

    return spans


_CUT = "struct<n_sentences:int,n_removed:int,text:string>"


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, covered in zip(texts, spans, strict=True):
        block = next(words.blocks(pa.array([text.as_py()]), separators=words.PUNCTUATION))
        first, _ = _sentences(block)
        # A word reaches to the next one; what stands before the first word goes with the first.
        edges = np.concatenate([[0], block.starts[1:], [len(block.data)]])
        removed = np.zeros(len(edges) - 1, bool)
        for span in covered.as_py():
            removed[span // _LONGEST : span // _LONGEST + span % _LONGEST] = True
        turns = np.flatnonzero(np.diff(np.concatenate([[True], removed, [True]])))
        rest = b"".join(block.data[edges[i] : edges[j]].tobytes() for i, j in turns.reshape(-1, 2))
        gone = np.logical_and.reduceat(removed, first[:-1])
        out.append({"n_sentences": len(gone), "n_removed": int(gone.sum()), "text": rest.decode("utf-8")})
    return pa.array(out, pa.struct([("n_sentences", pa.int32()), ("n_removed", pa.int32()), ("text", pa.string())]))


def cut_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents of ``docs(doc_id, text)`` that lose passages, with what is left of them.

    Returns ``doc_id, n_sentences, n_removed, text``; ``n_removed`` counts the
    sentences of which nothing is left.  The first occurrence, by id and place,
    stays; a later one goes, also within one document unless it overlaps the
    first.  Equal rows of one id count as the same document, so they do not
    remove each other.  Null and empty texts have no sentences; other columns
    are ignored.  Spans, and texts with their ids, are told apart by 64-bit
    hashes.  ``min_words`` is at most 60,000.
    """
    if min_words > 60_000:
        raise ValueError("min_words must be at most 60,000")
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("doc", F.xxhash64("doc_id", "text"))
    # Most spans occur once: only their hashes are grouped, not their places.
    hashes = docs.select(F.inline(_hashed(min_words)("text"))).select("hash")
    repeated = HashFilter(hashes.groupBy("hash").count().filter("count > 1"))
    spans = docs.select("doc_id", "doc", F.inline(_hashed(min_words, repeated)("text")))
    owner = F.struct("doc_id", "doc", "place")
    # Written first, so that the join reads plain rows and can split a passage that very many documents share.
    firsts = saved(spans.groupBy("hash").agg(F.min(owner).alias("kept"), F.max(owner).alias("latest")).filter("kept < latest").select("hash", "kept"))
    apart = f"place div {_LONGEST} >= kept.place div {_LONGEST} + kept.place % {_LONGEST}"
    later = spans.drop("doc_id").join(firsts, "hash").filter(f"doc <> kept.doc or {apart}")
    covered = saved(later.groupBy("doc").agg(F.collect_set("place").alias("spans")))
    touched = HashFilter(covered.select(F.col("doc").alias("hash")))

    @F.arrow_udf("boolean")
    def may_change(doc: pa.Array) -> pa.Array:
        return pa.array(touched(doc.to_numpy().view(np.uint64)))

    changed = docs.filter(may_change("doc")).join(covered, "doc")
    return changed.select("doc_id", F.arrow_udf(_cut, _CUT)("text", "spans").alias("cut")).select("doc_id", "cut.*")
