"""Benchmark leaks: documents that hold a test item, up to a small share of edits.

An item may differ from its copy by ``k`` single-character edits.  Cut into
``k + 1`` pieces, at least one piece then stands in the copy unchanged.  One
pass over each text finds all pieces of all items; around each hit, Myers'
bit-parallel algorithm gives the least edit distance between the item and any
part of the text.  Case, ASCII punctuation and the kind and length of spaces
do not count.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDIT_PERCENT = 5
MIN_CHARS = 25
BLOCK_CHARS = 1_000_000
_DROPPED = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_TYPE = "array<struct<item_id:bigint,edits:int,start:bigint,end:bigint>>"
_AUTOMATA: dict = {}


def plain(text: str | None) -> str:
    """Text as compared: lower case, without ASCII punctuation, one space between words; a character for each UTF-8 byte."""
    return b" ".join((text or "").lower().encode("utf-8", "replace").translate(None, _DROPPED).split()).decode("latin-1")


def least_edits(item: str, text: str) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into a part of ``text``, and where the first such part ends."""
    m = len(item)
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    plus, minus, score, best, end = full, 0, m, m, 0
    for at, c in enumerate(text, 1):
        eq = masks.get(c, 0)
        zero = ((((eq & plus) + plus) ^ plus) | eq | minus) & full
        up, down = minus | (full & ~(zero | plus)), plus & zero
        score += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        plus, minus = down | (full & ~(zero | up)), up & zero
        if score < best:
            best, end = score, at
    return best, end


def _pieces(item: str, edits: int) -> Iterator[tuple[int, str]]:
    for i in range(edits + 1):
        start, end = len(item) * i // (edits + 1), len(item) * (i + 1) // (edits + 1)
        yield start, item[start:end]


def _automaton(items: list[tuple[int, str]], edit_percent: int) -> ahocorasick.Automaton:
    pieces: dict[str, list] = {}
    for item_id, item in items:
        edits = 0 if len(item) < MIN_CHARS else len(item) * edit_percent // 100
        for start, piece in _pieces(item, edits):
            pieces.setdefault(piece, []).append((item_id, item, edits, start))
    automaton = ahocorasick.Automaton()
    for piece, uses in pieces.items():
        automaton.add_word(piece, (len(piece), uses))
    automaton.make_automaton()
    return automaton


def _stands_alone(item: str, text: str, begin: int, end: int) -> bool:
    """Whether a short item is whole words there; one of less than three words must be the whole text."""
    whole = text[max(0, begin - 1) : begin] in ("", " ") and text[end : end + 1] in ("", " ")
    return whole and (item.count(" ") > 1 or len(text) == len(item))


def find_items(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int, int]]:
    """``(item_id, edits, start, end)`` of the best place of each item that ``text`` holds, in characters of :func:`plain`."""
    text = plain(text) if len(automaton) else ""
    found: dict[int, tuple[int, int, int]] = {}
    seen = set()
    for last, (size, uses) in automaton.iter(text) if text else ():
        for item_id, item, edits, start in uses:
            if len(item) < MIN_CHARS:
                begin, end = last + 1 - size, last + 1
                if _stands_alone(item, text, begin, end):
                    found.setdefault(item_id, (0, begin, end))
                continue
            # Places within the number of edits of each other share a cell and are checked once.
            cell = (last + 1 - size - start) // (edits + 1)
            if (item_id, item, cell) in seen or item_id in found and found[item_id][0] == 0:
                continue
            seen.add((item_id, item, cell))
            left = max(0, cell * (edits + 1) - edits)
            window = text[left : (cell + 1) * (edits + 1) + len(item) + 2 * edits]
            least, end = least_edits(item, window)
            if least <= edits and (item_id not in found or least < found[item_id][0]):
                begin = end - least_edits(item[::-1], window[:end][::-1])[1]
                found[item_id] = (least, left + begin, left + end)
    return sorted((item_id, *place) for item_id, place in found.items())


def _finder(spark, items: list[tuple[int, str]], edit_percent: int):
    shared = spark.sparkContext.broadcast(items)

    @F.arrow_udf(_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        if shared.value is not _AUTOMATA.get("items"):
            _AUTOMATA.update(items=shared.value, automaton=_automaton(shared.value, edit_percent))
        automaton = _AUTOMATA["automaton"]
        rows = [[dict(zip(("item_id", "edits", "start", "end"), x, strict=True)) for x in find_items(t.as_py(), automaton)] for t in texts]
        kind = pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.list_(kind))

    return find


def leaked_items(docs: DataFrame, benchmark: DataFrame, text: Column | str = "text", edit_percent: int = EDIT_PERCENT) -> Column:
    """A column for ``docs``: the items of ``benchmark(item_id, text)`` that each text holds.

    An item counts when at most ``edit_percent`` of its characters must be
    edited.  ``edits`` is the least number of edits; ``start`` and ``end`` give
    the place in the text without punctuation.  Items of fewer than
    ``MIN_CHARS`` characters count where they stand unedited as whole words, and
    those of one or two words only where they are the whole text.  Items without
    id or text are not searched.  Null and empty texts hold nothing.  Items
    reach the tasks in blocks of at most ``BLOCK_CHARS`` characters; a large
    benchmark only makes more blocks, each searched in all texts.
    """
    blocks: list[list[tuple[int, str]]] = [[]]
    chars = 0
    rows = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).dropna().distinct()
    for item_id, item in rows.orderBy("item_id", "text").toLocalIterator():
        item = plain(item)
        if not item:
            continue
        if chars + len(item) > BLOCK_CHARS and blocks[-1]:
            blocks.append([])
            chars = 0
        blocks[-1].append((item_id, item))
        chars += len(item)
    return F.concat(*[_finder(docs.sparkSession, block, edit_percent)(text) for block in blocks])
