"""Near-duplicate documents: an exact Jaccard join on word shingles with prefix filters.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.8.  Such a pair must share a shingle among the first
fifth of either set, whatever common order the shingles are put in.  Buckets of
documents that share one under the first order, rarest shingles first, make up
clusters.  Within a cluster, a pair is compared in full only if it also shares
one at the front of two other, shuffled orders.

* Documents with equal sets form one class and are handled as one.
* Shingles travel to be counted as packed numbers, not as one row each.
* Large clusters are compared block by block; tasks return links, never all
  pairs of a group, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackshape.llm import words
from trackshape.llm.components import components
from trackshape.llm.lineage import saved

SHINGLE_WORDS = 5
MIN_PERCENT = 80
_LOW = 48
_PACK_TOKENS = 2_000_000
_GROUP_TOKENS = 4_000_000
_BLOCK_TOKENS = 400_000
_CLASS_COST = 400
_COLUMNS = 2048
_ORDERS = 3


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a batch."""
    for block in words.blocks(texts):
        hashes, at = words.word_runs(block.hashes(), block.bounds, size)
        for i in range(len(at) - 1):
            yield np.unique(hashes[at[i] : at[i + 1]])


def _class_of(shingles: np.ndarray) -> int:
    return int(words.mix(shingles, 1).sum(dtype=np.uint64).astype(np.int64))


def _fingerprint(size: int):
    @F.arrow_udf("struct<n:bigint,class:bigint>")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = [(len(s), _class_of(s) if len(s) else None) for s in _sets(texts, size)]
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _ in found], pa.int64()), pa.array([c for _, c in found], pa.int64())], ["n", "class"]
        )

    return fingerprint


_PACKED = pa.schema([("part", pa.int32()), ("tokens", pa.binary()), ("classes", pa.binary()), ("lengths", pa.binary())])


def _packed(sets: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """Shingles dealt out by their top bits; six bytes each, and the class once for each run."""
    tokens = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    classes = np.array([_class_of(s) for s in sets], np.int64)
    part = ((tokens >> np.uint64(_LOW)) * np.uint64(parts) >> np.uint64(64 - _LOW)).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    tokens, rows, part = tokens[order], rows[order], part[order]
    low = tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : _LOW // 8]
    begins = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (part[1:] != part[:-1])]))
    lengths = np.diff(np.append(begins, len(tokens))).astype(np.uint32)
    run_classes, run_parts = classes[rows[begins]], part[begins]
    out: list[list] = [[], [], [], []]
    present = np.unique(part)
    for p, t, t_end, r, r_end in zip(
        present,
        np.searchsorted(part, present),
        np.searchsorted(part, present, "right"),
        np.searchsorted(run_parts, present),
        np.searchsorted(run_parts, present, "right"),
        strict=True,
    ):
        for column, value in zip(
            out, (int(p), low[t:t_end].tobytes(), run_classes[r:r_end].tobytes(), lengths[r:r_end].tobytes()), strict=True
        ):
            column.append(value)
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(out, _PACKED, strict=True)], schema=_PACKED)


def _pack(size: int, parts: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            for shingles in _sets(batch.column(0), size):
                if len(shingles):
                    waiting.append(shingles)
                    n += len(shingles)
                if n >= _PACK_TOKENS:
                    yield _packed(waiting, parts)
                    waiting, n = [], 0
        if waiting:
            yield _packed(waiting, parts)

    return pack


def _shared(table: pa.Table) -> pa.Table:
    """Of one part, the shingles that several classes have, with each of these and their number."""
    tokens, classes = [], []
    for row in table.to_pylist():
        low = np.frombuffer(row["tokens"], np.uint8).reshape(-1, _LOW // 8)
        wide = np.zeros((len(low), 8), np.uint8)
        wide[:, : _LOW // 8] = low
        tokens.append(wide.view("<u8").ravel())
        classes.append(np.repeat(np.frombuffer(row["classes"], np.int64), np.frombuffer(row["lengths"], np.uint32)))
    token, owner = np.concatenate(tokens), np.concatenate(classes)
    order = np.argsort(token)
    token = token[order]
    same = token[1:] == token[:-1]
    repeated = np.append(same, False) | np.insert(same, 0, False)
    token, owner = token[repeated], owner[order[repeated]]
    order = np.lexsort((owner, token))
    token, owner = token[order], owner[order]
    new = np.ones(len(token), bool)
    new[1:] = (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])
    token, owner = token[new], owner[new]
    _, group, counts = np.unique(token, return_inverse=True, return_counts=True)
    owners = counts[group]
    keep = owners > 1
    part = np.uint64(table["part"][0].as_py() << _LOW)
    return pa.table(
        {
            "class": pa.array(owner[keep], pa.int64()),
            "token": pa.array((token[keep] | part).astype(np.int64), pa.int64()),
            "owners": pa.array(owners[keep], pa.int64()),
        }
    )


def _common(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many numbers each array of ``a`` shares with each of ``b``."""
    in_a, in_b = np.concatenate(a), np.concatenate(b)
    both = np.intersect1d(in_a, in_b)
    counts = np.zeros((len(a), len(b)), np.float32)
    sides = []
    for arrays, flat in ((a, in_a), (b, in_b)):
        row = np.repeat(np.arange(len(arrays)), [len(x) for x in arrays])
        at = np.minimum(np.searchsorted(both, flat), max(len(both) - 1, 0))
        found = both[at] == flat if len(both) else np.zeros(len(flat), bool)
        order = np.argsort(at[found], kind="stable")
        sides.append((row[found][order], at[found][order]))
    for first in range(0, len(both), _COLUMNS):
        parts = []
        for (row, at), arrays in zip(sides, (a, b), strict=True):
            lo, hi = np.searchsorted(at, [first, first + _COLUMNS])
            part = np.zeros((len(arrays), _COLUMNS), np.float32)
            part[row[lo:hi], at[lo:hi] - first] = 1
            parts.append(part)
        counts += parts[0] @ parts[1].T
    return counts


def _joined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the links ``a - b`` join, told by fewer: every node but the first with the smallest node that it reaches."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[: len(a)], at[len(a) :]
    least, before = np.arange(len(nodes)), None
    while before is None or (least != before).any():
        before = least.copy()
        lower = np.minimum(least[i], least[j])
        np.minimum.at(least, i, lower)
        np.minimum.at(least, j, lower)
        least = least[least]
    moved = least != np.arange(len(nodes))
    return nodes[moved], nodes[least[moved]]


def _compare(min_percent: int):
    """Links between the classes of two blocks, or within one, as far as needed to join what they join.

    Pairs must share a shingle at the front of their sets under every order;
    only classes with such a pair have their whole sets compared.
    """

    def fronts(tokens: np.ndarray, n: int, order: int) -> np.ndarray:
        size = len(tokens) - -(-n * min_percent // 100) + 1
        return tokens[:size] if not order else np.partition(words.mix(tokens.view(np.uint64), order), size - 1)[:size]

    def compare(table: pa.Table) -> pa.Table:
        block = table["block"].to_numpy()
        classes, n = table["class"].to_numpy(), table["n"].to_numpy()
        tokens = [x.values.to_numpy() for x in table["tokens"]]
        x, y = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        least, most = np.minimum(n[x][:, None], n[y]), np.maximum(n[x][:, None], n[y])
        likely = (100 * least >= min_percent * most) & (classes[x][:, None] != classes[y])
        for order in range(_ORDERS):
            if likely.any():
                front = [fronts(t, k, order) for t, k in zip(tokens, n, strict=True)]
                likely &= _common([front[i] for i in x], [front[i] for i in y]) > 0
        rows, columns = likely.any(1), likely.any(0)
        x, y, likely = x[rows], y[columns], likely[rows][:, columns]
        if len(x):
            common = _common([tokens[i] for i in x], [tokens[i] for i in y]).astype(np.int64)
            likely &= 100 * common >= min_percent * (n[x][:, None] + n[y] - common)
        i, j = np.nonzero(likely)
        nodes, least = _joined(classes[x[i]], classes[y[j]])
        return pa.table({"a": pa.array(nodes, pa.int64()), "b": pa.array(least, pa.int64())})

    return compare


def link_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs``.

    ``n_shingles`` is the size of the text's set of ``shingle_words``-word
    shingles, with A-Z lower-cased; a shorter text has its whole word sequence
    as its only shingle.  ``component_id`` is the smallest id that links reach.
    Texts that are null, empty or blank have no shingles and are linked with
    nothing.  Repeated rows give repeated results; a null id takes part in
    linking and gets the smallest id of its component, or null if there is
    none.  Other columns are ignored.  Shingles are compared by 64-bit hashes.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    marks = saved(docs.select("doc_id", _fingerprint(shingle_words)("text").alias("m")).select("doc_id", "m.n", "m.class"))
    classes = marks.filter("n > 0").groupBy("class").agg(F.first("n").alias("n"), F.min("doc_id").alias("least_id"))

    spark = docs.sparkSession
    total = marks.agg(F.sum("n")).first()[0] or 0
    parts = min(1 << 16, max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // _GROUP_TOKENS + 1))
    packed = docs.select("text").mapInArrow(_pack(shingle_words, parts), "part int, tokens binary, classes binary, lengths binary")
    shared = packed.groupBy("part").applyInArrow(_shared, "class bigint, token bigint, owners bigint")

    # A class can only have links if other classes hold enough of its shingles.
    need = F.ceil(F.col("n") * min_percent / 100)
    sets = saved(
        shared.groupBy("class")
        .agg(F.sort_array(F.collect_list(F.struct("owners", "token")))["token"].alias("tokens"))
        .join(classes.select("class", "n"), "class")
        .filter(F.size("tokens") >= need)
    )
    fronts = sets.select("class", F.explode(F.slice("tokens", 1, F.size("tokens") - need + 1)).alias("token"))
    hubs = fronts.groupBy("token").agg(F.min("class").alias("b"), F.max("class").alias("last")).filter("b < last")
    clusters = components(fronts.join(hubs, "token").select(F.col("class").alias("a"), "b"))

    # Blocks of like-sized sets; only blocks of one cluster can have links between them.
    room = F.sum(F.size("tokens") + F.lit(_CLASS_COST)).over(Window.partitionBy("cluster").orderBy("n", "class"))
    members = saved(
        sets.join(clusters.select(F.col("node").alias("class"), F.col("component").alias("cluster")), "class")
        .withColumn("block", F.floor(room / _BLOCK_TOKENS))
    )
    extent = members.groupBy("cluster", "block").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    x, y = (extent.select("cluster", *[F.col(c).alias(f"{c}_{i}") for c in ("block", "least", "most")]) for i in "xy")
    pairs = x.join(y, "cluster").filter(f"block_x <= block_y and 100 * most_x >= {min_percent} * least_y")
    sides = pairs.select("cluster", "block_x", "block_y", F.explode(F.array_distinct(F.array("block_x", "block_y"))).alias("block"))
    links = (
        members.join(sides, ["cluster", "block"])
        .groupBy("cluster", "block_x", "block_y")
        .applyInArrow(_compare(min_percent), "a bigint, b bigint")
    )
    named = components(links).withColumnRenamed("node", "class")

    grouped = classes.join(named, "class", "left").withColumn("component", F.coalesce("component", "class"))
    least = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return (
        marks.join(grouped.join(least, "component").select("class", "component_id"), "class", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    )
