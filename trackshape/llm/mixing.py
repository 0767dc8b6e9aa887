"""Mixing sources to target weights: how often to take each document so that every source fills its budget.

A source whose target exceeds its size gives each document once (or twice)
in full.  What then remains of the target is filled from a histogram of document
sizes: first an even share of every size, then larger documents while they
fit, and last an exact subset sum over the small rest.  Which documents of a size
are taken follows from a seeded hash of their ids.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
_EXACT_WORDS = 20_000
_SLICES = 256


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than ASCII spaces; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to ``sizes(source, source_size)``, one row for each source.

    Sources in code point order, null last, get ``weights`` in turn and split
    ``share`` of all sizes by them.  No target exceeds ``most`` times its
    source's size; the excess goes to the others by weight until none is above.
    """
    in_order = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.hex(F.encode("source", "utf-8"))))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((in_order - 1) % len(weights) + 1).cast("int")))
    # A source is full when the level (words per unit of weight) reaches most * size / weight,
    # so the level follows from the sources in ascending order of that ratio.
    weighted = weighted.withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    before = Window.orderBy("full_at", "weight", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    levels = weighted.withColumn("level", level)
    # Beyond the last full source the level only falls, so the first one that fits is the highest.
    final = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return levels.withColumn("final", final).select(
        "source", "source_size", F.least(F.coalesce(F.col("final") * F.col("weight"), F.lit(float("inf"))), most * F.col("source_size").cast("double")).alias("target")
    )


def fill_budget(sizes: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each size to take so that their sum comes as near below ``budget`` as found.

    ``sizes`` are distinct and positive.  All that is left after the even
    share and the larger documents, at most ``_EXACT_WORDS`` words, is solved
    exactly as a bounded knapsack.
    """
    total = sum(s * c for s, c in zip(sizes, counts, strict=True))
    if budget >= total:
        return list(counts)
    taken = [c * budget // total for c in counts]
    left = budget - sum(s * t for s, t in zip(sizes, taken, strict=True))
    by_size = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    for i in by_size:
        more = min(counts[i] - taken[i], max(0, left - _EXACT_WORDS) // sizes[i])
        taken[i] += more
        left -= more * sizes[i]
    # Sums that the first parts of the list can reach, one bit each; sizes come in lots of 1, 2, 4 ... documents.
    lots, reach, history = [], 1, []
    for i in by_size:
        free, lot = min(counts[i] - taken[i], left // sizes[i]), 1
        while free > 0:
            lot = min(lot, free)
            history.append(reach)
            lots.append((i, lot))
            reach |= reach << lot * sizes[i] & (1 << left + 1) - 1
            free, lot = free - lot, lot * 2
        if reach >> left & 1:
            break
    best = reach.bit_length() - 1
    for (i, lot), before in zip(reversed(lots), reversed(history), strict=True):
        if not before >> best & 1:
            taken[i] += lot
            best -= lot * sizes[i]
    return taken


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("size").reset_index(drop=True)
    budget = int(round(rows["rest"].iloc[0]))
    return rows[["source_key", "size"]].assign(chosen=fill_budget(rows["size"].tolist(), rows["n"].tolist(), budget))


def mix_sources(
    docs: DataFrame,
    size: str,
    source: str = "source",
    doc_id: str = "doc_id",
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: int = MOST_REPEATS,
    seed: int = 1,
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``times`` added: how often the mix takes each row.

    ``size`` names the column of document sizes in words.  No row is taken
    more than ``most`` times, and reruns take the same rows.  Documents without words are
    taken as often as their source is taken in full.  Repeated rows count each.  A null source is a
    source of its own.  Existing columns of the added names are replaced.
    """
    docs = docs.drop("source_size", "target", "times")
    key = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    slot = F.pmod(F.xxhash64(F.col(doc_id), F.lit(seed)), F.lit(_SLICES))
    keyed = docs.withColumns({"_key": key, "_slot": slot, "_size": F.coalesce(F.col(size), F.lit(0)).cast("bigint")})
    counts = keyed.groupBy("_key", F.col(source).cast("string").alias("source"), "_size", "_slot").agg(F.count("*").alias("n"))
    sums = counts.groupBy("_key", "source").agg(F.sum(F.col("n") * F.col("_size")).alias("source_size"))
    budgets = (
        targets(sums, weights, share, most)
        .withColumn("_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .select("_key", "source_size", "target", "whole", (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"))
    )
    chosen = (
        counts.filter("_size > 0")
        .groupBy(F.col("_key").alias("source_key"), F.col("_size").alias("size"))
        .agg(F.sum("n").alias("n"))
        .join(budgets.select(F.col("_key").alias("source_key"), "rest"), "source_key")
        .groupBy("source_key")
        .applyInPandas(_fill, "source_key string, size bigint, chosen bigint")
    )
    # Documents of one size are taken slot by slot; only the slot where the number is reached needs an order of its rows.
    earlier = Window.partitionBy("_key", "_size").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (
        counts.select("_key", "_size", "_slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
        .join(chosen.select(F.col("source_key").alias("_key"), F.col("size").alias("_size"), "chosen"), ["_key", "_size"], "left")
        .join(budgets, "_key")
        .select("_key", "_size", "_slot", "source_size", "target", "whole", (F.coalesce("chosen", F.lit(0)) - F.col("earlier")).alias("_more"))
    )
    rank = F.row_number().over(Window.partitionBy("_key", "_size", "_slot").orderBy(F.xxhash64(F.col(doc_id), F.lit(seed + 1)), doc_id))
    return (
        keyed.join(slots, ["_key", "_size", "_slot"])
        .withColumn("times", (F.col("whole") + (rank <= F.col("_more")).cast("int")).cast("bigint"))
        .select(*docs.columns, "source_size", "target", "times")
    )
