"""Bounded samples of labelled texts, to fit classifiers on."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackshape.llm.lineage import saved

MAX_ROWS = 12_000
MAX_CHARS = 60_000_000
_SLICE = 500


class LabelledSample:
    """``(text, label)`` rows, handed out one by one, so that what is fitted on them need not hold all texts again."""

    def __init__(self, rows: pa.Table, places: pa.Array):
        self.rows, self.places = rows, places

    def __iter__(self) -> Iterator[tuple[str, int]]:
        for first in range(0, len(self.places), _SLICE):
            text, label = self.rows.take(self.places[first : first + _SLICE])
            yield from zip(text.to_pylist(), label.to_pylist(), strict=True)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_ROWS, max_chars: int = MAX_CHARS, seed: int = 1
) -> LabelledSample:
    """Up to ``max_rows`` whole labelled texts, of ``max_chars`` characters together, in a fixed random order.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and the
    0/1 column ``label``.  Rows with a null label or id, and ids with
    different labels, are left out; a null text counts as empty.  Texts longer
    than a hundredth of ``max_chars`` are not used for fitting.
    """
    known = (
        labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("y"))
        .filter("id is not null and y is not null")
        .groupBy("id")
        .agg(F.min("y").alias("y"), F.max("y").alias("other"))
        .filter("y = other")
        .select("id", "y")
    )
    order = F.xxhash64("id", F.lit(seed))
    chosen = F.broadcast(saved(known.orderBy(order, "id").limit(max_rows)))
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = (
        texts.join(chosen, "id")
        .withColumn("chars", F.length("text"))
        .filter(F.col("chars") <= max_chars // 100)
        .select("text", "y", "chars", order.alias("place"))
        .toArrow()
    )
    places = pc.sort_indices(rows, [("place", "ascending"), ("text", "ascending")])
    fitting = pc.less_equal(pc.cumulative_sum(rows["chars"].take(places).cast("int64")), max_chars)
    return LabelledSample(rows.select(["text", "y"]), places.filter(fitting.combine_chunks()))
