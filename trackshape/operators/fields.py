"""Per-field views of parsed events: one row per record and field.

These back the standalone conversions (each type tag on its own) and the
field profiles used to write and review rules.  Fields are exploded inside
each record, so the work stays map-side until a profile aggregates it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackshape.functions import convert as C
from trackshape.functions import json as J
from trackshape.operators.reshape import RECORD_KEY, field_value, member_text, parse_events
from trackshape.settings import DEFAULT_OPTIONS, ReshapeOptions


def object_events(raw: DataFrame, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Parsed object records only (see :func:`trackshape.operators.reshape.parse_events`)."""
    return parse_events(raw, opts).where("is_object")


def all_fields(events: DataFrame) -> DataFrame:
    """One row per record and distinct top-level key, holding the key's last value.

    Adds ``field`` and ``v`` (variant) to the record columns.
    """
    pairs = F.arrays_zip(F.col("fk").alias("k"), F.col("fv").alias("v"))
    last = F.filter(pairs, lambda p, i: F.array_position(F.col("fk"), p["k"]) == i + 1)
    return events.select("*", F.explode(last).alias("_p")).select(
        *[c for c in events.columns], F.col("_p.k").alias("field"), F.col("_p.v").alias("v")
    )


def named_fields(events: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per record and each of ``names``, with the last value (SQL NULL when missing)."""
    exploded = events.select("*", F.explode(F.array(*[F.lit(n) for n in names])).alias("field"))
    return exploded.withColumn("v", J.lookup(F.col("fk"), F.col("fv"), F.col("field")))


def value_of(v: Column) -> C.Value:
    return C.Value.of(v)


def extract_event_fields(events: DataFrame) -> DataFrame:
    """Top-level fields as name, JSON type and value text."""
    fields = all_fields(events)
    return fields.select(
        *RECORD_KEY,
        "field",
        J.json_kind(F.col("v")).alias("json_type"),
        member_text(F.col("v"), F.col("field")).alias("value_text"),
    )


def record_value(name: str) -> C.Value:
    """A named member of a parsed event record."""
    return field_value(F.lit(name))
