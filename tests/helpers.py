"""Builders of small made-up event records and rule tables for tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from trackshape.operators import rules as R

TS = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def raw_events(spark, bodies):
    """Event records with offsets 0..n-1 in partition 0; bodies are JSON text (or None)."""
    rows = [(0, i, TS + dt.timedelta(seconds=i), "game_events", None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, topic string, msg_key string, value string"
    )


def rule_specs(spark, rules: dict):
    """Compiled current rules from ``{event_name: rule_text}`` (texts may be dicts)."""
    rows = [(n, t if isinstance(t, str) or t is None else json.dumps(t)) for n, t in rules.items()]
    df = spark.createDataFrame(rows, "rule_name string, ta_format string")
    return R.compiled_rules(df).withColumn("rule_seq", F.lit(0).cast("bigint"))


def by_offset(df, *cols):
    return {r["kafka_offset"]: (r[cols[0]] if len(cols) == 1 else tuple(r[c] for c in cols)) for r in df.collect()}
