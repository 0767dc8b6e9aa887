"""Jobs on finished track records: account retention, and the comparison of two outputs."""

from __future__ import annotations

import json
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackshape.operators import reshape as RS
from trackshape.plans import jobs

_TIME = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}\z"


def retention(tracks: DataFrame) -> DataFrame:
    """For accounts first seen on ``first_day``, how many are active on each later ``day``.

    Days are the dates written in ``#time``; records without an account or such
    a time do not count.  Each account is one row in the shuffle, with the set of its days.
    """

    def member(name: str) -> Column:
        return F.try_variant_get("record", F.lit(f"$['{name}']"), "string")

    # The generator keeps the filter on missing values above it, so that each record is made and parsed once.
    found = F.struct(member("#account_id").alias("account"), member("#time").alias("time"))
    seen = tracks.select(F.try_parse_json("value").alias("record")).select(F.inline(F.array(found)))
    day = F.when(F.col("time").rlike(_TIME), F.substring("time", 1, 10).try_cast("date"))
    days = seen.select("account", day.alias("day")).dropna().groupBy("account").agg(F.collect_set("day").alias("days"))
    active = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day")).groupBy("first_day", "day").agg(
        F.count("*").alias("active")
    )
    accounts = F.max(F.when(F.col("day") == F.col("first_day"), F.col("active"))).over(Window.partitionBy("first_day"))
    return active.select("first_day", "day", F.date_diff("day", "first_day").alias("days_after"), accounts.alias("accounts"), "active")


def account_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily retention of accounts from the track records under the current rules."""
    return retention(jobs.reformat_events(spark, data_dir))


def _number(text: str) -> bytes:
    """A JSON number's exact value, whatever way it is written."""
    sign, digits, exponent = Decimal(text).as_tuple()
    written = "".join(map(str, digits)).lstrip("0")
    short = written.rstrip("0")
    return f"{'-' * sign}{short}e{exponent + len(written) - len(short)}".encode() if short else b"0"


def _integer(text: str) -> bytes:
    """The same for an integer, without the cost of a decimal for most."""
    short = text.rstrip("0")
    return f"{short}e{len(text) - len(short)}".encode() if short.isdigit() else _number(text)


def _parsed(text: str | None) -> str | None:
    """The same text for all messages that are equal as parsed JSON; other text stands for itself."""
    if text is None:
        return None
    try:
        return repr(json.loads(text, parse_int=_integer, parse_float=_number, object_pairs_hook=lambda p: tuple(sorted(dict(p).items()))))
    except ValueError:
        return text


def _all_parsed(texts: pa.Array) -> pa.Array:
    return pa.array([_parsed(t) for t in texts.to_pylist()], pa.string())


def one_sided_records(old: DataFrame, new: DataFrame) -> DataFrame:
    """Messages ``value`` that only one of two outputs holds, and how often.

    Messages are equal when they are as parsed JSON: the order of members and
    the spelling of numbers do not matter, exact values do.  Delivery is at
    least once, so a message in both is left out however many copies each has.
    """
    return _one_sided(_side(old, "old", "old").unionByName(_side(new, "new", "new")))


def _side(messages: DataFrame, first: str, last: str) -> DataFrame:
    return messages.select("value", F.lit(first).alias("first"), F.lit(last).alias("last"))


def _one_sided(sides: DataFrame) -> DataFrame:
    """The same for messages with the ``first`` and ``last`` name of the outputs that hold them."""
    same = F.sha2(F.arrow_udf(_all_parsed, "string")("value"), 256)
    found = sides.withColumn("same", same).groupBy("same").agg(
        F.max("last").alias("other"), F.min("first").alias("only_in"), F.min("value").alias("value"), F.count("*").alias("copies")
    )
    return found.where(F.col("only_in") == F.col("other")).select("only_in", "value", "copies")


def compare_track_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track records that only the rules at arrival (``old``) or only the current rules (``new``) give.

    Records whose rule text has not changed since give the same message in both, so they are converted once.
    """
    inputs = jobs._inputs(spark, data_dir)
    events = jobs.events_by_edit(*inputs)
    both = RS.track_records(RS.reshape_parsed(events.where("not edited")))
    changed = jobs.values_before_and_after(events.where("edited"), RS.current_rule_specs(*inputs[1:]))
    values = F.array(*[F.struct(F.col(f"{side}_value").alias("value"), F.lit(side).alias("first"), F.lit(side).alias("last")) for side in ("old", "new")])
    return _one_sided(_side(both, "old", "new").unionByName(changed.select(F.inline(values)).where("value is not null")))
