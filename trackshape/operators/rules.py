"""The rule side: change records, rule history, current rules and compiled specs.

Rules are a small control table (one row per event name, plus a change log
that grows with edits, not with events).  Everything here is DataFrame work
over that table; the compiled specs are later broadcast to the event side,
behind a size check (:func:`trackshape.operators.sizing.broadcast_if_bounded`).

A rule text is a JSON object ``{target: [source, type, mode?]}``.  When a
target repeats, the later entry wins.  ``JSONARRAY`` mode ``1`` entries hold a
nested rule ``{sub_target: [source, type]}`` as text in the source slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackshape.functions import json as J
from trackshape.settings import DEFAULT_OPTIONS, JSONARRAY_MODES, NESTED_TYPES, TOP_LEVEL_TYPES, ReshapeOptions

IMAGE = (
    "struct<id: bigint, event_name: string, ta_format: string, app_id: string, remark: string,"
    " create_time: bigint, update_time: bigint>"
)
CHANGE_RECORD = (
    f"struct<before: {IMAGE}, after: {IMAGE}, op: string,"
    " source: struct<ts_ms: bigint, file: string, pos: bigint>, ts_ms: bigint>"
)


#: The file names of a database server's change log end in their number.
LOG_FILE_NUMBER = r"([0-9]+)$"
#: What puts changes in order.  Positions in the server's log count first; feeds of one topic leave them NULL and follow ``seq``.
APPLY_ORDER = ["log_number", "log_pos", "seq", "id_order"]


# ---------------------------------------------------------------- change records


def parse_change_records(binlog: DataFrame) -> DataFrame:
    """Parse change-feed records ``(seq, arrived_at, value)``.

    Adds ``readable`` (the text is one JSON object) and ``rec``, the parsed
    Debezium-style record (``before``/``after`` images, ``op``, ``source``).
    The ``topic`` of a record is kept if there is one.
    """
    readable = J.is_json_object(F.col("value"))
    return binlog.select(
        *[c for c in binlog.columns if c == "topic"],
        "seq",
        "arrived_at",
        "value",
        readable.alias("readable"),
        F.when(readable, F.from_json("value", CHANGE_RECORD)).alias("rec"),
    )


def cdc_after_images(binlog: DataFrame) -> DataFrame:
    """``(seq, event_name, ta_format, arrived_at)`` of change records with an ``after`` image.

    Deletes (``after`` null), records without ``after`` and unreadable records
    are dropped.  A record delivered twice keeps one row per ``seq``.
    """
    parsed = parse_change_records(binlog)
    return parsed.where(F.col("rec.after").isNotNull()).select(
        "seq",
        F.col("rec.after.event_name").alias("event_name"),
        F.col("rec.after.ta_format").alias("ta_format"),
        "arrived_at",
    )


def rule_change_log(binlog: DataFrame) -> DataFrame:
    """Readable change records that carry an ``op``, flattened.

    Columns: seq, op, source_id (after.id, else before.id), before_name,
    event_name and ta_format (from after), commit_ts, arrived_at, plus the
    full images for mirroring.
    """
    parsed = parse_change_records(binlog).where(F.col("rec.op").isNotNull())
    return parsed.select(
        "seq",
        F.col("rec.op").alias("op"),
        F.coalesce(F.col("rec.after.id"), F.col("rec.before.id")).alias("source_id"),
        F.col("rec.before.id").alias("before_id"),
        F.col("rec.before.event_name").alias("before_name"),
        F.col("rec.after.event_name").alias("event_name"),
        F.col("rec.after.ta_format").alias("ta_format"),
        F.timestamp_millis(F.col("rec.source.ts_ms")).alias("commit_ts"),
        "arrived_at",
        F.col("rec.after").alias("after"),
    )


def unreadable_changes(binlog: DataFrame) -> DataFrame:
    """Change records that are not one JSON object or carry no ``op``, with their text."""
    parsed = parse_change_records(binlog)
    return parsed.where(~F.col("readable") | F.col("rec.op").isNull()).select("seq", "arrived_at", "value")


def snapshot_as_changes(snapshot: DataFrame) -> DataFrame:
    """Rule-table rows shaped as change records (``op`` ``r``) ordered before every logged change."""
    return snapshot.select("id", "event_name", "ta_format", F.lit("r").alias("op"))


def rule_changes(snapshot: DataFrame, binlog: DataFrame) -> DataFrame:
    """Every change that names an event, in apply order ``(seq, id_order)``.

    Snapshot rows come first (seq 0, ordered by id), then the change feed's
    after images by seq.  ``valid_from`` is NULL for snapshot rows (in force
    since the start) and the arrival time for logged changes.
    """
    snap = snapshot.select(
        F.lit(0).cast("bigint").alias("seq"),
        F.col("id").alias("id_order"),
        "event_name",
        "ta_format",
        F.lit(None).cast("timestamp").alias("valid_from"),
    )
    cdc = cdc_after_images(binlog).select(
        "seq",
        F.lit(0).cast("bigint").alias("id_order"),
        "event_name",
        "ta_format",
        F.col("arrived_at").alias("valid_from"),
    )
    return snap.unionByName(cdc).where(F.col("event_name").isNotNull())


def latest_rules(snapshot: DataFrame, binlog: DataFrame) -> DataFrame:
    """Last rule text written for each event name; deletes and renames remove nothing.

    Columns: event_name, ta_format (NULL when the last change cleared it), last_seq.
    """
    return latest_from_changes(rule_changes(snapshot, binlog))


def latest_from_changes(changes: DataFrame) -> DataFrame:
    """Last rule text of each name from changes ``(seq, id_order, event_name, ta_format)``."""
    order = F.struct(*[c for c in APPLY_ORDER if c in changes.columns])
    return changes.groupBy("event_name").agg(
        F.max_by("ta_format", order).alias("ta_format"),
        F.max("seq").alias("last_seq"),
    )


def rule_validity_intervals(snapshot: DataFrame, binlog: DataFrame) -> DataFrame:
    """Each rule version with ``[valid_from, valid_to)``; NULL bounds are open.

    A name's snapshot version (the last row by id when several share it) is in
    force from the start; each logged change from its arrival until the next
    change for the same exact name.
    """
    return intervals_from_changes(rule_changes(snapshot, binlog))


def intervals_from_changes(changes: DataFrame) -> DataFrame:
    """Validity intervals from changes ``(seq, id_order, event_name, ta_format, valid_from)``.

    Changes of several topics also have ``log_number`` and ``log_pos``.  One that
    arrives after a later change of its name was never in force and is left out.
    Columns other than ``id_order`` are kept.
    """
    order = [c for c in APPLY_ORDER if c in changes.columns]
    last_snapshot = Window.partitionBy("event_name", F.col("seq") == 0).orderBy(F.col("id_order").desc())
    versions = (
        changes.withColumn("_n", F.row_number().over(last_snapshot))
        .where((F.col("seq") > 0) | (F.col("_n") == 1))
        .drop("_n", "id_order")
    )
    order.remove("id_order")
    later = Window.partitionBy("event_name").orderBy(*order).rowsBetween(1, Window.unboundedFollowing)
    known = [c for c in versions.columns if c not in ("event_name", "seq", "ta_format", "valid_from")]
    intervals = versions.select("event_name", "seq", "ta_format", "valid_from", F.min("valid_from").over(later).alias("valid_to"), *known)
    return intervals.where(F.col("valid_from").isNull() | F.col("valid_to").isNull() | (F.col("valid_from") <= F.col("valid_to")))


def changes_from_log(log: DataFrame) -> DataFrame:
    """Changes naming an event from a rule log ``(seq, source_id, event_name, ta_format, arrived_at, log_number, log_pos)``.

    Copied table rows (op ``r``) come first, by their row id; logged rows by
    their place in the server's log if it is given, then by seq.
    """
    is_snapshot = F.col("op") == "r"
    return log.where(F.col("event_name").isNotNull()).select(
        F.when(is_snapshot, F.lit(0).cast("bigint")).otherwise(F.col("seq")).alias("seq"),
        F.when(is_snapshot, F.col("source_id")).otherwise(F.lit(0)).cast("bigint").alias("id_order"),
        "event_name",
        "ta_format",
        F.when(is_snapshot, F.lit(None)).otherwise(F.col("arrived_at")).cast("timestamp").alias("valid_from"),
        "log_number",
        "log_pos",
    )


def rules_as_of(intervals: DataFrame, instant: Column) -> DataFrame:
    """Rule table as seen at ``instant``: names whose version in force has a rule.

    Columns: event_name, ta_format, rule_seq.
    """
    seen = intervals.where(F.col("valid_from").isNull() | (F.col("valid_from") <= instant))
    in_force = seen.groupBy("event_name").agg(F.max_by(F.struct("seq", "ta_format"), "seq").alias("v"))
    return in_force.where(F.col("v.ta_format").isNotNull()).select(
        "event_name", F.col("v.ta_format").alias("ta_format"), F.col("v.seq").alias("rule_seq")
    )


# ---------------------------------------------------------------- compiling rule texts


def _last_entries(fields: Column) -> Column:
    """Entries of a parsed object keeping only the last occurrence of each key, in order."""
    keys = F.map_keys(fields)
    return F.filter(
        F.map_entries(fields),
        lambda e, i: F.array_position(F.slice(keys, i + 2, F.greatest(F.size(keys), F.lit(1))), e["key"]) == 0,
    )


def _entry_items(v: Column) -> tuple[Column, Column]:
    """Items of a rule entry as strings, and whether it is an array of two or more texts."""
    items = F.try_variant_get(v, "$", "array<string>")
    valid = F.coalesce((F.schema_of_variant(v) == "ARRAY<STRING>") & (F.size(items) >= 2), F.lit(False))
    return items, valid


def _nested_specs(text: Column) -> tuple[Column, Column]:
    """Specs of a nested rule text and whether it is an object of valid entries."""
    fields = J.parse_fields(text)
    is_object = J.is_json_object(text) & fields.isNotNull()

    def spec(e: Column) -> Column:
        items, valid = _entry_items(e["value"])
        return F.struct(
            e["key"].alias("target"),
            J.json_quote(e["key"]).alias("key_json"),
            F.get(items, 0).alias("source"),
            F.get(items, 1).alias("type"),
            valid.alias("valid"),
        )

    specs = F.transform(_last_entries(fields), spec)
    ok = is_object & F.coalesce(F.forall(specs, lambda s: s["valid"]), F.lit(False))
    return F.when(is_object, specs), ok


def compile_rule(text: Column, opts: ReshapeOptions = DEFAULT_OPTIONS) -> Column:
    """Compile rule text into ``struct<ok, all_specs, specs>``.

    ``all_specs`` lists every distinct target (later entry wins) with its
    source, type, mode and validity; ``specs`` keeps those that produce a
    field (known type tag, ``JSONARRAY`` with mode 0 or 1, nested sub-entries
    of nested types).  ``ok`` is false when the text is not a JSON object, an
    entry is not an array of two or more texts, a ``JSONARRAY`` entry has no
    mode, or a mode-1 nested rule is not an object of such entries.
    """
    fields = J.parse_fields(text)
    is_object = J.is_json_object(text) & fields.isNotNull()

    def spec(e: Column) -> Column:
        items, valid = _entry_items(e["value"])
        source, type_, mode = F.get(items, 0), F.get(items, 1), F.get(items, 2)
        nested, nested_ok = _nested_specs(source)
        is_nested = valid & (type_ == "JSONARRAY") & (mode == "1")
        return F.struct(
            e["key"].alias("target"),
            J.json_quote(e["key"]).alias("key_json"),
            e["key"].contains(opts.top_marker).alias("top"),
            source.alias("source"),
            type_.alias("type"),
            mode.alias("mode"),
            valid.alias("valid"),
            F.when(is_nested, nested).alias("nested"),
            F.when(is_nested, nested_ok).otherwise(F.lit(True)).alias("nested_ok"),
        )

    all_specs = F.transform(_last_entries(fields), spec)

    def entry_ok(s: Column) -> Column:
        has_mode = (s["type"] != "JSONARRAY") | s["mode"].isNotNull()
        return s["valid"] & has_mode & s["nested_ok"]

    ok = is_object & F.coalesce(F.forall(all_specs, entry_ok), F.lit(False))

    def produces(s: Column) -> Column:
        plain = s["type"].isin(*[t for t in TOP_LEVEL_TYPES if t != "JSONARRAY"])
        return plain | ((s["type"] == "JSONARRAY") & s["mode"].isin(*JSONARRAY_MODES))

    def keep_nested_types(s: Column) -> Column:
        return s.withField("nested", F.filter(s["nested"], lambda n: n["type"].isin(*NESTED_TYPES)))

    specs = F.transform(F.filter(all_specs, produces), keep_nested_types)
    return F.struct(
        ok.alias("ok"),
        F.when(is_object, all_specs).alias("all_specs"),
        F.when(ok, specs).alias("specs"),
    )


def compiled_rules(rules: DataFrame, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Add ``rule_ok`` and ``specs`` to a DataFrame with a ``ta_format`` column.

    Each distinct rule text is compiled once, then joined back by text.
    """
    from trackshape.operators.sizing import cached_expression

    compile_expr = cached_expression(f"compile_rule:{opts!r}", lambda: compile_rule(F.col("ta_format"), opts))
    distinct = rules.select("ta_format").where(F.col("ta_format").isNotNull()).distinct()
    compiled = distinct.select("ta_format", compile_expr.alias("c")).select(
        "ta_format", F.col("c.ok").alias("rule_ok"), F.col("c.specs").alias("specs")
    )
    return rules.join(compiled, "ta_format", "left")


def expand_rule_specs(rules: DataFrame, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """One row per event_name and distinct target of each rule text that is a JSON object.

    Columns: event_name, target, source, type, mode, valid.
    """
    compiled = rules.where(F.col("ta_format").isNotNull()).select(
        "event_name", compile_rule(F.col("ta_format"), opts).alias("c")
    )
    return compiled.select("event_name", F.explode("c.all_specs").alias("s")).select(
        "event_name",
        F.col("s.target").alias("target"),
        F.col("s.source").alias("source"),
        F.col("s.type").alias("type"),
        F.col("s.mode").alias("mode"),
        F.col("s.valid").alias("valid"),
    )
