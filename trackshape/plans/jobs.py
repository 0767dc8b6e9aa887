"""Batch jobs of the reshaping: full runs, backfills, replays and rule previews.

Every job reads the three inputs from ``data_dir``, attaches rules by a
broadcast join and converts records map-side.  Only the aggregating reports
at the end shuffle, and then only their small partial aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackshape.functions import json as J
from trackshape.operators import rules as R
from trackshape.operators import reshape as RS
from trackshape.operators.sizing import broadcast_if_bounded, matching_paths, new_work_dir, prepare_session
from trackshape.settings import DEFAULT_OPTIONS, ReshapeOptions
from trackshape.sources import tables as T

KEY = RS.RECORD_KEY


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    prepare_session(spark)
    return T.read_raw_events(spark, data_dir), T.read_rule_snapshot(spark, data_dir), T.read_rule_binlog(spark, data_dir)


def current_outcome(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Outcome of every record under the current rules (track record or reason)."""
    raw, snapshot, binlog = _inputs(spark, data_dir)
    return RS.reshape_events(raw, RS.current_rule_specs(snapshot, binlog, opts), opts)


def asof_outcome(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Outcome of every record under the rule version in force when it arrived."""
    raw, snapshot, binlog = _inputs(spark, data_dir)
    return RS.reshape_events(raw, RS.versioned_rule_specs(snapshot, binlog, opts), opts)


# ---------------------------------------------------------------- the job and its steps


def reformat_events(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Every raw record reshaped into a track record with the current rule of its route."""
    return RS.track_records(current_outcome(spark, data_dir, opts))


def quarantine_bad_events(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Every record that yields no track record, with the first reason and the smallest failing target."""
    return RS.rejected_records(current_outcome(spark, data_dir, opts)).select(*KEY, "reason", "target")


def project_by_rules(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """One row per emitted record and produced target, with the value as JSON text."""
    ok = current_outcome(spark, data_dir, opts).where(F.col("reason").isNull())
    targets = ok.select(*KEY, F.explode("conv").alias("c")).where(F.col("c.json").isNotNull())
    return targets.select(*KEY, F.col("c.t").alias("target"), F.col("c.json").alias("value_json"))


def split_envelope(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Top-level (``#``) targets and properties of each emitted record, as two JSON objects."""
    ok = current_outcome(spark, data_dir, opts).where(F.col("reason").isNull())
    return ok.select(*KEY, "top_json", "properties_json")


def emit_track_json(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """The final track record text of each emitted record."""
    ok = current_outcome(spark, data_dir, opts).where(F.col("reason").isNull())
    return ok.select(*KEY, F.col("track").alias("value"))


def _with_rule(spark: SparkSession, data_dir: str, rules_of, opts: ReshapeOptions) -> DataFrame:
    """Object records with a route whose rule, from the rule table and its changes, is not NULL."""
    raw, snapshot, binlog = _inputs(spark, data_dir)
    events = RS.parse_events(raw, opts).where(F.col("is_object") & F.col("route").isNotNull())
    return RS.attach_rules(events, rules_of(snapshot, binlog).withColumnsRenamed({"event_name": "rule_name"})).where("ta_format is not null")


def join_rules(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Object records with a route, joined to the current non-null rule of that route."""
    return _with_rule(spark, data_dir, R.latest_rules, opts).select(*KEY, "route", "ta_format")


def join_rules_asof(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Object records with a route, joined to the rule version in force at their arrival."""

    def versions(snapshot: DataFrame, binlog: DataFrame) -> DataFrame:
        return R.rule_validity_intervals(snapshot, binlog).withColumnRenamed("seq", "rule_seq")

    return _with_rule(spark, data_dir, versions, opts).select(*KEY, "route", "ta_format", "rule_seq")


def nest_fields(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Nested objects built by ``JSONARRAY`` mode-1 entries, one row per record and such target."""
    raw, snapshot, binlog = _inputs(spark, data_dir)
    events = RS.parse_events(raw, opts).where(F.col("is_object") & F.col("route").isNotNull())
    rules = R.latest_rules(snapshot, binlog).where(F.col("ta_format").isNotNull())
    compiled = rules.select(F.col("event_name").alias("rule_name"), R.compile_rule(F.col("ta_format"), opts).alias("c"))
    nested = compiled.select(
        "rule_name",
        F.filter(
            "c.all_specs", lambda s: s["valid"] & (s["type"] == "JSONARRAY") & (s["mode"] == "1")
        ).alias("nested_specs"),
    ).where(F.size("nested_specs") > 0)
    nested = broadcast_if_bounded(nested)
    joined = events.join(nested, events["route"] == nested["rule_name"], "inner")
    old = RS.field_value(F.lit(opts.old_count_field))
    new = RS.field_value(F.lit(opts.new_count_field))
    from trackshape.functions import convert as C

    named = joined.withColumns({"_direction": C.change_direction(old, new, opts), "_by_name": RS.members_by_name()})
    rows = named.select(*KEY, "fk", "ft", "_direction", "_by_name", F.explode("nested_specs").alias("s"))
    typed = F.filter(F.col("s.nested"), lambda n: n["type"].isin("String", "Number", "Boolean", "CHANGETYPE"))
    subs = rows.withColumn("subs", F.when(F.col("s.nested_ok"), RS._nested_subs(typed)))
    json, rejected = RS.nested_object(F.col("subs"))
    rejected = ~F.col("s.nested_ok") | rejected
    return subs.select(*KEY, F.col("s.target").alias("target"), F.when(~rejected, json).alias("result_json"), rejected.alias("rejected"))


# ---------------------------------------------------------------- backfill, replay, preview


def backfill_outcome(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
    opts: ReshapeOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """As-of outcome of the records in ``[start, end)`` of arrival time, with ``event_date`` (UTC+8)."""
    raw, snapshot, binlog = _inputs(spark, data_dir)
    if start is not None:
        raw = raw.where(F.col("kafka_ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        raw = raw.where(F.col("kafka_ts") < F.lit(end).cast("timestamp"))
    outcome = RS.reshape_events(raw, RS.versioned_rule_specs(snapshot, binlog, opts), opts)
    return outcome.withColumn("event_date", RS.arrival_date(opts))


def _in_window(start: str | None, end: str | None) -> Column:
    after = F.col("kafka_ts") >= F.lit(start).cast("timestamp") if start is not None else F.lit(True)
    before = F.col("kafka_ts") < F.lit(end).cast("timestamp") if end is not None else F.lit(True)
    return after & before


def _dates(rows: DataFrame) -> set:
    """Distinct dates of ``rows``: a handful of calendar days, however many rows there are."""
    return {r[0] for r in rows.select("event_date").distinct().collect()}


def _replace_dates(rows: DataFrame, folder: str, emptied: set) -> None:
    """Put ``rows`` in place of what ``folder`` holds for their dates, and nothing in place of the ``emptied`` dates."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(folder)
    nothing = rows.sparkSession.createDataFrame([], rows.drop("event_date").schema)
    for date in sorted(emptied):
        nothing.write.mode("overwrite").parquet(f"{folder}/event_date={date}")


def write_backfill(outcome: DataFrame, out_dir: str, start: str | None = None, end: str | None = None) -> None:
    """Write track records and rejects of the window ``[start, end)`` to folders by ``event_date``.

    Rerunning a window replaces exactly its own rows; rows of other windows
    stay, also those of the same date.  Both outputs keep the record's key and
    account, so that the records of an account can be found again.
    """
    account = F.when(F.col("is_object"), RS.field_value(F.lit("_accountid")).text)
    outcome = outcome.withColumn("account", account).select(
        *KEY, "event_date", "route", "track", "reason", "target", "rule_seq", "kafka_ts", "msg_key", "account", "value"
    ).persist()
    owner = ("kafka_ts", "msg_key", "account")
    tracks = outcome.where(F.col("reason").isNull()).select(*KEY, "event_date", *owner, "route", F.col("track").alias("value"))
    rejects = outcome.where(F.col("reason").isNotNull()).select(*KEY, "event_date", *owner, "reason", "target", "rule_seq", "value")
    spark = outcome.sparkSession
    for rows, folder in ((tracks, f"{out_dir}/tracks"), (rejects, f"{out_dir}/rejects")):
        emptied = set()
        if matching_paths(spark, f"{folder}/event_date=*"):
            old = spark.read.schema(rows.schema).parquet(folder)
            replaced = _dates(old.where(_in_window(start, end)))
            new = _dates(rows)
            others = old.where(~_in_window(start, end) & F.col("event_date").isin(*(replaced | new)))
            emptied = replaced - new - _dates(others)
            rows = rows.unionByName(others)
        _replace_dates(rows, folder, emptied)
    outcome.unpersist()


def remove_accounts(spark: SparkSession, out_dir: str, accounts: Sequence[str]) -> DataFrame:
    """Remove all records of ``accounts`` from the outputs of :func:`write_backfill`.

    A record belongs to an account when its key or its account id equals it.
    Only dates that hold such records are written anew.  Returns, for every
    date, how many track records and rejects were removed and kept.
    """
    listed = F.coalesce(F.col("msg_key").isin(*accounts), F.lit(False)) | F.coalesce(F.col("account").isin(*accounts), F.lit(False))
    counts = {}
    for kind in ("tracks", "rejects"):
        folder = f"{out_dir}/{kind}"
        stored = spark.read.parquet(folder)
        for date, removed, kept in stored.groupBy("event_date").agg(F.count_if(listed), F.count_if(~listed)).collect():
            counts.setdefault(date, {})[kind] = (removed, kept)
        touched = {date: c[kind] for date, c in counts.items() if c.get(kind, (0, 0))[0]}
        if touched:
            rest = stored.where(~listed & F.col("event_date").isin(*touched))
            _replace_dates(rest, folder, {date for date, (_, kept) in touched.items() if not kept})
    rows = [(date, *(c.get(kind, (0, 0))[i] for i in (0, 1) for kind in ("tracks", "rejects"))) for date, c in counts.items()]
    return spark.createDataFrame(
        rows, "event_date date, tracks_removed bigint, rejects_removed bigint, tracks_kept bigint, rejects_kept bigint"
    )


def purge_accounts(spark: SparkSession, data_dir: str, accounts: Sequence[str] = ("3_9000001",)) -> DataFrame:
    """Backfill all records, then remove those of some accounts (by default the load-test account) from the output."""
    out_dir = new_work_dir(spark, "purge")
    write_backfill(backfill_outcome(spark, data_dir), out_dir)
    return remove_accounts(spark, out_dir, accounts)


def backfill_track_records(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
    opts: ReshapeOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Backfill a window with the rule version in force at arrival, written to date folders.

    The output lands below the cluster's shared checkpoint folder; the
    written track records are returned.
    """
    out_dir = new_work_dir(spark, "backfill")
    write_backfill(backfill_outcome(spark, data_dir, start, end, opts), out_dir, start, end)
    return spark.read.parquet(f"{out_dir}/tracks").select(*KEY, "event_date", "route", "value")


def track_records_per_rule_version(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Track records produced under each rule version over all time, with first and last arrival."""
    ok = asof_outcome(spark, data_dir, opts).where(F.col("reason").isNull())
    return ok.groupBy("route", "rule_seq").agg(
        F.count("*").alias("records"), F.min("kafka_ts").alias("first_ts"), F.max("kafka_ts").alias("last_ts")
    )


def replay_rejects(rejects: DataFrame, rule_specs: DataFrame, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Track records of stored rejects that the given rules now convert, once each.

    Only records rejected for a rule reason (``no_rule``, ``bad_rule``,
    ``bad_value``) are tried again.
    """
    again = rejects.where(F.col("reason").isin("no_rule", "bad_rule", "bad_value")).select(*KEY, "kafka_ts", "msg_key", "value")
    return RS.track_records(RS.reshape_events(again.dropDuplicates(KEY), rule_specs, opts))


def reprocess_rejects(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Backfill all records, replay the stored rejects against the current rules, and write those recovered."""
    out_dir = new_work_dir(spark, "replay")
    write_backfill(backfill_outcome(spark, data_dir, opts=opts), out_dir)
    current = RS.current_rule_specs(*_inputs(spark, data_dir)[1:], opts)
    replay_rejects(spark.read.parquet(f"{out_dir}/rejects"), current, opts).write.parquet(f"{out_dir}/recovered")
    return spark.read.parquet(f"{out_dir}/recovered")


# ---------------------------------------------------------------- typed tables per route

#: Column type of a target by the tag of its rule entry.
COLUMN_TYPES = {
    "String": "STRING", "REMINDTYPE": "STRING", "JSONARRAY": "STRING", "Number": "DECIMAL(38,0)",
    "Boolean": "BOOLEAN", "Zone": "INT", "Date": "TIMESTAMP", "Array": "ARRAY<STRING>",
}


def _typed_value(json: Column, tag: str, opts: ReshapeOptions) -> Column:
    """A converted target's JSON text as a value of its column type."""
    text = F.try_variant_get(F.try_parse_json(json), "$", "string")
    if tag == "Date":
        return F.concat(text, F.lit(f"{opts.zone_hours:+03d}:00")).try_cast("timestamp")
    if tag == "Array":
        return F.from_json(json, "array<string>")
    return text if tag in ("String", "REMINDTYPE") else json.try_cast(COLUMN_TYPES[tag])


def write_track_tables(outcome: DataFrame, rule_specs: DataFrame, out_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Write one typed table per route to ``out_dir/tables/<digest of the route>``, and report what each column holds.

    All records are converted once and laid out by route; each table is then
    made from its own folder.  A target whose name differs from an earlier one
    only by case gets its position as a suffix.  Loading again replaces the tables.
    """
    spark = outcome.sparkSession
    values = F.map_from_entries(F.transform("conv", lambda c: F.struct(c["t"], c["json"])))
    staged = outcome.where(F.col("reason").isNull()).select(*KEY, F.md5("route").alias("table"), values.alias("v"))
    staged.write.mode("overwrite").partitionBy("table").parquet(f"{out_dir}/by_route")
    filled = {p.rsplit("=", 1)[1] for p in matching_paths(spark, f"{out_dir}/by_route/table=*")}
    # One row per rule, not per record.
    rules = [r for r in rule_specs.where("rule_ok").select("rule_name", F.md5("rule_name"), "specs.target", "specs.type").collect() if r[1] in filled]

    def load(rule) -> list[tuple]:
        route, table, targets, tags = rule
        typed = {t: (tag, _typed_value(F.col("v")[t], tag, opts)) for t, tag in zip(targets, tags) if t != "#type"}
        typed["#type"] = ("String", F.lit(opts.track_type))
        names = [t if t.lower() not in [u.lower() for u in list(typed)[:i]] else f"{t}_{i}" for i, t in enumerate(typed)]
        columns = [value.alias(name) for name, (_, value) in zip(names, typed.values())]
        path = f"{out_dir}/tables/{table}"
        spark.read.parquet(f"{out_dir}/by_route/table={table}").select(*KEY, *columns).write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        records, *counts = stored.agg(F.count("*"), *[F.count(stored[f"`{name}`"]) for name in names]).first()
        return [(route, t, COLUMN_TYPES[tag], records, n) for (t, (tag, _)), n in zip(typed.items(), counts)]

    with ThreadPoolExecutor(8) as pool:
        report = [row for rows in pool.map(load, rules) for row in rows]
    return spark.createDataFrame(report, "route string, target string, column_type string, records bigint, filled bigint")


def load_track_tables(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Load the track records of all routes into typed tables, and report what each column holds."""
    specs = RS.current_rule_specs(*_inputs(spark, data_dir)[1:], opts)
    return write_track_tables(current_outcome(spark, data_dir, opts), specs, new_work_dir(spark, "tables"), opts)


# ---------------------------------------------------------------- corrections and previews


def events_by_edit(raw: DataFrame, snapshot: DataFrame, binlog: DataFrame, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Routed object records with the rule at their arrival, and whether its text is ``edited`` since."""
    events = RS.parse_events(raw, opts).where(F.col("is_object") & F.col("route").isNotNull())
    current = RS.current_rule_specs(snapshot, binlog, opts)
    now = broadcast_if_bounded(current.select(F.col("rule_name").alias("_name"), F.col("ta_format").alias("_text")))
    then = RS.attach_rules(events, RS.versioned_rule_specs(snapshot, binlog, opts))
    edited = ~F.equal_null("ta_format", "_text")
    return then.join(now, F.col("route") == F.col("_name"), "left").withColumn("edited", edited).drop("_name", "_text")


def values_before_and_after(edited: DataFrame, current: DataFrame, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Track records of events under the rule they carry (``old_value``) and under the ``current`` one (``new_value``)."""
    emitted = F.when(F.col("reason").isNull(), F.col("track"))
    events = [c for c in edited.columns if c not in ("ta_format", "rule_seq", "rule_ok", "specs", "edited")]
    before = RS.reshape_parsed(edited, opts).select(*events, emitted.alias("old_value"))
    # The generator makes each new value once, however often later filters use it.
    made = F.inline(F.array(F.struct(emitted.alias("new_value"))))
    return RS.reshape_parsed(RS.attach_rules(before, current), opts).select(*KEY, "route", "old_value", made)


def track_corrections(raw: DataFrame, snapshot: DataFrame, binlog: DataFrame, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Records whose track record under the current rules differs from the one under the rule at arrival.

    ``change`` says what to do downstream: ``add``, ``replace`` or ``withdraw``.
    Records whose rule text has not changed are left out before any
    conversion; the others are converted twice in one pass, without a shuffle.
    """
    edited = events_by_edit(raw, snapshot, binlog, opts).where("edited")
    after = values_before_and_after(edited, RS.current_rule_specs(snapshot, binlog, opts), opts)
    parsed_same = F.equal_null(F.to_json(F.parse_json("old_value")), F.to_json(F.parse_json("new_value")))
    same = F.equal_null("old_value", "new_value") | parsed_same
    change = F.when(F.col("old_value").isNull(), "add").when(F.col("new_value").isNull(), "withdraw").otherwise("replace")
    return after.where(~same).select(*KEY, "route", change.alias("change"), "old_value", "new_value")


def restate_track_history(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Write the corrections that bring past track records to the current rules, and return them."""
    out_dir = new_work_dir(spark, "corrections")
    track_corrections(*_inputs(spark, data_dir), opts).write.parquet(f"{out_dir}/corrections")
    return spark.read.parquet(f"{out_dir}/corrections")


def preview_rule_change(
    spark: SparkSession, data_dir: str, route: str | None = None, candidate: str | None = None,
    opts: ReshapeOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Per record of ``route``, its current track record and the one a candidate rule would give.

    By default the route is the busiest one with a current rule, and the
    candidate is its current rule without its last target (a typical edit).
    """
    raw, snapshot, binlog = _inputs(spark, data_dir)
    events = RS.parse_events(raw, opts).where(F.col("is_object"))
    current_specs = RS.current_rule_specs(snapshot, binlog, opts)
    if route is None or candidate is None:
        route, candidate = _default_preview(events, current_specs, route)
    mine = events.where(F.col("route") == route).select(*KEY, "kafka_ts", "msg_key", "value")
    current = RS.reshape_events(mine, current_specs, opts).select(
        *KEY, F.when(F.col("reason").isNull(), F.col("track")).alias("current_value")
    )
    cand_specs = R.compiled_rules(
        spark.createDataFrame([(route, candidate)], "rule_name string, ta_format string"), opts
    ).withColumn("rule_seq", F.lit(None).cast("bigint"))
    cand = RS.reshape_events(mine, cand_specs, opts).select(
        *KEY,
        F.when(F.col("reason").isNull(), F.col("track")).alias("candidate_value"),
        F.col("reason").alias("candidate_reason"),
    )
    both = current.join(cand, KEY)
    cur_v = F.try_parse_json(F.col("current_value"))
    cand_v = F.try_parse_json(F.col("candidate_value"))
    changed = ~F.equal_null(F.to_json(cur_v), F.to_json(cand_v))
    return both.select(*KEY, "current_value", "candidate_value", "candidate_reason", changed.alias("changed"))


def _default_preview(events: DataFrame, current_specs: DataFrame, route: str | None) -> tuple[str, str]:
    """The busiest routed name with a valid current rule, and that rule minus its last entry."""
    ok_rules = current_specs.where("rule_ok").select("rule_name", "ta_format")
    if route is None:
        counts = events.groupBy("route").count()
        top = counts.join(ok_rules, counts["route"] == ok_rules["rule_name"]).orderBy(F.desc("count"), "route").first()
        route, text = top["route"], top["ta_format"]
    else:
        text = ok_rules.where(F.col("rule_name") == route).first()["ta_format"]
    import json as pyjson

    entries = pyjson.loads(text, object_pairs_hook=list)
    return route, pyjson.dumps(dict(entries[:-1]), ensure_ascii=False)


def typed_track_columns(
    spark: SparkSession, data_dir: str, route: str | None = None, opts: ReshapeOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Track records of one route as typed columns, one per target of its current rule.

    The JSON schema of the route's records is taken from its current rule, so
    downstream tables get real types (numbers as DECIMAL(38,0), flags as
    BOOLEAN, lists as ARRAY<STRING>) instead of text.  By default the busiest
    route with a valid rule is used.
    """
    outcome = current_outcome(spark, data_dir, opts)
    ok = outcome.where(F.col("reason").isNull())
    if route is None:
        route = ok.groupBy("route").count().orderBy(F.desc("count"), "route").first()["route"]
    mine = ok.where(F.col("route") == route)
    spec_rows = (
        RS.current_rule_specs(*_inputs(spark, data_dir)[1:], opts)
        .where(F.col("rule_name") == route)
        .select(F.explode("specs").alias("s"))
        .select("s.target", "s.type", "s.mode", "s.top")
        .collect()
    )
    sql_types = {"String": "string", "Number": "decimal(38,0)", "Boolean": "boolean", "Zone": "int",
                 "Date": "string", "Array": "array<string>", "REMINDTYPE": "string"}
    cols = [*KEY]
    for row in spec_rows:
        if row["target"] == "#type":
            continue
        path = row["target"] if row["top"] else f"properties.{row['target']}"
        if row["type"] in sql_types:
            typed = F.try_variant_get(F.try_parse_json("track"), _json_path(path), sql_types[row["type"]])
        else:
            typed = F.to_json(F.try_variant_get(F.try_parse_json("track"), _json_path(path), "variant"))
        cols.append(typed.alias(row["target"]))
    return mine.select(*cols)


def _json_path(path: str) -> str:
    parts = path.split(".", 1) if path.startswith("properties.") else [path]
    return "$" + "".join("['" + p.replace("'", "\\'") + "']" for p in parts)
