"""The event side: parse, route, attach rules, convert and assemble track records.

The plan is map-only over events: each record is parsed once, joined to the
broadcast rule specs of its route, and converted inside higher-order functions
driven by the spec arrays.  Rules are data, so the plan has the same size for
five rules or five thousand, and a rule edit needs no new plan.

:func:`reshape_events` returns one outcome row per input record: either a
track record (``reason`` NULL) or the reason it yields none.  Track output and
rejects are two filters of that one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackshape.functions import convert as C
from trackshape.functions import json as J
from trackshape.operators import rules as R
from trackshape.operators.sizing import broadcast_if_bounded, cached_expression
from trackshape.settings import DEFAULT_OPTIONS, ReshapeOptions

RECORD_KEY = ["kafka_partition", "kafka_offset"]


# ---------------------------------------------------------------- parsing and routing


def filter_json_objects(raw: DataFrame) -> DataFrame:
    """Records whose value is exactly one JSON object; every other record is dropped."""
    return raw.where(J.is_json_object(F.col("value")))


def parse_events(raw: DataFrame, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Add ``is_object``, ``written``, ``fk``/``fv`` (members, last first), ``ft``, ``raw_name`` and ``route``.

    ``written`` maps members to their texts as written (strings without quotes
    and escapes, JSON null as NULL); most work needs no more, so that the
    variants ``fv`` are only made where they are used.
    ``ft`` holds the members' texts where a record has integers too long for a
    variant (see :func:`member_text`), else NULL.
    ``raw_name`` is the name field as text (NULL when missing or JSON null);
    ``route`` maps the raw reminder names to their shared rule name.
    """
    value, is_object = F.col("value"), F.col("is_object")
    parsed = raw.withColumn("written", F.from_json(value, "map<string,string>")).withColumn(
        "is_object", F.coalesce(F.col("written").isNotNull() & J.is_one_value(value), F.lit(False))
    )
    keyed = parsed.withColumns({
        "written": F.when(is_object, F.col("written")),
        "fk": J.last_keys(F.when(is_object, F.col("written"))),
        "fv": J.last_values(F.when(is_object, J.parse_fields(value))),
        "ft": F.when(is_object, J.long_number_texts(value)),
    })
    name = F.lit(opts.name_field)
    text = J.lookup(F.col("fk"), J.last_values(F.col("written")), name)
    rewritten = F.regexp_like(text, F.lit(f"^(?:{J.REWRITTEN})"))
    named = keyed.withColumn("raw_name", F.when(rewritten, J.variant_text(J.member(J.parse_fields(value), name))).otherwise(text))
    return named.withColumn("route", C.alias_route(F.col("raw_name"), opts))


def member_text(v: Column, name: Column, schema: Column | None = None) -> Column:
    """Text of member ``name`` with the variant ``v`` (and its schema, if known); an integer keeps all its digits."""
    is_number = J.kind_of_schema(F.schema_of_variant(v) if schema is None else schema) == "number"
    digits = F.when(F.col("ft").isNotNull() & is_number, J.lookup(F.col("fk"), F.col("ft"), name))
    return F.when(F.regexp_like(digits, F.lit(r"^-?[0-9]+\z")), digits).otherwise(J.variant_text(v))


def field_value(name: Column) -> C.Value:
    """A top-level member of a parsed event, by (possibly computed) name."""
    return C.Value.of(J.lookup(F.col("fk"), F.col("fv"), name))


# ---------------------------------------------------------------- attaching rules


def current_rule_specs(snapshot: DataFrame, binlog: DataFrame, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Compiled current rules: ``(rule_name, ta_format, rule_seq, rule_ok, specs)``, non-null rules only."""
    return compile_latest(R.latest_rules(snapshot, binlog), opts)


def compile_latest(latest: DataFrame, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Compiled rules from the last text of each name (see :func:`current_rule_specs`)."""
    return R.compiled_rules(latest.where(F.col("ta_format").isNotNull()), opts).select(
        F.col("event_name").alias("rule_name"), "ta_format", F.col("last_seq").alias("rule_seq"), "rule_ok", "specs"
    )


def versioned_rule_specs(snapshot: DataFrame, binlog: DataFrame, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Compiled rule versions with validity intervals (NULL rules kept: they stop events)."""
    return compile_intervals(R.rule_validity_intervals(snapshot, binlog), opts)


def compile_intervals(intervals: DataFrame, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Compiled rule versions from validity intervals (see :func:`versioned_rule_specs`)."""
    return R.compiled_rules(intervals, opts).select(
        F.col("event_name").alias("rule_name"),
        "ta_format",
        F.col("seq").alias("rule_seq"),
        "valid_from",
        "valid_to",
        "rule_ok",
        "specs",
    )


#: A name may have fewer than two to the power of this many versions.
_VERSION_BITS = 24


def attach_rules(events: DataFrame, rule_specs: DataFrame) -> DataFrame:
    """Left-join parsed events to the rule of their route; as-of when rules carry intervals.

    The rule side is broadcast when its size is bounded, so events are never
    shuffled.  With ``valid_from``/``valid_to`` columns, an event gets the
    version in force at its arrival time ``kafka_ts``.  All versions of a name
    are one sorted array, so an event meets one row and searches it by halves.
    Adds the columns ``ta_format``, ``rule_seq``, ``rule_ok`` and ``specs`` of the
    rules, as far as they have them; ``specs`` come grouped by how they convert.
    """
    carried = [c for c in ("ta_format", "rule_seq", "rule_ok", "specs") if c in rule_specs.columns]
    if "specs" in carried:
        rule_specs = rule_specs.withColumn("specs", cached_expression("grouped_specs", lambda: grouped_specs(F.col("specs"))))
    if "valid_from" not in rule_specs.columns:
        specs = broadcast_if_bounded(rule_specs.select("rule_name", *carried))
        return events.join(specs, F.col("route") == F.col("rule_name"), "left").select(*events.columns, *carried)
    started = F.coalesce("valid_from", F.lit("0001-01-01").cast("timestamp")).alias("started")
    lasting = rule_specs.where("valid_from is null or valid_to is null or valid_from < valid_to")
    histories = lasting.groupBy("rule_name").agg(F.sort_array(F.collect_list(F.struct(started, *carried))).alias("_versions"))
    versions, steps = F.col("_versions"), F.array(*[F.lit(1 << bit) for bit in reversed(range(_VERSION_BITS))])

    def further(n: Column, step: Column) -> Column:
        return F.when(F.get(versions, n + step - 1)["started"] <= F.col("kafka_ts"), n + step).otherwise(n)

    joined = events.join(broadcast_if_bounded(histories), F.col("route") == F.col("rule_name"), "left")
    found = joined.withColumn("_version", F.get(versions, F.aggregate(steps, F.lit(0), further) - 1))
    return found.select(*events.columns, *[F.col(f"_version.{c}").alias(c) for c in carried])


# ---------------------------------------------------------------- conversion


def _is_mode(s: Column, mode: str) -> Column:
    return (s["type"] == "JSONARRAY") & (s["mode"] == mode)


#: Specs are converted group by group, so that each runs only the expressions of its own type.
_GROUPS = {
    "texts": lambda s: s["type"] == "String",
    "numbers": lambda s: s["type"] == "Number",
    "flags": lambda s: s["type"] == "Boolean",
    "times": lambda s: s["type"] == "Date",
    "constants": lambda s: s["type"].isin("Zone", "REMINDTYPE"),
    "lists": lambda s: s["type"] == "Array",
    "wrapped": lambda s: _is_mode(s, "0"),
    "nested": lambda s: _is_mode(s, "1"),
}


#: In place of a JSON text: the source value cannot be converted.
_REJECTED = "!"


def grouped_specs(specs: Column) -> Column:
    """What converting needs of a rule: the sources of each group, and for all targets in that order names and places.

    ``top``, ``props`` and ``head`` hold the quoted key with its colon where a
    target belongs to that part of the record, else NULL.
    """
    reads = {"constants": "type", "nested": "nested"}
    members = {name: F.filter(specs, of) for name, of in _GROUPS.items()}
    ordered = F.concat(*members.values())

    def keys(belongs) -> Column:
        return F.transform(ordered, lambda s: F.when(belongs(s), F.concat(s["key_json"], F.lit(":"))))

    return F.struct(
        *[group.getField(reads.get(name, "source")).alias(name) for name, group in members.items()],
        ordered.getField("target").alias("targets"),
        keys(lambda s: s["top"]).alias("top"),
        keys(lambda s: ~s["top"]).alias("props"),
        keys(lambda s: s["top"] & (s["target"] != "#type")).alias("head"),
    )


def _last_by_name(values: Column, unrepeated: Column) -> Column:
    """Map of names to the last of their ``values``; ``unrepeated`` is that map where no name repeats."""
    pairs = F.zip_with("fk", values, lambda k, v: F.struct(k.alias("k"), v.alias("v")))
    last = F.filter(pairs, lambda p, i: F.array_position(F.col("fk"), p["k"]) == i + 1)
    return F.when(F.size(F.array_distinct("fk")) < F.size("fk"), F.map_from_entries(last)).otherwise(unrepeated)


def members_by_name() -> Column:
    """Members of a parsed event as a map with the last value of each name.

    Nested rules look up many members inside higher-order functions, where searching
    a map costs far less than ``array_position``.
    """
    fields = J.parse_fields(F.col("value"))
    return _last_by_name(J.last_values(fields), fields)


def texts_by_name() -> Column:
    """The same with the texts of the members as written.

    Most members convert by their text alone, which costs far less than reading a variant.
    """
    return _last_by_name(J.last_values(F.col("written")), F.col("written"))


def _member(name: Column) -> Column:
    return F.try_element_at(F.col("_by_name"), name)


def _with_value(s: Column) -> Column:
    """Look up a spec's source member and add its variant."""
    return s.withField("v", _member(s["source"]))


def _with_kind(s: Column) -> Column:
    return s.withField("kind", J.kind_of_schema(s["schema"])).withField("text", member_text(s["v"], s["source"], s["schema"]))


def _valued(specs: Column) -> Column:
    """Specs with the variant, JSON kind and text of their source, each computed once."""
    found = F.transform(specs, _with_value)
    return F.transform(F.transform(found, lambda s: s.withField("schema", F.schema_of_variant(s["v"]))), _with_kind)


def _value(s: Column) -> C.Value:
    return C.Value(s["v"], s["kind"], s["text"])


def _nested_result(n: Column) -> Column:
    """A converted nested sub-entry: ``struct<k, json, rej>``."""
    val = _value(n)
    t = n["type"]
    number = n["num"]
    boolean = n["bool"]
    direction = F.col("_direction")
    json = (
        F.when(t == "String", J.json_quote(val.text))
        .when(t == "Number", number.cast("string"))
        .when(t == "Boolean", C.boolean_json(boolean))
        .when(t == "CHANGETYPE", J.json_quote(direction))
    )
    rej = (
        F.when(t == "Number", C.number_rejected(val, number))
        .when(t == "Boolean", boolean.isNull())
        .when(t == "CHANGETYPE", direction.isNull())
        .otherwise(F.lit(False))
    )
    return F.struct(n["key_json"].alias("k"), json.alias("json"), rej.alias("rej"))


def _nested_subs(nested: Column) -> Column:
    """Convert the sub-entries of a nested rule; reads :func:`members_by_name` as ``_by_name``."""
    typed = F.transform(
        _valued(nested),
        lambda n: n.withField("num", F.when(n["type"] == "Number", C.integer_value(_value(n)))).withField(
            "bool", F.when(n["type"] == "Boolean", C.boolean_value(_value(n)))
        ),
    )
    return F.transform(typed, _nested_result)


def nested_object(subs: Column) -> tuple[Column, Column]:
    """JSON text of the object that converted sub-entries make, and whether one of them is rejected."""
    members = F.transform(subs, lambda n: F.when(n["json"].isNotNull(), F.concat(n["k"], F.lit(":"), n["json"])))
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}")), F.coalesce(F.exists(subs, lambda n: n["rej"]), F.lit(False))


def _with_member(name: Column, text: Column, use) -> Column:
    """``use`` of member ``name``, written as ``text``, as a :class:`C.Value` whose parts are computed once."""

    def known(v: Column, kind: Column) -> Column:
        digits = (kind == "number") & F.regexp_like(text, F.lit(J.LONG_DIGITS))
        return J.once(F.when(digits, text).otherwise(J.variant_text(v)), lambda x: use(C.Value(v, kind, x)))

    return J.once(J.member(J.parse_fields(F.col("value")), name), lambda v: J.once(J.json_kind(v), lambda kind: known(v, kind)))


def convert_specs(specs: Column, opts: ReshapeOptions = DEFAULT_OPTIONS) -> Column:
    """JSON texts of all targets of a record's rule (:func:`grouped_specs`), in the order of its ``targets``.

    A target that is left out is NULL, a rejected one ``_REJECTED``.  The specs
    drive the work, not the plan.  Texts that mean the same whatever JSON type
    they come from are converted at once; only others need their type.
    Reads :func:`texts_by_name` as ``_texts``.
    """
    rejected, aliased = F.lit(_REJECTED), C.is_aliased(F.col("raw_name"), opts)

    def by_text(name: str, convert) -> Column:
        return F.zip_with(specs[name], F.transform(specs[name], lambda source: F.try_element_at(F.col("_texts"), source)), convert)

    def quoted(source: Column, text: Column) -> Column:
        def cut(text: Column) -> Column:
            return J.quoted(C.truncate_string(text, opts))

        named = F.when((source == opts.name_field) & aliased, J.json_quote(F.col("route")))
        plain = F.regexp_like(text, F.lit(J.plain_text(opts.truncate_at)))
        rewritten = F.regexp_like(text, F.lit(f"^(?:{J.REWRITTEN})"))
        return (
            named.when(plain, F.concat(F.lit('"'), text, F.lit('"')))
            .when(rewritten, _with_member(source, text, lambda x: cut(x.text)))
            .when(text.isNotNull(), cut(text))
        )

    def number(source: Column, text: Column) -> Column:
        def typed(x: C.Value) -> Column:
            return J.once(C.integer_value(x), lambda n: F.when(C.number_rejected(x, n), rejected).otherwise(n.cast("string")))

        whole = text.isNull() | F.regexp_like(text, F.lit(C.PLAIN_INTEGER))
        return F.when(whole, text).when(~text.isin("", "null", "NULL"), _with_member(source, text, typed))

    def flag(source: Column, text: Column) -> Column:
        typed = _with_member(source, text, lambda x: F.coalesce(C.boolean_json(C.boolean_value(x)), rejected))
        no, yes = (*C.FALSE_TEXT, "false", "FALSE", "False"), (*C.TRUE_TEXT, "true", "TRUE", "True")
        return F.when(text.isNull() | text.isin(*no), "false").when(text.isin(*yes), "true").otherwise(typed)

    def instant(source: Column, text: Column) -> Column:
        typed = _with_member(source, text, lambda x: C.event_instant_ms(x, opts))
        return F.when(F.regexp_like(text, F.lit(C.PLAIN_INTEGER)), text.cast("bigint")).when(text.isNotNull(), typed)

    def time(ms: Column) -> Column:
        valid = C.within_years(ms).isNotNull()
        return F.when(valid, F.concat(F.lit('"'), C.format_instant(ms, opts), F.lit('"'))).otherwise(rejected)

    def items(source: Column, text: Column) -> Column:
        delimited = F.regexp_like(text, F.lit(J.PLAIN_LIST)) | (~text.contains("{") & F.regexp_like(text, F.lit(J.plain_text())))
        wrapped = F.regexp_like(text, F.lit(J.PLAIN_OBJECT)) & J.is_json_object(text)
        found = (
            F.when(delimited, C.delimited_items(text))
            .when(wrapped, C.object_items(J.member(J.parse_fields(text), source)))
            .when(text.isNotNull(), _with_member(source, text, lambda x: C.array_items(x, source)))
        )
        return F.coalesce(F.to_json(found), rejected)

    def unwrapped(source: Column, text: Column) -> Column:
        def typed(x: C.Value) -> Column:
            return J.once(C.wrapped_member(x, source), lambda v: F.when(v.isNotNull(), C.unwrapped_json(v)).when(~C.is_object_value(x), rejected))

        return _with_member(source, text, typed)

    def built(subs: Column) -> Column:
        json, bad = nested_object(subs)
        return F.when(bad, rejected).otherwise(json)

    return F.concat(
        by_text("texts", quoted),
        by_text("numbers", number),
        by_text("flags", flag),
        F.transform(by_text("times", instant), time),
        F.transform(specs["constants"], lambda type_: F.when(type_ == "Zone", str(opts.zone_hours)).otherwise(J.json_quote(F.col("raw_name")))),
        by_text("lists", items),
        by_text("wrapped", unwrapped),
        F.transform(F.transform(specs["nested"], _nested_subs), built),
    )


def _members(part: str) -> Column:
    """``"key":json`` members of one part of the record (NULL where a target is left out)."""
    return F.zip_with(f"specs.{part}", "_json", lambda key, json: F.concat(key, json))


def _object(members: Column) -> Column:
    """A JSON object of members; NULLs are skipped."""
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


def _outcome(opts: ReshapeOptions) -> dict[str, Column]:
    """Columns made from the converted texts ``_made``: ``outcome`` (reason, failing target and ``_json``, the same texts), ``conv`` and the record's texts."""
    made, json, ready = F.col("_made"), F.col("_json"), F.col("_json").isNotNull()
    bad = F.zip_with("specs.targets", made, lambda t, j: F.when(j == _REJECTED, t))
    bad_target = F.when(F.array_contains(made, _REJECTED), F.array_min(bad))

    def judged(bad: Column) -> Column:
        reason = (
            F.when(~F.col("is_object"), "not_object")
            .when(F.col("raw_name").isNull(), "no_route")
            .when(F.col("ta_format").isNull(), "no_rule")
            .when(~F.col("rule_ok"), "bad_rule")
            .when(bad.isNotNull(), "bad_value")
        )
        return F.struct(reason.alias("reason"), bad.alias("target"), made.alias("_json"))

    type_member = F.concat(J.json_quote(F.lit("#type")), F.lit(":"), J.json_quote(F.lit(opts.track_type)))
    top, props = _object(_members("top")), _object(_members("props"))
    properties = F.concat(J.json_quote(F.lit("properties")), F.lit(":"), props)
    track = _object(F.concat(_members("head"), F.array(type_member, properties)))
    conv = F.zip_with("specs.targets", json, lambda t, j: F.struct(t.alias("t"), F.when(j != _REJECTED, j).alias("json")))
    texts = {"top_json": top, "properties_json": props, "track": track}
    outcome = F.inline(F.transform(F.array(bad_target), judged))
    return {"outcome": outcome, "conv": conv, **{name: F.when(ready, text) for name, text in texts.items()}}


def reshape_parsed(joined: DataFrame, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Convert parsed events that carry their rule; add the outcome columns.

    Adds ``conv`` (targets ``t`` with their ``json``), ``top_json``, ``properties_json``,
    ``track`` (the record text), ``reason`` and ``target``.
    """
    ready = F.col("rule_ok") & F.col("is_object") & F.col("raw_name").isNotNull()

    nests = ready & (F.size("specs.nested") > 0)

    def direction() -> Column:
        old, new = (C.Value.of(_member(F.lit(name))) for name in (opts.old_count_field, opts.new_count_field))
        compares = nests & F.exists("specs.nested", lambda subs: F.exists(subs, lambda n: n["type"] == "CHANGETYPE"))
        return F.when(compares, C.change_direction(old, new, opts))

    # Only nested rules read all their members as variants.
    named = joined.withColumns({
        "_by_name": F.when(nests, cached_expression("members_by_name", members_by_name)),
        "ft": F.when(nests, J.long_number_texts(F.col("value"))),
        "_texts": F.when(ready, cached_expression("texts_by_name", texts_by_name)),
    })
    directed = named.withColumn("_direction", cached_expression(f"direction:{opts!r}", direction))
    json = cached_expression(f"convert_specs:{opts!r}", lambda: F.when(ready, convert_specs(F.col("specs"), opts)))
    columns = dict(cached_expression(f"outcome:{opts!r}", lambda: _outcome(opts)))
    # A generator keeps later filters on its columns above it; pushed below, they would convert every record twice.
    # All that is made from the converted texts reads them from the generator, so this holds for any later filter.
    # The texts come after it, so that they are only built for records that such a filter keeps.
    judged = directed.withColumn("_made", json).drop("_direction", "_by_name", "_texts").select("*", columns.pop("outcome")).drop("_made")
    return judged.withColumns(columns).drop("_json")


def reshape_events(
    raw: DataFrame, rule_specs: DataFrame, opts: ReshapeOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Outcome of every raw record: parse, route, attach its rule, convert.

    ``rule_specs`` comes from :func:`current_rule_specs` (current rules) or
    :func:`versioned_rule_specs` (the version in force at arrival).  A record
    yields a track record exactly when ``reason`` is NULL.
    """
    parsed = parse_events(raw, opts)
    return reshape_parsed(attach_rules(parsed, rule_specs), opts)


def arrival_date(opts: ReshapeOptions = DEFAULT_OPTIONS) -> Column:
    """The date on which a record arrived, in the output zone."""
    local_ms = F.unix_millis("kafka_ts") + F.lit(opts.zone_ms)
    return F.date_from_unix_date(F.floor(local_ms / F.lit(86_400_000)).cast("int"))


def track_records(outcome: DataFrame, *more: str) -> DataFrame:
    """Emitted track records: kafka_partition, kafka_offset, route, value, and ``more`` columns."""
    return outcome.where(F.col("reason").isNull()).select(*RECORD_KEY, "route", F.col("track").alias("value"), *more)


def rejected_records(outcome: DataFrame, *more: str) -> DataFrame:
    """Records that yield no track record, with the first reason that applies, the raw text for replay and ``more`` columns."""
    return outcome.where(F.col("reason").isNotNull()).select(
        *RECORD_KEY,
        "reason",
        "target",
        F.when(~F.col("reason").isin("not_object", "no_route"), F.col("route")).alias("route"),
        "kafka_ts",
        "value",
        *more,
    )
