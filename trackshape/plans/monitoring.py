"""Ingestion monitoring and data review: counts, profiles, lateness and samples.

Aggregations run with partial (map-side) aggregation, so a hot key such as
a load-test account costs one partial row per task before the shuffle.
Per-route selections that must see whole groups are salted first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackshape.functions import convert as C
from trackshape.functions import json as J
from trackshape.operators import fields as FD
from trackshape.operators import rules as R
from trackshape.operators import reshape as RS
from trackshape.operators.sizing import broadcast_if_bounded, prepare_session
from trackshape.plans.jobs import current_outcome
from trackshape.settings import DEFAULT_OPTIONS, ReshapeOptions
from trackshape.sources import tables as T

KEY = RS.RECORD_KEY
SALTS = 64


def _objects(spark: SparkSession, data_dir: str, opts: ReshapeOptions) -> DataFrame:
    prepare_session(spark)
    return FD.object_events(T.read_raw_events(spark, data_dir), opts)


def _account() -> F.Column:
    return J.variant_text(J.lookup(F.col("fk"), F.col("fv"), F.lit("_accountid")))


def rule_coverage_by_event(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Records per raw event name, its route, and whether the route has a current rule."""
    events = _objects(spark, data_dir, opts)
    counts = events.groupBy("raw_name", "route").agg(F.count("*").alias("records"))
    rules = R.latest_rules(T.read_rule_snapshot(spark, data_dir), T.read_rule_binlog(spark, data_dir))
    live = rules.where(F.col("ta_format").isNotNull()).select(F.col("event_name").alias("route"), F.lit(True).alias("_r"))
    joined = counts.join(broadcast_if_bounded(live), "route", "left")
    return joined.select("raw_name", "route", "records", F.coalesce("_r", F.lit(False)).alias("has_rule"))


def reject_counts_by_reason(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Rejected records per route, reason and failing target."""
    rejects = RS.rejected_records(current_outcome(spark, data_dir, opts))
    return rejects.groupBy("route", "reason", "target").agg(F.count("*").alias("records"))


def profile_event_fields(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Per route, each top-level field and JSON type seen, with counts and longest value."""
    events = _objects(spark, data_dir, opts).where(F.col("route").isNotNull())
    fields = FD.all_fields(events.select("route", "fk", "fv"))
    typed = fields.select(
        "route", "field", J.json_kind(F.col("v")).alias("json_type"), F.length(J.variant_text(F.col("v"))).alias("n")
    )
    return typed.groupBy("route", "field", "json_type").agg(
        F.count("*").alias("records"), F.max("n").cast("int").alias("max_chars")
    )


def _reads(specs: F.Column, opts: ReshapeOptions) -> F.Column:
    """Field names a rule's entries read (see :func:`unmapped_fields`)."""
    counters = F.array(F.lit(opts.old_count_field), F.lit(opts.new_count_field))

    def nested_reads(s: F.Column) -> F.Column:
        return F.flatten(
            F.transform(
                F.coalesce(s["nested"], F.array().cast("array<struct<target:string,key_json:string,source:string,type:string,valid:boolean>>")),
                lambda n: F.when(n["type"] == "CHANGETYPE", counters).otherwise(F.array(n["source"])),
            )
        )

    def entry_reads(s: F.Column) -> F.Column:
        t = s["type"]
        return (
            F.when(t.isin("Zone", "REMINDTYPE"), F.array().cast("array<string>"))
            .when(t == "CHANGETYPE", counters)
            .when((t == "JSONARRAY") & (s["mode"] == "1"), nested_reads(s))
            .otherwise(F.array(s["source"]))
        )

    return F.array_distinct(F.flatten(F.transform(specs, entry_reads)))


def unmapped_fields(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Fields that arrive with a value but that no entry of the route's current rule reads."""
    events = _objects(spark, data_dir, opts)
    rules = R.latest_rules(T.read_rule_snapshot(spark, data_dir), T.read_rule_binlog(spark, data_dir))
    compiled = rules.where(F.col("ta_format").isNotNull()).select(
        F.col("event_name").alias("route"), R.compile_rule(F.col("ta_format"), opts).alias("c")
    ).where(F.col("c.all_specs").isNotNull())
    reads = compiled.select("route", F.explode(_reads(F.col("c.all_specs"), opts)).alias("field"))
    routes = compiled.select("route")
    fields = FD.all_fields(events.join(broadcast_if_bounded(routes), "route").select("route", "fk", "fv"))
    present = fields.where(J.json_kind(F.col("v")) != "null").select("route", "field")
    unread = present.join(broadcast_if_bounded(reads), ["route", "field"], "left_anti")
    return unread.groupBy("route", "field").agg(F.count("*").alias("records"))


def target_null_rates(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Per route and rule target, the share of emitted records lacking that target."""
    ok = current_outcome(spark, data_dir, opts).where(F.col("reason").isNull())
    # One row for each target a record has, and one without target that counts the record.
    has = F.transform(F.filter("conv", lambda c: c["json"].isNotNull()), lambda c: c["t"])
    counts = ok.select("route", F.explode(F.concat(has, F.array(F.lit(None).cast("string")))).alias("target")).groupBy("route", "target").count()
    routes = counts.groupBy("route").agg(
        F.max(F.when(F.col("target").isNull(), F.col("count"))).alias("records"),
        F.map_from_entries(F.collect_list(F.when(F.col("target").isNotNull(), F.struct("target", "count")))).alias("present"),
    )
    rules = R.latest_rules(T.read_rule_snapshot(spark, data_dir), T.read_rule_binlog(spark, data_dir))
    targets = R.expand_rule_specs(rules, opts).select(F.col("event_name").alias("route"), "target").distinct()
    rows = routes.join(targets, "route")
    missing = F.col("records") - F.coalesce(F.try_element_at("present", F.col("target")), F.lit(0))
    return rows.select(
        "route", "target", "records", missing.cast("bigint").alias("missing"),
        (missing / F.col("records")).cast("double").alias("missing_share"),
    )


def track_schema_by_route(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Paths and JSON types the track records of each route carry, with counts.

    One pass over the records: each contributes its top-level paths, its
    ``properties.NAME`` paths and one marker row that counts the record.
    """
    tracks = RS.track_records(current_outcome(spark, data_dir, opts))
    m = J.parse_fields(F.col("value"))
    path_type = "struct<path: string, json_type: string>"

    def entry(prefix: str):
        return lambda e: F.struct(
            F.concat(F.lit(prefix), e["key"]).alias("path"), J.json_kind(e["value"]).alias("json_type")
        )

    props = F.try_variant_get(J.member(m, F.lit("properties")), "$", "map<string,variant>")
    marker = F.array(F.lit(None).cast(path_type))
    paths = F.concat(
        F.transform(F.map_entries(m), entry("")),
        F.coalesce(F.transform(F.map_entries(props), entry("properties.")), F.array().cast(f"array<{path_type}>")),
        marker,
    )
    rows = tracks.select("route", F.explode(paths).alias("p")).select(
        "route", F.col("p.path").alias("path"), F.col("p.json_type").alias("json_type")
    )
    counts = rows.groupBy("route", "path", "json_type").agg(F.count("*").alias("records"))
    total = F.max(F.when(F.col("path").isNull(), F.col("records"))).over(Window.partitionBy("route"))
    return counts.withColumn("total", total).where(F.col("path").isNotNull() & (F.col("json_type") != "null"))


# ---------------------------------------------------------------- time and lateness


def _event_ms(opts: ReshapeOptions) -> F.Column:
    """Client event instant (epoch ms) for a JSON integer or digit-only ``_time``; NULL otherwise."""
    v = J.lookup(F.col("fk"), F.col("fv"), F.lit("_time"))
    kind, text = J.json_kind(v), J.variant_text(v)
    integer = ((kind == "number") | (kind == "string")) & F.regexp_like(text, F.lit(C.DIGITS))
    negative = (kind == "number") & F.regexp_like(text, F.lit(r"^-[0-9]+\z"))
    return C.within_years(F.when(integer | negative, text.try_cast("bigint"))) - F.lit(opts.shift_ms)


def with_lag(events: DataFrame, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Add ``event_ts`` and ``lag_ms`` (arrival minus client time) where ``_time`` is an epoch."""
    ms = _event_ms(opts)
    return events.withColumn("_event_ms", ms).select(
        "*",
        F.timestamp_millis(F.col("_event_ms")).alias("event_ts"),
        (F.unix_millis("kafka_ts") - F.col("_event_ms")).alias("lag_ms"),
    ).drop("_event_ms")


def late_event_report(
    spark: SparkSession, data_dir: str, threshold_ms: int = 3_600_000, opts: ReshapeOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Records that reached the topic more than ``threshold_ms`` after they happened on the client."""
    lagged = with_lag(_objects(spark, data_dir, opts), opts)
    return lagged.where(F.col("lag_ms") > threshold_ms).select(*KEY, "route", "event_ts", "lag_ms")


def route_counts_hourly(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Records and distinct accounts per route and event-time hour."""
    events = _objects(spark, data_dir, opts).where(F.col("route").isNotNull())
    instant = C.event_instant_ms(RS.field_value(F.lit("_time")), opts) - F.lit(opts.shift_ms)
    hour = F.timestamp_millis(F.floor(instant / F.lit(3_600_000)) * F.lit(3_600_000))
    rows = events.select("route", hour.alias("hour_start"), _account().alias("account")).where(
        F.col("hour_start").isNotNull()
    )
    return rows.groupBy("route", "hour_start").agg(
        F.count("*").alias("records"), F.count_distinct("account").alias("accounts")
    )


def approx_distinct_accounts_by_route_day(
    spark: SparkSession, data_dir: str, rsd: float = 0.01, opts: ReshapeOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Distinct accounts per route and local day, estimated with HyperLogLog++ (relative error ``rsd``)."""
    events = _objects(spark, data_dir, opts).where(F.col("route").isNotNull())
    local_ms = F.unix_millis("kafka_ts") + F.lit(opts.zone_ms)
    day = F.date_from_unix_date(F.floor(local_ms / F.lit(86_400_000)).cast("int"))
    rows = events.select("route", day.alias("day"), _account().alias("account")).where(F.col("account").isNotNull())
    return rows.groupBy("route", "day").agg(
        F.count("*").alias("records"), F.approx_count_distinct("account", rsd).cast("double").alias("accounts_est")
    )


def approx_event_lag_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000, opts: ReshapeOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """p50, p90 and p99 of arrival lag per route, from a mergeable quantile sketch."""
    lagged = with_lag(_objects(spark, data_dir, opts).where(F.col("route").isNotNull()), opts)
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy)
    stats = lagged.where(F.col("lag_ms").isNotNull()).groupBy("route").agg(F.count("*").alias("records"), q.alias("q"))
    return stats.select(
        "route", "records", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


# ---------------------------------------------------------------- accounts, samples, duplicates


def hot_accounts(spark: SparkSession, data_dir: str, k: int = 20, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """The ``k`` accounts sending the most object records, with their share of all object records."""
    events = _objects(spark, data_dir, opts).select(_account().alias("account"))
    total = events.agg(F.count("*").alias("all_records"))
    counts = events.where(F.col("account").isNotNull()).groupBy("account").agg(F.count("*").alias("records"))
    top = counts.orderBy(F.desc("records"), "account").limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("records"), "account")).cast("int"))
    joined = ranked.withColumn("_one", F.lit(1)).join(total.withColumn("_one", F.lit(1)), "_one")
    return joined.select("rank", "account", "records", (F.col("records") / F.col("all_records")).alias("share"))


def sample_events_per_route(
    spark: SparkSession, data_dir: str, n: int = 100, seed: int = 42, opts: ReshapeOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """An even random sample of ``n`` records per route (all of a smaller route), repeatable by seed.

    Each record gets a seeded hash of its identity, and a route's sample is
    its ``n`` smallest hashes.  The hash is picked per salt bucket first, so a
    hot route is cut into ``SALTS`` groups of at most ``n`` candidates before
    the per-route choice.
    """
    events = _objects(spark, data_dir, opts).where(F.col("route").isNotNull())
    keyed = events.select(
        *KEY, "route", "value", F.xxhash64(F.lit(seed), *KEY, "value").alias("h")
    ).withColumn("salt", F.pmod(F.col("h"), F.lit(SALTS)))
    by_bucket = Window.partitionBy("route", "salt").orderBy("h", *KEY)
    candidates = keyed.withColumn("_r", F.row_number().over(by_bucket)).where(F.col("_r") <= n)
    by_route = Window.partitionBy("route").orderBy("h", *KEY)
    chosen = candidates.withColumn("_r", F.row_number().over(by_route)).where(F.col("_r") <= n)
    return chosen.select(*KEY, "route", "value")


def dedupe_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per distinct body, the first to arrive; producer retries are dropped."""
    raw = T.read_raw_events(spark, data_dir).where(F.col("value").isNotNull())
    first = raw.groupBy("value").agg(F.min(F.struct("kafka_ts", "kafka_partition", "kafka_offset")).alias("f"))
    return first.select("f.kafka_partition", "f.kafka_offset", "f.kafka_ts", "value")
