"""Queries over the rule table and its change feed, and what rule changes cost.

The rule-only queries read two small tables; the ones that count events
join routed events to small rule-side tables by broadcast and aggregate
map-side first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackshape.functions import json as J
from trackshape.operators import fields as FD
from trackshape.operators import rule_checks as RC
from trackshape.operators import rules as R
from trackshape.operators import reshape as RS
from trackshape.operators.sizing import broadcast_if_bounded, new_work_dir, prepare_session
from trackshape.settings import DEFAULT_OPTIONS, ReshapeOptions
from trackshape.sources import tables as T


def _rules(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    prepare_session(spark)
    return T.read_rule_snapshot(spark, data_dir), T.read_rule_binlog(spark, data_dir)


def source_rule_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-table rows read once at first start, shaped as change records (op ``r``)."""
    snapshot, _ = _rules(spark, data_dir)
    return R.snapshot_as_changes(snapshot)


def unreadable_rule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records set aside: not one JSON object, or without an op."""
    return R.unreadable_changes(_rules(spark, data_dir)[1])


def cdc_after_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event name and rule text of each change record's after image."""
    _, binlog = _rules(spark, data_dir)
    return R.cdc_after_images(binlog).select("seq", "event_name", "ta_format")


def latest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last rule text written per event name, from the snapshot then the change feed."""
    return R.latest_rules(*_rules(spark, data_dir))


def expand_rule_specs(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """One row per event name and distinct target of each current rule."""
    return R.expand_rule_specs(R.latest_rules(*_rules(spark, data_dir)), opts)


def rule_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rule version with the interval of arrival times it was in force for."""
    return R.rule_validity_intervals(*_rules(spark, data_dir))


def rules_as_of(spark: SparkSession, data_dir: str, instant: str | None = None) -> DataFrame:
    """The rule table as the job saw it at ``instant`` (default: now)."""
    at: Column = F.current_timestamp() if instant is None else F.lit(instant).cast("timestamp")
    return R.rules_as_of(R.rule_validity_intervals(*_rules(spark, data_dir)), at)


def rollback_changes(now: DataFrame, then: DataFrame, table: DataFrame) -> DataFrame:
    """Writes to the rule ``table`` that turn the live rules ``now`` back into those of ``then``.

    Deleting a row ends no rule, so a name that had none is set to null.  ``op``
    is ``u`` where the table has a row of that name, else ``c``.
    """
    names = table.select("event_name").distinct().withColumn("listed", F.lit(True))
    both = now.select("event_name", F.col("ta_format").alias("live")).join(then.select("event_name", "ta_format"), "event_name", "full")
    edited = both.where(F.col("event_name").isNotNull() & ~F.equal_null("live", "ta_format"))
    return edited.join(names, "event_name", "left").select("event_name", F.when(F.col("listed"), "u").otherwise("c").alias("op"), "ta_format")


def roll_back_rule_edits(
    spark: SparkSession, data_dir: str, instant: str = "2026-03-09T00:00:00Z", opts: ReshapeOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Write the rule changes that bring back the rules of ``instant``, with the records since then to restate."""
    changes = rollback_changes(latest_rules(spark, data_dir), rules_as_of(spark, data_dir, instant), mirror_rule_table(spark, data_dir))
    out = f"{new_work_dir(spark, 'rollback')}/changes"
    changes.write.parquet(out)
    changes = broadcast_if_bounded(spark.read.parquet(out))
    since = _routed_objects(spark, data_dir, opts).where(F.col("kafka_ts") >= F.lit(instant).cast("timestamp"))
    met = since.join(changes, F.col("route") == F.col("event_name")).groupBy("event_name").agg(F.count("*").alias("records"))
    return changes.join(met, "event_name", "left").fillna(0, ["records"])


def mirror_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule table after merging every change record into the snapshot."""
    snapshot, binlog = _rules(spark, data_dir)
    return RC.mirror_table(RC.mirror_actions(snapshot, R.rule_change_log(binlog)))


def rule_lint(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Problems of every current rule text, one row per finding."""
    latest = R.latest_rules(*_rules(spark, data_dir))
    return RC.lint_rules(latest, opts).select("event_name", "target", "issue")


def shadowed_rule_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-table rows whose text is not the one in use for their event name, with the row and change that is."""
    snapshot, binlog = _rules(spark, data_dir)
    changes = R.rule_change_log(binlog).where(F.col("after").isNotNull() & F.col("event_name").isNotNull())
    written = snapshot.where(F.col("event_name").isNotNull()).select(
        "event_name", F.col("id").alias("live_id"), F.lit(0).cast("bigint").alias("seq"), "ta_format"
    ).unionByName(changes.select("event_name", F.col("after.id").alias("live_id"), "seq", "ta_format"))
    live = written.groupBy(F.col("event_name").alias("_name")).agg(
        F.max_by(F.struct("live_id", "seq", "ta_format"), F.struct("seq", "live_id")).alias("live")
    )
    table = mirror_rule_table(spark, data_dir).where(F.col("event_name").isNotNull())
    shadowed = table.join(live, F.col("event_name") == F.col("_name")).where(~F.equal_null("ta_format", "live.ta_format"))
    return shadowed.select("id", "event_name", "live.live_id", F.col("live.seq").alias("live_seq"))


def rules_from_listed_tables(
    spark: SparkSession, data_dir: str,
    databases: str = "app_demo01,app_demo02", tables: str = "app_demo01.event_mapping,app_demo02.event_mapping",
) -> DataFrame:
    """Current rules from all rule tables that both lists name, with the database of each rule's last change.

    Every app keeps its rules in the table ``event_mapping`` of a database named by ``app_id``.
    """
    from trackshape.cli import rule_tables

    snapshot, binlog = _rules(spark, data_dir)
    known = {d.strip() for d in databases.split(",")}
    listed = [db for db, table in rule_tables({"mysql.databaseList": databases, "mysql.tableList": tables})
              if db in known and table == "event_mapping"]
    after = R.parse_change_records(binlog).where(F.col("rec.after").isNotNull())
    changes = snapshot.select(F.lit(0).cast("bigint").alias("seq"), "id", "event_name", "ta_format", "app_id").unionByName(
        after.select("seq", "rec.after.id", "rec.after.event_name", "rec.after.ta_format", "rec.after.app_id")
    )
    mine = changes.where(F.col("app_id").isin(*listed) & F.col("event_name").isNotNull())
    last = mine.groupBy("event_name").agg(F.max_by(F.struct("ta_format", "seq", "app_id"), F.struct("seq", "id")).alias("r"))
    return last.select("event_name", "r.ta_format", F.col("r.seq").alias("last_seq"), F.col("r.app_id").alias("database"))


def rule_change_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets added, removed or changed by each rule change against the name's previous version."""
    intervals = R.rule_validity_intervals(*_rules(spark, data_dir))
    by_name = Window.partitionBy("event_name").orderBy("seq")
    versions = intervals.withColumn("prev_text", F.lag("ta_format").over(by_name)).where(F.col("seq") > 0)
    return RC.diff_versions(versions)


def draft_rules_from_events(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """A draft rule for each event name without one, from the fields its records carry.

    A field that current rules already read is mapped as most of them do;
    any other keeps its name and gets the tag of its most frequent JSON type.
    Returns ``event_name``, ``records`` and ``draft``, the rule text.
    """
    latest = R.latest_rules(*_rules(spark, data_dir))
    named = broadcast_if_bounded(latest.where(F.col("ta_format").isNotNull()).select(F.col("event_name").alias("route")))
    events = RS.parse_events(T.read_raw_events(spark, data_dir), opts).where(F.col("is_object") & F.col("route").isNotNull())
    fields = FD.all_fields(events.join(named, "route", "left_anti").select("route", "fk", "fv"))
    kinds = fields.groupBy("route", "field", J.json_kind(F.col("v")).alias("kind")).agg(F.count("*").alias("n"))
    typed = kinds.groupBy("route", "field").agg(
        F.sum("n").alias("n"), F.max_by("kind", F.struct(F.col("kind") != "null", "n", "kind")).alias("kind")
    )
    entries = R.expand_rule_specs(latest, opts).where(F.col("valid") & F.col("type").isin("String", "Number", "Boolean", "Date", "Array"))
    usual = entries.groupBy(F.col("source").alias("field"), "target", "type").count().groupBy("field").agg(
        F.max_by(F.struct("target", "type"), F.struct("count", "target", "type")).alias("usual")
    )
    tag = F.when(F.col("kind") == "number", "Number").when(F.col("kind") == "boolean", "Boolean").otherwise("String")
    mapped = typed.join(broadcast_if_bounded(usual), "field", "left").select(
        "route", "n", "field", F.coalesce("usual.target", "field").alias("target"), F.coalesce("usual.type", tag).alias("type")
    )
    # Two fields may usually go to one target; the more frequent one gets it.
    once = mapped.groupBy("route", "target").agg(F.max("n").alias("n"), F.max_by(F.array("field", "type"), F.struct("n", "field")).alias("entry"))
    rule = F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct("target", "entry")))))
    return once.groupBy(F.col("route").alias("event_name")).agg(F.max("n").alias("records"), rule.alias("draft"))


# ---------------------------------------------------------------- what rule changes cost


def _routed_objects(spark: SparkSession, data_dir: str, opts: ReshapeOptions) -> DataFrame:
    raw = T.read_raw_events(spark, data_dir)
    return RS.parse_events(raw, opts).where(F.col("is_object") & F.col("route").isNotNull())


def bad_rule_incidents(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Periods a broken rule was in force for a name, and how many records it met."""
    snapshot, binlog = _rules(spark, data_dir)
    versions = RS.versioned_rule_specs(snapshot, binlog, opts)
    broken = versions.where(F.col("ta_format").isNotNull() & ~F.col("rule_ok")).select(
        F.col("rule_name").alias("event_name"), F.col("rule_seq").alias("seq"), "valid_from", "valid_to"
    )
    events = _routed_objects(spark, data_dir, opts)
    matched = RS.attach_rules(events.select(*RS.RECORD_KEY, "kafka_ts", "route"), versions)
    counts = matched.where(F.col("ta_format").isNotNull() & ~F.col("rule_ok")).groupBy(
        F.col("route").alias("event_name"), F.col("rule_seq").alias("seq")
    ).agg(F.count("*").alias("records"))
    return broken.join(counts, ["event_name", "seq"], "left").select(
        "event_name", "seq", "valid_from", "valid_to", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")
    )


def events_before_first_rule(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Records lost because they arrived before their route got its first rule from the change feed."""
    snapshot, binlog = _rules(spark, data_dir)
    had_rule = snapshot.where(F.col("ta_format").isNotNull() & F.col("event_name").isNotNull()).select("event_name").distinct()
    first = (
        R.cdc_after_images(binlog)
        .where(F.col("ta_format").isNotNull() & F.col("event_name").isNotNull())
        .groupBy("event_name")
        .agg(F.min_by(F.struct("seq", "arrived_at"), "seq").alias("f"))
        .join(had_rule, "event_name", "left_anti")
        .select(
            F.col("event_name").alias("route"),
            F.col("f.seq").alias("first_rule_seq"),
            F.col("f.arrived_at").alias("first_rule_at"),
        )
    )
    first_b = broadcast_if_bounded(first)
    events = _routed_objects(spark, data_dir, opts).select("route", "kafka_ts")
    early = events.join(first_b, "route").where(F.col("kafka_ts") < F.col("first_rule_at"))
    counts = early.groupBy("route").agg(F.count("*").alias("events_before"))
    return first.join(counts, "route", "left").select(
        "route", "first_rule_seq", "first_rule_at", F.coalesce("events_before", F.lit(0)).cast("bigint").alias("events_before")
    )


def orphan_rule_usage(spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Rules still active although their table row was deleted or renamed, and the records they shape."""
    from trackshape.plans.jobs import current_outcome

    snapshot, binlog = _rules(spark, data_dir)
    latest = R.latest_rules(snapshot, binlog).where(F.col("ta_format").isNotNull())
    mirror = RC.mirror_table(RC.mirror_actions(snapshot, R.rule_change_log(binlog)))
    names = mirror.where(F.col("event_name").isNotNull()).select("event_name").distinct()
    orphans = latest.join(names, "event_name", "left_anti").select("event_name", "last_seq")
    tracks = current_outcome(spark, data_dir, opts).where(F.col("reason").isNull())
    counts = tracks.join(broadcast_if_bounded(orphans.select(F.col("event_name").alias("route"))), "route").groupBy(
        F.col("route").alias("event_name")
    ).agg(F.count("*").alias("records"))
    return orphans.join(counts, "event_name", "left").select(
        "event_name", "last_seq", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")
    )
