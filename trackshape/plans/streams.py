"""The streaming jobs run over the tables as streams, each to completion.

Every function starts the job on file streams of the tables (all records
new), lets it process everything available, and returns what it wrote.
Working folders (checkpoints, rule log, outputs) are fresh folders below the
cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackshape.operators import rules as R
from trackshape.operators.sizing import broadcast_if_bounded, new_work_dir, prepare_session
from trackshape.settings import DEFAULT_OPTIONS, ReshapeOptions
from trackshape.sources import tables as T
from trackshape.streaming import jobs as SJ
from trackshape.streaming import sources as SS


def _events(spark: SparkSession, data_dir: str, table: str = T.RAW_EVENTS) -> DataFrame:
    return SS.file_event_stream(spark, T.table_path(data_dir, table))


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return SS.file_change_stream(spark, T.table_path(data_dir, T.RULE_BINLOG))


def run_rule_log(spark: SparkSession, data_dir: str, work: str) -> str:
    """Build the rule log (snapshot, then all change records) and return its folder."""
    log_dir = f"{work}/rule_log"
    SJ.start_rule_log(
        T.read_rule_snapshot(spark, data_dir), _changes(spark, data_dir), log_dir, f"{work}/ckpt/rule_log"
    ).awaitTermination()
    return log_dir


def run_live(
    spark: SparkSession, data_dir: str, opts: ReshapeOptions = DEFAULT_OPTIONS, events_table: str = T.RAW_EVENTS
) -> str:
    """Run the rule log and the live reshaping to completion; return the output folder."""
    prepare_session(spark)
    work = new_work_dir(spark, "live")
    log_dir = run_rule_log(spark, data_dir, work)
    out_dir = f"{work}/out"
    SJ.start_live_rules(
        _events(spark, data_dir, events_table), log_dir, out_dir, f"{work}/ckpt/live", trigger=None, opts=opts
    ).awaitTermination()
    return out_dir


def stream_live_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track records written by the live job, each under the rule in force at its arrival."""
    out_dir = run_live(spark, data_dir)
    return SJ.read_live_output(spark, out_dir).select("kafka_partition", "kafka_offset", "route", "value")


def stream_quarantine_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejects written beside the live job's track output, with reason and failing target."""
    out_dir = run_live(spark, data_dir)
    return SJ.read_live_output(spark, out_dir, "rejects").select("kafka_partition", "kafka_offset", "reason", "target")


def stream_rule_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The append-only rule log: snapshot rows (seq 0) and every parsed change record."""
    prepare_session(spark)
    work = new_work_dir(spark, "rule_log")
    log_dir = run_rule_log(spark, data_dir, work)
    return SJ.read_rule_log(spark, log_dir).select("seq", "source_id", "op", "event_name", "ta_format", "arrived_at")


def source_rule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed change records with an op as the stream delivers them; unreadable ones are set aside beside them."""
    prepare_session(spark)
    work = new_work_dir(spark, "change_feed")
    SJ.start_change_feed(_changes(spark, data_dir), f"{work}/feed", f"{work}/ckpt").awaitTermination()
    return spark.read.parquet(f"{work}/feed/changes").select(
        "seq", "op", "source_id", "before_name", "event_name", "ta_format", "commit_ts", "arrived_at"
    )


def stream_rule_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule-table mirror kept current by a streaming merge of the change feed."""
    prepare_session(spark)
    work = new_work_dir(spark, "mirror")
    snapshot = T.read_rule_snapshot(spark, data_dir)
    SJ.start_rule_mirror(snapshot, _changes(spark, data_dir), f"{work}/mirror", f"{work}/ckpt").awaitTermination()
    return SJ.read_rule_mirror(spark, snapshot, f"{work}/mirror")


def stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts raised per rule change as the change feed arrives, after those of the snapshot."""
    prepare_session(spark)
    work = new_work_dir(spark, "alerts")
    snapshot = T.read_rule_snapshot(spark, data_dir)
    SJ.start_rule_alerts(snapshot, _changes(spark, data_dir), f"{work}/alerts", f"{work}/ckpt").awaitTermination()
    snap = spark.read.parquet(f"{work}/alerts/snapshot")
    return snap.unionByName(spark.read.parquet(f"{work}/alerts/changes")).dropDuplicates()


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-event alerts written as records arrive."""
    prepare_session(spark)
    work = new_work_dir(spark, "late")
    SJ.start_late_events(_events(spark, data_dir), f"{work}/late", f"{work}/ckpt").awaitTermination()
    return spark.read.parquet(f"{work}/late")


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records kept after dropping retries of the same event id within ten minutes."""
    prepare_session(spark)
    work = new_work_dir(spark, "dedupe")
    SJ.start_dedupe_events(_events(spark, data_dir), f"{work}/dedupe", f"{work}/ckpt").awaitTermination()
    return spark.read.parquet(f"{work}/dedupe/kept").drop("batch")


def stream_route_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-route hourly counts closed after a two-hour lateness limit."""
    prepare_session(spark)
    work = new_work_dir(spark, "hourly")
    SJ.start_route_counts_hourly(_events(spark, data_dir), f"{work}/hourly", f"{work}/ckpt").awaitTermination()
    return spark.read.parquet(f"{work}/hourly")


def source_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event records as read from the stream: partition, offset, arrival time, key and text."""
    prepare_session(spark)
    work = new_work_dir(spark, "source")
    q = (
        _events(spark, data_dir)
        .select("kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value")
        .writeStream.format("parquet")
        .option("path", f"{work}/events")
        .option("checkpointLocation", f"{work}/ckpt")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{work}/events")


def sink_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track values written value-only as text lines, read back."""
    from trackshape.plans.jobs import reformat_events

    work = new_work_dir(spark, "sink")
    SS.write_values(reformat_events(spark, data_dir), f"{work}/values")
    return spark.read.text(f"{work}/values").select(F.col("value"))


def rule_edit_latency(
    spark: SparkSession, data_dir: str, interval: str = "60 seconds", events_table: str = "probe_events"
) -> DataFrame:
    """Per rule change, how many records the live job still judged under an earlier version, and when.

    ``exposed`` counts the records that arrived within one trigger interval
    after the change; only these may be ``behind`` it.
    """
    out_dir = run_live(spark, data_dir, events_table=events_table)
    keys = ["kafka_partition", "kafka_offset", "route", "rule_seq"]
    arrivals = T.read_table(spark, data_dir, events_table).select("kafka_partition", "kafka_offset", "kafka_ts")
    tracks = SJ.read_live_output(spark, out_dir).select(*keys).join(arrivals.distinct(), keys[:2])
    judged = tracks.unionByName(SJ.read_live_output(spark, out_dir, "rejects").select(*keys, "kafka_ts"))
    changes = R.cdc_after_images(T.read_rule_binlog(spark, data_dir)).where(F.col("event_name").isNotNull()).select(
        "seq", "event_name", F.col("arrived_at").alias("changed_at")
    )
    since = F.col("kafka_ts") >= F.col("changed_at")
    exposed = since & (F.col("kafka_ts") < F.col("changed_at") + F.expr(f"interval {interval}"))
    behind = since & (F.coalesce("rule_seq", F.lit(-1)) < F.col("seq"))
    met = judged.join(broadcast_if_bounded(changes), (F.col("route") == F.col("event_name")) & (exposed | behind))
    late = F.when(behind, F.col("kafka_ts"))
    counts = met.groupBy("seq").agg(
        F.count_if(exposed).alias("exposed"), F.count(late).alias("behind"),
        F.min(late).alias("first_behind"), F.max(late).alias("last_behind"),
    )
    return changes.join(counts, "seq", "left").fillna(0, ["exposed", "behind"])


def _file_settings(data_dir: str, work: str) -> dict:
    """Settings that let the command-line jobs read the tables in place of the topics and the database."""
    return {
        "events.path": T.table_path(data_dir, T.RAW_EVENTS),
        "rules.snapshot.path": T.table_path(data_dir, T.RULE_SNAPSHOT),
        "rules.changes.path": T.table_path(data_dir, T.RULE_BINLOG),
        "output.path": f"{work}/out",
        "checkpoint.dir": f"{work}/state",
    }


def run_track_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scheduled run over all records, with its balance per topic partition."""
    from trackshape.cli import run_batch

    return run_batch(spark, _file_settings(data_dir, new_work_dir(spark, "track_batch")))


def run_track_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The command-line job wired to the tables as file streams, run until caught up."""
    from trackshape.cli import run_job

    out_dir = run_job(spark, _file_settings(data_dir, new_work_dir(spark, "track_job")), trigger=None)
    return SJ.read_live_output(spark, out_dir).select("kafka_partition", "kafka_offset", "route", "value")
