"""Structured Streaming jobs: live reshaping, the rule log, the rule mirror and alerts.

Rules are data.  :func:`start_rule_log` appends the snapshot (once) and every
change record to a rule-log table; each micro-batch of :func:`start_live_rules`
adds what is new in that log to its rule versions, takes for every event the
one in force at its arrival, and converts it.  A rule edit therefore reaches the
next batch without a restart.  The versions are kept for each batch, so a
replayed batch gets the same ones again.

Outputs are written per batch id with overwrite, so a batch replayed after a
failure replaces its own files: the track output is at least once end to end
and exactly once in the folder.  Checkpoints keep offsets; everything lives
under locations the caller passes (on a cluster, a shared folder).
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackshape.functions import convert as C
from trackshape.functions import json as J
from trackshape.operators import rule_checks as RC
from trackshape.operators import rules as R
from trackshape.operators import reshape as RS
from trackshape.operators.sizing import matching_paths, path_exists, remove_folder
from trackshape.settings import DEFAULT_OPTIONS, ReshapeOptions
from trackshape.streaming.store import read_stored

#: ``topic`` tells feeds apart; the ``log_`` columns are the place in the database server's log; ``logged`` is the day of logging.
RULE_LOG = {
    "topic": "string", "seq": "bigint", "source_id": "bigint", "op": "string", "event_name": "string", "ta_format": "string",
    "arrived_at": "timestamp", "log_file": "string", "log_number": "bigint", "log_pos": "bigint",
    "usable": "boolean", "value": "string", "logged": "date",
}


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` in full."""
    return path_exists(spark, f"{path}/_SUCCESS")


def _trigger(writer, trigger: str | None):
    return writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)


# ---------------------------------------------------------------- rule log


def load_snapshot_once(snapshot: DataFrame, log_dir: str) -> None:
    """Write the rule table snapshot to the rule log (seq 0, op ``r``) unless it is already there.

    Rows of several tables carry the ``topic`` of their changes.
    """
    _copy_rows(snapshot, f"{log_dir}/snapshot", 0)


def copy_slice(rows: DataFrame, log_dir: str, number: int, seq: int) -> None:
    """Write slice ``number`` of a rule table to the rule log, as it was right after change ``seq``, unless it is there.

    A large table is copied in slices while edits go on; a row belongs to the
    slice that its id leaves as remainder.  :func:`start_rule_log` then leaves out
    the changes that a slice already holds.
    """
    spark = rows.sparkSession
    _copy_rows(rows, f"{log_dir}/slices/{number}", seq)
    if not _exists(spark, f"{log_dir}/slice_positions/{number}"):
        # A copy that an earlier start left keeps the position it was read at.
        spark.createDataFrame([(number, seq)], "slice int, copied bigint").write.mode("overwrite").parquet(f"{log_dir}/slice_positions/{number}")


def _copy_rows(snapshot: DataFrame, target: str, seq: int) -> None:
    if _exists(snapshot.sparkSession, target):
        return
    known = {"seq": F.lit(seq), "source_id": F.col("id"), "op": F.lit("r"), "usable": F.lit(True)}
    known |= {c: F.col(c) for c in ("topic", "event_name", "ta_format") if c in snapshot.columns}
    snapshot.select(*_log_columns(known)).drop("logged").write.mode("overwrite").parquet(target)


def _log_columns(known: dict) -> list:
    return [known.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in RULE_LOG.items()]


def change_log_rows(changes: DataFrame, by_commit: bool = False) -> DataFrame:
    """Rule-log rows of change records; those that do not parse or carry no op are marked as not ``usable``.

    With ``by_commit`` the rows keep their position in the server's log, and
    records without one are not usable either.
    """
    parsed = R.parse_change_records(changes)
    rec, number = F.col("rec"), F.regexp_extract("rec.source.file", R.LOG_FILE_NUMBER, 1).try_cast("bigint")
    usable = rec["op"].isNotNull()
    known = {
        "seq": F.col("seq"), "source_id": F.coalesce("rec.after.id", "rec.before.id"), "op": rec["op"], "arrived_at": F.col("arrived_at"),
        "event_name": F.col("rec.after.event_name"), "ta_format": F.col("rec.after.ta_format"), "logged": F.current_date(),
    }
    if "topic" in changes.columns:
        known["topic"] = F.col("topic")
    if by_commit:
        usable = usable & number.isNotNull() & rec["source"]["pos"].isNotNull()
        known |= {"log_file": rec["source"]["file"], "log_number": number, "log_pos": rec["source"]["pos"]}
    usable = F.coalesce(usable, F.lit(False))
    return parsed.select(*_log_columns(known | {"usable": usable, "value": F.when(~usable, F.col("value"))}))


def start_rule_log(
    snapshot: DataFrame | None, changes: DataFrame, log_dir: str, checkpoint: str, trigger: str | None = None, by_commit: bool = False
) -> StreamingQuery:
    """Load the snapshot once, then append change records to ``log_dir/changes``.

    The file sink commits each batch exactly once through its own metadata
    log, so a restart on the same checkpoint neither loses nor repeats rows.
    ``changes`` may follow several topics, each with its own position in the
    checkpoint.  Their offsets cannot be compared, so such a log needs
    ``by_commit``: rules then follow the order of the server's log.
    ``snapshot`` is None where :func:`copy_slice` has copied the table.
    """
    rows = change_log_rows(changes, by_commit)
    if snapshot is None:
        positions = matching_paths(changes.sparkSession, f"{log_dir}/slice_positions/*")
        copied = F.broadcast(changes.sparkSession.read.parquet(*positions))
        rows = rows.join(copied, F.pmod("source_id", F.lit(len(positions))) == F.col("slice"), "left")
        rows = rows.where("copied is null or seq > copied").drop("slice", "copied")
    else:
        load_snapshot_once(snapshot, log_dir)
    writer = (
        rows
        .writeStream.format("parquet")
        .partitionBy("logged")
        .option("path", f"{log_dir}/changes")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, trigger).start()


def start_change_feed(changes: DataFrame, out_dir: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Follow the change feed: parsed records to ``out_dir/changes``, unreadable ones to ``out_dir/unreadable``, by batch id."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["seq"])
        R.rule_change_log(batch).drop("after", "before_id").write.mode("overwrite").parquet(f"{out_dir}/changes/batch={batch_id}")
        R.unreadable_changes(batch).write.mode("overwrite").parquet(f"{out_dir}/unreadable/batch={batch_id}")

    return _trigger(changes.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint), trigger).start()


def _read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    reader = spark.read.schema(", ".join(f"{name} {kind}" for name, kind in RULE_LOG.items()))
    snap = reader.parquet(*(matching_paths(spark, f"{log_dir}/slices/*") or [f"{log_dir}/snapshot"]))
    changes_dir = f"{log_dir}/changes"
    return snap.unionByName(reader.parquet(changes_dir)) if path_exists(spark, f"{changes_dir}/_spark_metadata") else snap


def read_rule_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The rule log as one table: snapshot rows, then every committed change row that is usable."""
    return _read_log(spark, log_dir).where("usable").drop("usable", "value")


def read_unusable_changes(spark: SparkSession, log_dir: str) -> DataFrame:
    """Change records that the rule log set aside, with their text."""
    return _read_log(spark, log_dir).where("not usable").select("topic", "seq", "arrived_at", "value")


def merged_rules(log: DataFrame) -> DataFrame:
    """The last rule text of each event name over all topics of a rule log, with the topic and place of that change."""
    copied = F.col("op") == "r"
    order = F.struct("log_number", "log_pos", F.when(~copied, F.col("seq")), F.when(copied, F.col("source_id")))
    last = F.max_by(F.struct("ta_format", "topic", "log_file", "log_pos"), order)
    return log.where("event_name is not null").groupBy("event_name").agg(last.alias("last")).select("event_name", "last.*")


# ---------------------------------------------------------------- rule versions of the live job


class RuleVersions:
    """Compiled rule versions for one live batch after another.

    Each batch adds the changes logged since the one before to the versions
    that this one left, so its cost follows the number of names, not of past
    edits.  A version that ended more than ``keep`` before the newest record is
    forgotten; for a batch with older records, all are built from the log again.
    What a batch uses is kept below ``folder``, so a replay uses the same.
    """

    def __init__(self, spark: SparkSession, log_dir: str, folder: str, opts: ReshapeOptions, keep: str):
        self.spark, self.log_dir, self.folder, self.opts, self.keep = spark, log_dir, folder, opts, keep
        self.made: list[str] = []

    def _read(self, batch_id: int, part: str) -> DataFrame | None:
        path = f"{self.folder}/batch={batch_id}/{part}"
        return self.spark.read.parquet(path) if _exists(self.spark, path) else None

    def _write(self, rows: DataFrame, batch_id: int, part: str) -> DataFrame:
        path = f"{self.folder}/batch={batch_id}/{part}"
        rows.coalesce(1).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _positions(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """For each topic, the last change that the batch uses, and the changes logged since the batch before."""
        log, before = read_rule_log(self.spark, self.log_dir), self._read(batch_id - 1, "positions")
        if before is not None:
            # Whole days of the log that earlier batches have read are not read again.
            log = log.where(F.col("logged") >= F.lit(before.agg(F.max("logged")).first()[0] or datetime.date.min))
        upto = self._read(batch_id, "positions")
        if upto is None:
            seen = log.where("op <> 'r'").select("topic", "seq", "logged")
            seen = seen if before is None else seen.unionByName(before)
            upto = self._write(seen.groupBy("topic").agg(F.max("seq").alias("seq"), F.max("logged").alias("logged")), batch_id, "positions")
        log = _up_to(log, upto, "op = 'r' or seq <= last")
        return upto, log if before is None else _up_to(log, before, "last is null or seq > last")

    def of(self, batch_id: int) -> DataFrame:
        """Versions for batch ``batch_id``; see :func:`trackshape.operators.reshape.compile_intervals`."""
        if not path_exists(self.spark, f"{self.folder}/batch={batch_id}"):
            self.made.append(f"{self.folder}/batch={batch_id}")
        kept = self._read(batch_id, "versions")
        if kept is None:
            changes = R.changes_from_log(self._positions(batch_id)[1])
            before, newest = self._read(batch_id - 1, "versions"), self._read(batch_id - 1, "newest")
            if before is None:
                compiled = R.compiled_rules(R.intervals_from_changes(changes), self.opts)
            else:
                old = before.drop("valid_to", "rule_ok", "specs").withColumn("id_order", F.lit(0).cast("bigint"))
                texts = before.select("ta_format", "rule_ok", "specs").where("ta_format is not null")
                fresh = R.compiled_rules(changes.select("ta_format").where("ta_format is not null").distinct(), self.opts)
                texts = texts.unionByName(fresh).dropDuplicates(["ta_format"])
                compiled = R.intervals_from_changes(old.unionByName(changes)).join(texts, "ta_format", "left")
            if newest is not None:
                ended = F.col("valid_to") < F.lit(newest.first()[0]) - F.expr(f"interval {self.keep}")
                compiled = compiled.where(~F.coalesce(ended, F.lit(False)))
            kept = self._write(compiled, batch_id, "versions")
        return self._named(kept)

    def all_of(self, batch_id: int) -> DataFrame:
        """The same with all versions ever logged."""
        log = _up_to(read_rule_log(self.spark, self.log_dir), self._read(batch_id, "positions"), "op = 'r' or seq <= last")
        return RS.compile_intervals(R.intervals_from_changes(R.changes_from_log(log)), self.opts)

    def forgot(self, batch_id: int, oldest: datetime.datetime | None) -> bool:
        """Whether versions for a record as old as ``oldest`` may be missing."""
        newest = self._read(batch_id - 1, "newest")
        if newest is None or oldest is None:
            return False
        return newest.select(F.lit(oldest) < F.col("newest") - F.expr(f"interval {self.keep}")).first()[0]

    def done(self, batch_id: int, newest: datetime.datetime | None) -> None:
        """Note the newest record seen, and clear what this run wrote for batches that can't be replayed any more."""
        before = self._read(batch_id - 1, "newest")
        seen = [t for t in (newest, before and before.first()[0]) if t is not None]
        if seen:
            self._write(self.spark.createDataFrame([(max(seen),)], "newest timestamp"), batch_id, "newest")
        while len(self.made) > 2:
            remove_folder(self.spark, self.made.pop(0))

    @staticmethod
    def _named(versions: DataFrame) -> DataFrame:
        return versions.select(
            F.col("event_name").alias("rule_name"), "ta_format", F.col("seq").alias("rule_seq"), "valid_from", "valid_to", "rule_ok", "specs"
        )


def _up_to(log: DataFrame, positions: DataFrame, condition: str) -> DataFrame:
    """Rows of ``log`` that meet a condition on their ``seq`` and the ``last`` one of their topic in ``positions``."""
    last = F.broadcast(positions.select(F.col("topic").alias("_topic"), F.col("seq").alias("last")))
    return log.join(last, F.col("topic").eqNullSafe(F.col("_topic")), "left").where(condition).drop("_topic", "last")


# ---------------------------------------------------------------- live reshaping


def start_live_rules(
    events: DataFrame,
    log_dir: str,
    out_dir: str,
    checkpoint: str,
    trigger: str | None = "60 seconds",
    opts: ReshapeOptions = DEFAULT_OPTIONS,
    sink=None,
    keep: str = "1 day",
) -> StreamingQuery:
    """Reshape an event stream continuously with the rules in the rule log.

    Each batch writes track records to ``out_dir/tracks/batch=<id>`` and
    rejects (with reason and raw text, for replay) to ``out_dir/rejects/batch=<id>``,
    both with ``rule_seq``, the rule change they were judged under.
    :func:`trackshape.streaming.store.merge_stored` merges their many small files.
    ``sink``, when given, also receives each batch's track records (for
    example :func:`trackshape.streaming.sources.write_values` to a topic).
    ``keep`` is how long ended rule versions stay at hand (:class:`RuleVersions`).
    """
    from trackshape.sources.tables import spread

    versions = RuleVersions(events.sparkSession, log_dir, f"{out_dir}/rule_versions", opts, keep)

    def run(batch: DataFrame, batch_id: int) -> None:
        def judged(rules: DataFrame) -> DataFrame:
            return RS.reshape_events(spread(batch), rules, opts).select(
                *RS.RECORD_KEY, "is_object", "route", "track", "reason", "target", "rule_seq", "kafka_ts", "value",
                RS.arrival_date(opts).alias("event_date"),
            ).persist()

        outcome = judged(versions.of(batch_id))
        oldest, newest = outcome.agg(F.min("kafka_ts"), F.max("kafka_ts")).first()
        if versions.forgot(batch_id, oldest):
            outcome.unpersist()
            outcome = judged(versions.all_of(batch_id))
        tracks = RS.track_records(outcome, "rule_seq", "event_date")
        rejects = RS.rejected_records(outcome, "rule_seq", "event_date")
        tracks.write.mode("overwrite").parquet(f"{out_dir}/tracks/batch={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects/batch={batch_id}")
        if sink is not None:
            sink(tracks)
        outcome.unpersist()
        versions.done(batch_id, newest)

    writer = events.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_track_batch(
    events: DataFrame, log_dir: str, out_dir: str, checkpoint: str, opts: ReshapeOptions = DEFAULT_OPTIONS, sink=None
) -> StreamingQuery:
    """Reshape all records that no finished run has handled under the current rules, then end.

    Track records, rejects and the balance of both go to folders by batch id
    below ``out_dir``; a run that broke off is repeated and replaces its output.
    """
    from trackshape.sources.tables import spread

    def run(batch: DataFrame, batch_id: int) -> None:
        latest = R.latest_from_changes(R.changes_from_log(read_rule_log(batch.sparkSession, log_dir)))
        outcome = RS.reshape_events(spread(batch), RS.compile_latest(latest, opts), opts).select(
            *RS.RECORD_KEY, "route", "track", "reason", "target", "kafka_ts", "value", RS.arrival_date(opts).alias("event_date")
        ).persist()
        tracks = RS.track_records(outcome, "event_date")
        tracks.write.mode("overwrite").parquet(f"{out_dir}/tracks/batch={batch_id}")
        RS.rejected_records(outcome, "event_date").write.mode("overwrite").parquet(f"{out_dir}/rejects/batch={batch_id}")
        if sink is not None:
            sink(tracks)
        offsets = outcome.groupBy(*RS.RECORD_KEY).agg(F.count("*").alias("n"), F.count_if(F.col("reason").isNull()).alias("ok"))
        balance = offsets.groupBy("kafka_partition").agg(
            F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"),
            F.sum("n").alias("records"), F.sum("ok").alias("tracks"), F.count("*").alias("offsets"),
        )
        balance.write.mode("overwrite").parquet(f"{out_dir}/balance/batch={batch_id}")
        outcome.unpersist()

    return events.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def track_balance(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per topic partition, over all runs of :func:`start_track_batch`: records, where they went, and missing offsets."""
    total = spark.read.parquet(f"{out_dir}/balance").groupBy("kafka_partition").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        *[F.sum(c).alias(c) for c in ("records", "tracks", "offsets")],
    )
    return total.select(
        "kafka_partition", "first_offset", "last_offset", "records", "tracks",
        (F.col("records") - F.col("tracks")).alias("rejects"),
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("offsets")).alias("missing"),
    )


def read_live_output(spark: SparkSession, out_dir: str, kind: str = "tracks") -> DataFrame:
    """Track records or rejects that the live job has written, merged or not."""
    return read_stored(spark, out_dir, kind)


# ---------------------------------------------------------------- rule mirror


def _mirror_versions(spark: SparkSession, mirror_dir: str) -> list[int]:
    """Numbers of the mirror versions written in full, in ascending order."""
    return sorted(int(p.split("/")[-2].split("=")[1]) for p in matching_paths(spark, f"{mirror_dir}/v=*/_SUCCESS"))


def start_rule_mirror(
    snapshot: DataFrame, changes: DataFrame, mirror_dir: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Merge each batch of change records into a mirror of the rule table.

    Batch ``n`` reads version ``n-1`` (the snapshot before the first batch),
    applies its changes in seq order and writes version ``n``; a replayed
    batch rewrites the same version from the same input, so replays are harmless.
    """
    spark = snapshot.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        earlier = [v for v in _mirror_versions(spark, mirror_dir) if v < batch_id]
        current = spark.read.parquet(f"{mirror_dir}/v={earlier[-1]}") if earlier else snapshot
        actions = RC.mirror_actions(current, R.rule_change_log(batch))
        RC.mirror_table(actions).write.mode("overwrite").parquet(f"{mirror_dir}/v={batch_id}")

    writer = changes.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_rule_mirror(spark: SparkSession, snapshot: DataFrame, mirror_dir: str) -> DataFrame:
    """The latest committed mirror version (the snapshot when no batch has run)."""
    versions = _mirror_versions(spark, mirror_dir)
    return spark.read.parquet(f"{mirror_dir}/v={versions[-1]}") if versions else snapshot


# ---------------------------------------------------------------- alerts, lateness, dedupe, counts


def rule_alert_rows(changes: DataFrame, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Alerts of change records: ``rule_cleared`` for NULL rules, else lint findings."""
    after = R.cdc_after_images(changes).where(F.col("event_name").isNotNull())
    return _alerts(after, opts)


def _alerts(changes: DataFrame, opts: ReshapeOptions) -> DataFrame:
    cleared = F.array(
        F.struct(F.lit(None).cast("string").alias("target"), F.lit("rule_cleared").alias("issue"))
    )
    findings = F.when(F.col("ta_format").isNull(), cleared).otherwise(
        RC.lint_findings(F.col("ta_format"), F.col("event_name"), opts)
    )
    return changes.select("seq", "event_name", F.explode(findings).alias("f")).select(
        "seq", "event_name", F.col("f.target").alias("target"), F.col("f.issue").alias("issue")
    )


def start_rule_alerts(
    snapshot: DataFrame, changes: DataFrame, out_dir: str, checkpoint: str,
    trigger: str | None = None, opts: ReshapeOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Alerts for the snapshot (once), then for each change record as it arrives."""
    target = f"{out_dir}/snapshot"
    if not _exists(snapshot.sparkSession, target):
        snap = snapshot.where(F.col("event_name").isNotNull()).select(
            F.lit(0).cast("bigint").alias("seq"), "event_name", "ta_format"
        )
        _alerts(snap, opts).write.mode("overwrite").parquet(target)
    writer = (
        rule_alert_rows(changes, opts)
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/changes")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def late_rows(events: DataFrame, threshold_ms: int, opts: ReshapeOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Object records arriving more than ``threshold_ms`` after their client time."""
    from trackshape.plans.monitoring import with_lag

    parsed = RS.parse_events(events, opts).where("is_object")
    lagged = with_lag(parsed, opts)
    return lagged.where(F.col("lag_ms") > threshold_ms).select(*RS.RECORD_KEY, "route", "event_ts", "lag_ms")


def start_late_events(
    events: DataFrame, out_dir: str, checkpoint: str, threshold_ms: int = 3_600_000,
    trigger: str | None = None, opts: ReshapeOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Write late-event alerts as records arrive (file sink, exactly once per batch)."""
    writer = (
        late_rows(events, threshold_ms, opts)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def start_dedupe_events(
    events: DataFrame, out_dir: str, checkpoint: str, horizon_ms: int = 600_000, trigger: str | None = None,
    lateness_ms: int = 3_600_000,
) -> StreamingQuery:
    """Drop producer retries by event id, remembering each id for a bounded time.

    A record is dropped when an earlier record with the same id arrived no
    more than the horizon before it.  Records without a text id are kept.
    Kept records go to ``out_dir/kept/batch=<id>``.  Batch ``n`` compares its
    records with each other and with the arrivals in ``out_dir/seen/batch=<n-1>``,
    then writes the arrivals to remember for the next one: those at most the
    horizon plus ``lateness_ms`` behind the newest.  A record from a partition
    that lags further than that is kept.  A replayed batch reads the same
    arrivals and replaces its own output.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keyid_v = J.member(J.parse_fields(F.col("value")), F.lit("_keyid"))
        keyid = F.when(J.is_json_object(F.col("value")) & (J.json_kind(keyid_v) == "string"), J.variant_text(keyid_v))
        keyed = batch.select("kafka_partition", "kafka_offset", "kafka_ts", keyid.alias("keyid"), "value").persist()
        arrivals = keyed.where(F.col("keyid").isNotNull()).withColumn("is_new", F.lit(True))
        before = f"{out_dir}/seen/batch={batch_id - 1}"
        if _exists(spark, before):
            seen = spark.read.parquet(before).withColumn("is_new", F.lit(False))
            arrivals = arrivals.unionByName(seen, allowMissingColumns=True)

        last = F.lag("kafka_ts").over(Window.partitionBy("keyid").orderBy("kafka_ts", "kafka_partition", "kafka_offset"))
        since_last = F.unix_millis("kafka_ts") - F.unix_millis(last)
        first_copies = arrivals.withColumn("since_last", since_last).where(
            F.col("is_new") & (F.col("since_last").isNull() | (F.col("since_last") > horizon_ms))
        )
        kept = first_copies.select(*keyed.columns).unionByName(keyed.where(F.col("keyid").isNull())).drop("kafka_ts")
        kept.write.mode("overwrite").parquet(f"{out_dir}/kept/batch={batch_id}")

        newest = arrivals.agg(F.max(F.unix_millis("kafka_ts"))).first()[0] or 0
        remembered = arrivals.where(F.unix_millis("kafka_ts") >= newest - horizon_ms - lateness_ms)
        remembered.drop("value", "is_new").write.mode("overwrite").parquet(f"{out_dir}/seen/batch={batch_id}")
        keyed.unpersist()

    writer = events.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_route_counts_hourly(
    events: DataFrame, out_dir: str, checkpoint: str, lateness: str = "2 hours",
    trigger: str | None = None, opts: ReshapeOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Per-route hourly counts by event time, each hour closed once the watermark passes it.

    Events later than ``lateness`` behind the newest event time are dropped, as
    are those whose client time lies more than a day after their arrival.
    Distinct accounts are a HyperLogLog++ estimate, the mergeable form that
    streaming state allows.
    """
    parsed = RS.parse_events(events, opts).where(F.col("is_object") & F.col("route").isNotNull())
    instant = C.event_instant_ms(RS.field_value(F.lit("_time")), opts) - F.lit(opts.shift_ms)
    account = J.variant_text(J.lookup(F.col("fk"), F.col("fv"), F.lit("_accountid")))
    rows = parsed.select("route", "kafka_ts", F.timestamp_millis(instant).alias("event_ts"), account.alias("account")).where(
        # One client clock set far ahead must not close the hours of all others.
        F.col("event_ts") <= F.col("kafka_ts") + F.expr("interval 1 day")
    )
    counts = (
        rows.withWatermark("event_ts", lateness)
        .groupBy("route", F.window("event_ts", "1 hour").alias("w"))
        .agg(F.count("*").alias("records"), F.approx_count_distinct("account", 0.01).alias("accounts_est"))
        .select("route", F.col("w.start").alias("hour_start"), "records", "accounts_est")
    )
    writer = (
        counts.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, trigger).start()
