"""Streaming jobs against batch or brute-force versions of the same result."""

import datetime as dt
import json

import pytest
from pyspark.errors import StreamingQueryException

from trackshape.plans import jobs, streams
from trackshape.streaming import jobs as SJ
from trackshape.streaming import sources as SS

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_live_stream_equals_asof_backfill(spark, small_dir):
    live = streams.stream_live_rules(spark, small_dir)
    batch = jobs.backfill_track_records(spark, small_dir).drop("event_date")
    key = ["kafka_partition", "kafka_offset"]
    got = {(r[0], r[1]): (r[2], json.loads(r[3])) for r in live.select(*key, "route", "value").collect()}
    want = {(r[0], r[1]): (r[2], json.loads(r[3])) for r in batch.select(*key, "route", "value").collect()}
    assert got == want


def test_a_batch_that_fails_after_writing_is_repeated_under_the_same_rules(spark, small_dir, tmp_path):
    log_dir, out, ckpt = streams.run_rule_log(spark, small_dir, str(tmp_path)), str(tmp_path / "out"), str(tmp_path / "ckpt-live")
    events = SS.file_event_stream(spark, f"{small_dir}/raw_events.parquet")

    def broken(tracks):
        raise RuntimeError("the output topic is gone")

    with pytest.raises(StreamingQueryException):
        SJ.start_live_rules(events, log_dir, out, ckpt, None, sink=broken).awaitTermination()
    first = SJ.read_live_output(spark, out).collect()
    # A rule edit that reaches the log between the failure and the restart; made up for the test.
    late = ["9999999L as seq", "0L as source_id", "'c' as op", "event_name", "'{}' as ta_format", "timestamp'2026-03-01' as arrived_at", "true as usable"]
    SJ.read_rule_log(spark, log_dir).selectExpr(*late).distinct().write.mode("append").parquet(f"{log_dir}/snapshot")
    SJ.start_live_rules(events, log_dir, out, ckpt, None).awaitTermination()
    assert sorted(SJ.read_live_output(spark, out).collect()) == sorted(first) and first


def brute_force_dedupe(rows, horizon_ms):
    """Keep a record unless an earlier record with the same id arrived within the horizon."""
    rows = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    kept, last = [], {}
    for part, off, ts, keyid in rows:
        ms = int(ts.timestamp() * 1000)
        if keyid is None or keyid not in last or ms - last[keyid] > horizon_ms:
            kept.append((part, off))
        if keyid is not None:
            last[keyid] = ms
    return sorted(kept)


def test_dedupe_stream_matches_brute_force_over_several_batches(spark, tmp_path):
    # Made-up retries: ids repeating at various gaps, plus records without a text id.
    gaps = [0, 5, 12, 20, 21, 40, 41, 75]
    rows = []
    for i, minute in enumerate(gaps):
        for keyid in ("k1", "k2"):
            body = json.dumps({"_eventname": "e", "_keyid": keyid})
            rows.append((i % 2, len(rows), T0 + dt.timedelta(minutes=minute), body, keyid))
    rows.append((0, len(rows), T0, '{"_keyid":7}', None))
    rows.append((1, len(rows), T0, "not json", None))
    schema = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key string, value string"

    def deliver(some):
        spark.createDataFrame([(p, o, ts, None, v) for p, o, ts, v, _ in some], schema).write.mode("append").parquet(f"{tmp_path}/in")
        events = SS.file_event_stream(spark, f"{tmp_path}/in")
        SJ.start_dedupe_events(events, f"{tmp_path}/out", f"{tmp_path}/ckpt").awaitTermination()

    for i in range(0, len(rows), 5):
        deliver(rows[i : i + 5])
    # A lagging partition delivers a record that lies more than the horizon after the one before it, and a retry of it.
    late = [(2, 100 + i, T0 + dt.timedelta(minutes=m), json.dumps({"_keyid": "k1"}), "k1") for i, m in enumerate((55, 58))]
    deliver(late)
    got = sorted((r[0], r[1]) for r in spark.read.parquet(f"{tmp_path}/out/kept").select("kafka_partition", "kafka_offset").collect())
    assert got == brute_force_dedupe([(p, o, ts, k) for p, o, ts, _, k in rows + late], 600_000)


# Made-up change records of two databases on one server: topic b has long offsets, but its change is older.
RULES = [("a", 1, "login", "A1", 41, 900), ("b", 7000, "login", "B1", 41, 100), ("a", 2, "login", "A2", 42, 5), ("b", 7001, "logout", "B2", 42, 9)]


def change_record(name, text, number, pos):
    source = {"ts_ms": 0, "file": f"mysql-bin.{number:06d}", "pos": pos}
    return json.dumps({"before": None, "after": {"id": 1, "event_name": name, "ta_format": text}, "op": "u", "source": source})


def log_topics(spark, folder, steps):
    """Run the rule log once for each step, a list of rows that arrive before it."""
    snapshot = spark.createDataFrame([(1, "login", "S", "a"), (2, "start", None, "b")], "id bigint, event_name string, ta_format string, topic string")
    for topic in "ab":
        spark.createDataFrame([], "seq bigint, arrived_at timestamp, value string").write.parquet(f"{folder}/{topic}")
    for minute, rows in enumerate(steps):
        for topic, seq, *change in rows:
            value = change_record(*change) if len(change) == 4 else change[0]
            new = spark.createDataFrame([(seq, T0 + dt.timedelta(minutes=minute), value)], "seq bigint, arrived_at timestamp, value string")
            new.write.mode("append").parquet(f"{folder}/{topic}")
        changes = SS.change_topics({t: SS.file_change_stream(spark, f"{folder}/{t}") for t in "ab"})
        SJ.start_rule_log(snapshot, changes, f"{folder}/log", f"{folder}/ckpt", by_commit=True).awaitTermination()
    return f"{folder}/log"


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [2, 0, 3, 1], [3, 1, 2, 0]])
def test_rules_of_several_topics_follow_the_order_of_commit(spark, tmp_path, order):
    unusable = [("a", 3, "cut off {"), ("b", 7002, '{"op":"u","after":{"event_name":"login","ta_format":"X"}}')]
    log = log_topics(spark, str(tmp_path), [[RULES[i]] for i in order] + [unusable])
    got = {tuple(r) for r in SJ.merged_rules(SJ.read_rule_log(spark, log)).collect()}
    assert got == {("login", "A2", "a", "mysql-bin.000042", 5), ("logout", "B2", "b", "mysql-bin.000042", 9), ("start", None, "b", None, None)}
    assert {(r["topic"], r["seq"]) for r in SJ.read_unusable_changes(spark, log).collect()} == {("a", 3), ("b", 7002)}


def test_a_change_that_arrives_after_a_later_one_is_never_in_force(spark, tmp_path):
    from trackshape.operators import rules as R

    log = log_topics(spark, str(tmp_path), [[RULES[2]], [RULES[1]], [("a", 3, "login", "A3", 42, 50)]])
    found = R.intervals_from_changes(R.changes_from_log(SJ.read_rule_log(spark, log))).where("event_name = 'login'").orderBy("log_number", "log_pos")
    assert [r["ta_format"] for r in found.collect()] == ["S", "A2", "A3"]


@pytest.mark.parametrize("keep", ["1 day", "0 minutes"])
def test_live_job_keeps_few_rule_versions_and_uses_the_right_ones(spark, tmp_path, keep):
    # Every minute one rule is edited and two records arrive, one of them minutes late.
    spark.createDataFrame([], "seq bigint, arrived_at timestamp, value string").write.parquet(f"{tmp_path}/changes")
    snapshot = spark.createDataFrame([(1, "e", '{"v0":["x","String"]}')], "id bigint, event_name string, ta_format string")
    schema = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key string, value string"
    for n in range(1, 5):
        at = T0 + dt.timedelta(minutes=2 * n)
        rule = json.dumps({f"v{n}": ["x", "String"]})
        spark.createDataFrame([(n, at, change_record("e", rule, 1, n))], "seq bigint, arrived_at timestamp, value string").write.mode("append").parquet(f"{tmp_path}/changes")
        SJ.start_rule_log(snapshot, SS.file_change_stream(spark, f"{tmp_path}/changes"), f"{tmp_path}/log", f"{tmp_path}/ckpt-log").awaitTermination()
        events = [(0, n, at + dt.timedelta(seconds=30), None, '{"_eventname":"e","x":"a"}'), (1, n, at - dt.timedelta(minutes=5), None, '{"_eventname":"e","x":"a"}')]
        spark.createDataFrame(events, schema).write.mode("append").parquet(f"{tmp_path}/events")
        SJ.start_live_rules(SS.file_event_stream(spark, f"{tmp_path}/events"), f"{tmp_path}/log", f"{tmp_path}/out", f"{tmp_path}/ckpt", None, keep=keep).awaitTermination()
    got = {(r[0], r[1]): next(iter(json.loads(r[2])["properties"])) for r in SJ.read_live_output(spark, f"{tmp_path}/out").select("kafka_partition", "kafka_offset", "value").collect()}
    assert got == {(p, n): f"v{n if p == 0 else max(0, n - 3)}" for p in (0, 1) for n in range(1, 5)}
    assert spark.read.parquet(f"{tmp_path}/out/rule_versions/batch=3/versions").count() == (5 if keep == "1 day" else 2)


def test_changes_during_the_copy_of_a_table_apply_once(spark, tmp_path):
    # Row 1 changes before its slice is read, row 2 after it, row 3 is deleted after it; made up for the test.
    def record(seq, op, before, after):
        images = [None if i is None else {"id": i[0], "event_name": i[1], "ta_format": i[2]} for i in (before, after)]
        return seq, T0, json.dumps({"before": images[0], "after": images[1], "op": op})

    changes = [record(1, "u", (1, "a", "old"), (1, "a", "new")), record(2, "u", (2, "b", "old"), (2, "b", "new")), record(3, "d", (3, "c", "x"), None)]
    spark.createDataFrame(changes, "seq bigint, arrived_at timestamp, value string").write.parquet(f"{tmp_path}/changes")
    for number, seq, rows in ((0, 1, [(2, "b", "old")]), (1, 2, [(1, "a", "new"), (3, "c", "x")])):
        for _ in range(2):
            SJ.copy_slice(spark.createDataFrame(rows, "id bigint, event_name string, ta_format string"), f"{tmp_path}/log", number, seq)
    SJ.start_rule_log(None, SS.file_change_stream(spark, f"{tmp_path}/changes"), f"{tmp_path}/log", f"{tmp_path}/ckpt").awaitTermination()
    log = SJ.read_rule_log(spark, f"{tmp_path}/log").select("seq", "source_id", "op", "event_name", "ta_format")
    assert {tuple(r) for r in log.collect()} == {
        (1, 2, "r", "b", "old"), (2, 1, "r", "a", "new"), (2, 3, "r", "c", "x"), (2, 2, "u", "b", "new"), (3, 3, "d", None, None),
    }
