"""Batch jobs that write output, settings of the live job, and storage checks."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trackshape import cli
from trackshape.operators import reshape as RS
from trackshape.operators.sizing import matching_paths, path_exists
from trackshape.plans import jobs, rules, tracks
from trackshape.sources import tables as T


def test_rerun_of_a_window_keeps_other_rows_of_its_date(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    day, noon, end = "2026-03-03 16:00:00", "2026-03-04 04:00:00", "2026-03-04 16:00:00"

    def rows():
        return sorted(map(tuple, spark.read.parquet(f"{out}/tracks").select("kafka_partition", "kafka_offset", "value").collect()))

    jobs.write_backfill(jobs.backfill_outcome(spark, small_dir, day, end), out, day, end)
    whole = rows()
    jobs.write_backfill(jobs.backfill_outcome(spark, small_dir, noon, end), out, noon, end)
    assert len(whole) > 5 and rows() == whole


def test_rerun_that_finds_nothing_empties_its_window_only(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    start, end = "2026-03-03 16:00:00", "2026-03-05 16:00:00"
    jobs.write_backfill(jobs.backfill_outcome(spark, small_dir, start, end), out, start, end)
    first_day, noon = ("2026-03-03 16:00:00", "2026-03-04 16:00:00"), "2026-03-05 04:00:00"
    before = [spark.read.parquet(f"{out}/{kind}").where(F.col("kafka_ts") >= noon).count() for kind in ("tracks", "rejects")]
    nothing = jobs.backfill_outcome(spark, small_dir, end, start)
    jobs.write_backfill(nothing, out, *first_day)
    jobs.write_backfill(nothing, out, first_day[1], noon)
    after = [spark.read.parquet(f"{out}/{kind}") for kind in ("tracks", "rejects")]
    assert before[0] > 0 and [rows.count() for rows in after] == before
    assert all(rows.where(F.col("kafka_ts") < noon).isEmpty() for rows in after)


def test_purged_accounts_leave_both_outputs_and_nothing_else_does(spark, small_dir, tmp_path):
    out, account = str(tmp_path / "out"), "3_9000001"
    jobs.write_backfill(jobs.backfill_outcome(spark, small_dir), out)

    def stored():
        return {
            (kind, r["kafka_partition"], r["kafka_offset"]): r["value"]
            for kind in ("tracks", "rejects") for r in spark.read.parquet(f"{out}/{kind}").collect()
        }

    owned = set()
    for r in T.read_raw_events(spark, small_dir).collect():
        try:
            body = json.loads(r["value"])
        except (TypeError, ValueError):
            body = None
        if account in (r["msg_key"], body.get("_accountid") if isinstance(body, dict) else None):
            owned.add((r["kafka_partition"], r["kafka_offset"]))
    whole = stored()
    report = jobs.remove_accounts(spark, out, [account]).collect()
    assert stored() == {key: value for key, value in whole.items() if key[1:] not in owned}
    assert sum(r["tracks_removed"] + r["rejects_removed"] for r in report) == len(owned) > 10
    assert sum(sum(r[1:]) for r in report) == len(whole)
    again = jobs.remove_accounts(spark, out, [account]).collect()
    assert sum(r["tracks_removed"] + r["rejects_removed"] for r in again) == 0


def test_corrections_turn_the_backfill_into_current_records(spark, small_dir):
    def records(rows, *columns):
        return {(r[0], r[1]): [c and json.loads(c) for c in r[2:]] for r in rows.select("kafka_partition", "kafka_offset", *columns).collect()}

    past = records(jobs.backfill_track_records(spark, small_dir), "value")
    current = records(jobs.reformat_events(spark, small_dir), "value")
    wanted = {}
    for key in past.keys() | current.keys():
        pair = past.get(key, [None])[0], current.get(key, [None])[0]
        if pair[0] != pair[1]:
            wanted[key] = [*pair]
    rows = jobs.restate_track_history(spark, small_dir)
    assert records(rows, "old_value", "new_value") == wanted and len(wanted) > 5
    labels = {(r["old_value"] is None, r["new_value"] is None, r["change"]) for r in rows.collect()}
    assert labels <= {(True, False, "add"), (False, True, "withdraw"), (False, False, "replace")}


def test_corrections_make_each_new_record_once(spark, small_dir):
    corrections = jobs.track_corrections(*jobs._inputs(spark, small_dir))
    filters = [line for line in corrections._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line and "new_value" in line]
    assert filters and not any("zip_with(" in line for line in filters)


def test_typed_tables_report_the_filled_targets_of_each_route(spark, small_dir):
    records, filled = Counter(), Counter()
    for route, value in jobs.reformat_events(spark, small_dir).select("route", "value").collect():
        body = json.loads(value)
        records[route] += 1
        filled.update((route, t) for t in [*body["properties"], *(k for k in body if k != "properties")])
    report = jobs.load_track_tables(spark, small_dir).collect()
    assert {r["route"]: r["records"] for r in report} == records
    assert {(r["route"], r["target"]): r["filled"] for r in report if r["filled"]} == filled


def test_scheduled_batches_take_only_new_records(spark, small_dir, tmp_path):
    raw = T.read_raw_events(spark, small_dir).persist()
    settings = {
        "events.path": f"{tmp_path}/in", "rules.snapshot.path": f"{small_dir}/rule_snapshot.parquet",
        "rules.changes.path": f"{small_dir}/rule_binlog.parquet", "output.path": f"{tmp_path}/out", "checkpoint.dir": f"{tmp_path}/state",
    }

    def run():
        return sorted(map(tuple, cli.run_batch(spark, settings).collect()))

    raw.where("kafka_offset % 3 = 0").write.parquet(settings["events.path"])
    first = run()
    assert run() == first and len(spark.read.parquet(f"{tmp_path}/out/tracks").select("batch").distinct().collect()) == 1
    raw.where("kafka_offset % 3 > 0").write.mode("append").parquet(settings["events.path"])
    tracks = Counter(r[0] for r in jobs.reformat_events(spark, small_dir).select("kafka_partition").collect())
    wanted = []
    for part, low, high, n in raw.groupBy("kafka_partition").agg(F.min("kafka_offset"), F.max("kafka_offset"), F.count("*")).collect():
        wanted.append((part, low, high, n, tracks[part], n - tracks[part], high - low + 1 - n))
    assert run() == sorted(wanted)


def test_draft_rules_convert_events_that_had_none(spark, small_dir):
    missed = jobs.quarantine_bad_events(spark, small_dir).where("reason = 'no_rule'").select("kafka_partition", "kafka_offset")
    events = T.read_raw_events(spark, small_dir).join(missed, ["kafka_partition", "kafka_offset"])
    drafts = rules.draft_rules_from_events(spark, small_dir).select("event_name", F.col("draft").alias("ta_format"), F.lit(0).alias("last_seq"))
    reasons = Counter(r[0] for r in RS.reshape_events(events, RS.compile_latest(drafts)).select("reason").collect())
    assert set(reasons) <= {None, "bad_value"} and reasons[None] > 0.7 * sum(reasons.values())


def test_typed_columns_hold_the_values_of_the_record(spark, small_dir):
    typed = jobs.typed_track_columns(spark, small_dir)
    targets = [c for c in typed.columns if c not in ("kafka_partition", "kafka_offset")]
    filled = typed.agg(*[F.count(F.col(f"`{c}`")).alias(str(i)) for i, c in enumerate(targets)]).first()
    assert typed.count() > 0 and sum(n > 0 for n in filled) > len(targets) / 2


def test_every_listed_rule_table_is_read():
    # Made-up names.
    listed = {"mysql.databaseList": "east, west", "mysql.tableList": "east.rules,more_rules"}
    assert cli.rule_tables(listed) == [("east", "rules"), ("east", "more_rules"), ("west", "more_rules")]


def test_paths_are_checked_through_the_file_system_of_the_session(spark, tmp_path):
    os.makedirs(tmp_path / "v=3")
    (tmp_path / "v=3" / "_SUCCESS").touch()
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.shared.link./in", f"file://{tmp_path}")
    assert path_exists(spark, "viewfs://shared/in/v=3/_SUCCESS") and not path_exists(spark, "viewfs://shared/in/v=4")
    assert [p.split("/")[-2] for p in matching_paths(spark, "viewfs://shared/in/v=*/_SUCCESS")] == ["v=3"]


def test_records_of_one_row_group_are_spread_over_tasks(spark, tmp_path):
    rows = spark.range(4000).select(
        F.lit(0).alias("kafka_partition"), F.col("id").alias("kafka_offset"), F.current_timestamp().alias("kafka_ts"),
        F.lit("k").alias("msg_key"), F.sha2(F.col("id").cast("string"), 256).alias("value"),
    )
    rows.coalesce(1).write.parquet(f"{tmp_path}/raw_events.parquet")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        read = T.read_raw_events(spark, str(tmp_path))
        held = [r[0] for r in read.groupBy(F.spark_partition_id()).count().select("count").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sum(held) == 4000 and max(held) <= 2000
