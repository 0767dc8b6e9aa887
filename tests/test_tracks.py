"""Jobs on finished track records, against plain Python over made-up records and the small tables."""

import json
from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from trackshape.operators import reshape as RS
from trackshape.plans import jobs, rules, tracks


def values(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "value string")


def test_retention_counts_accounts_by_first_day(spark):
    def record(account, time):
        return json.dumps({"#account_id": account, "#time": time})

    rows = [
        record("a", "2026-03-02 10:00:00.000"), record("a", "2026-03-02 11:00:00.000"), record("a", "2026-03-04 00:00:00.000"),
        record("b", "2026-03-02 23:59:59.999"), record("c", "2026-03-04 01:00:00.000"),
        record(None, "2026-03-01 01:00:00.000"), record("c", "2026-03-01"), record("c", "2026-03-01 01:00:00.000\n"), record("c", 5), "{}",
    ]
    got = sorted(map(tuple, tracks.retention(values(spark, rows)).collect()))
    second, fourth = date(2026, 3, 2), date(2026, 3, 4)
    assert got == [(second, second, 0, 2, 2), (second, fourth, 2, 2, 1), (fourth, fourth, 0, 1, 1)]


def test_retention_equals_brute_force(spark, small_dir):
    days = {}
    for (value,) in jobs.reformat_events(spark, small_dir).select("value").collect():
        record = json.loads(value)
        if record.get("#account_id") is not None and isinstance(record.get("#time"), str):
            days.setdefault(str(record["#account_id"]), set()).add(date.fromisoformat(record["#time"][:10]))
    active = Counter((min(d), day) for d in days.values() for day in d)
    want = sorted((first, day, (day - first).days, active[first, first], n) for (first, day), n in active.items())
    assert sorted(map(tuple, tracks.account_retention(spark, small_dir).collect())) == want and want


def test_outputs_compare_as_parsed_json(spark):
    old = values(spark, ['{"a":1,"b":[1,2]}', '{"n":100}', '{"n":1234567890123456789012345678901234567890}', '{"x":"1"}', '{"x":"1"}', "cut {"])
    new = values(spark, ['{"b": [1, 2.0], "a": 1}', '{"n":1e2}', '{"n":1234567890123456789012345678901234567891}', '{"x":1}', "cut {", "cut {"])
    got = sorted(map(tuple, tracks.one_sided_records(old, new).collect()))
    assert got == [
        ("new", '{"n":1234567890123456789012345678901234567891}', 1), ("new", '{"x":1}', 1),
        ("old", '{"n":1234567890123456789012345678901234567890}', 1), ("old", '{"x":"1"}', 2),
    ]
    swapped = {"old": "new", "new": "old"}
    assert sorted((swapped[r[0]], *r[1:]) for r in tracks.one_sided_records(new, old).collect()) == got
    assert tracks.one_sided_records(old, old.union(old)).isEmpty()


def test_comparison_equals_that_of_both_whole_outputs(spark, small_dir):
    old, new = RS.track_records(jobs.asof_outcome(spark, small_dir)), jobs.reformat_events(spark, small_dir)
    want = sorted(map(tuple, tracks.one_sided_records(old, new).collect()))
    assert sorted(map(tuple, tracks.compare_track_outputs(spark, small_dir).collect())) == want and want


def test_comparison_converts_only_edited_records_twice(spark, small_dir):
    plan = tracks.compare_track_outputs(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line and "_text#" in line or "Filter" in line and "ta_format#" in line and "<=>" in line]
    assert len(filters) >= 2


def test_rollback_brings_back_earlier_rules(spark, small_dir):
    instant = "2026-03-09T00:00:00Z"
    back = {r["event_name"]: r for r in rules.roll_back_rule_edits(spark, small_dir, instant).collect()}
    now = {r["event_name"]: r["ta_format"] for r in rules.latest_rules(spark, small_dir).collect()}
    then = {r["event_name"]: r["ta_format"] for r in rules.rules_as_of(spark, small_dir, instant).collect()}
    after = now | {name: r["ta_format"] for name, r in back.items()}
    assert {n: t for n, t in after.items() if n and t is not None} == {n: t for n, t in then.items() if n and t is not None}
    assert back and all(r["ta_format"] != now.get(name) for name, r in back.items())
    listed = {r["event_name"] for r in rules.mirror_rule_table(spark, small_dir).collect()}
    assert all(r["op"] == ("u" if name in listed else "c") for name, r in back.items())
    since = RS.parse_events(jobs.T.read_raw_events(spark, small_dir)).where(F.col("is_object") & (F.col("kafka_ts") >= F.lit(instant).cast("timestamp")))
    records = Counter(r["route"] for r in since.select("route").collect())
    assert {name: r["records"] for name, r in back.items()} == {name: records[name] for name in back}
