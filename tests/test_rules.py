"""Rule history: change records, latest rules, validity intervals and the mirror."""

import datetime as dt
import json
from trackshape.operators import rules as R
from trackshape.plans import rules as plans

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def change(op, after=None, before=None):
    return json.dumps({"before": before, "after": after, "op": op, "source": {"ts_ms": 0}, "ts_ms": 0})


def tables(spark):
    snapshot = spark.createDataFrame(
        [(1, "purchase", "P-v1", None, None, T0, T0), (2, "signup", "S-v1", None, None, T0, T0), (3, "engage", "E-v1", None, None, T0, T0)],
        "id bigint, event_name string, ta_format string, app_id string, remark string, create_time timestamp, update_time timestamp",
    )
    img = lambda i, n, t: {"id": i, "event_name": n, "ta_format": t, "app_id": None, "remark": None, "create_time": 0, "update_time": 0}
    records = [
        change("u", img(1, "purchase", "P-v2"), img(1, "purchase", "P-v1")),
        change("c", img(4, "view", "V-v1")),
        change("c", img(5, "error", "X-v1")),
        change("u", img(5, "error", None), img(5, "error", "X-v1")),
        '{"before":{"id":',  # made-up cut-off record
        change("u", img(2, "register", "S-v1"), img(2, "signup", "S-v1")),
        change("d", None, img(1, "purchase", "P-v2")),
    ]
    binlog = spark.createDataFrame(
        [(i + 4, T0 + dt.timedelta(days=2 * (i + 4)), v) for i, v in enumerate(records)], "seq bigint, arrived_at timestamp, value string"
    )
    return snapshot, binlog


def test_latest_rules_keep_deleted_and_renamed(spark):
    snapshot, binlog = tables(spark)
    got = {r["event_name"]: (r["ta_format"], r["last_seq"]) for r in R.latest_rules(snapshot, binlog).collect()}
    assert got == {
        "purchase": ("P-v2", 4), "signup": ("S-v1", 0), "register": ("S-v1", 9), "engage": ("E-v1", 0),
        "view": ("V-v1", 5), "error": (None, 7),
    }


def test_validity_intervals_do_not_overlap(spark):
    snapshot, binlog = tables(spark)
    rows = R.rule_validity_intervals(snapshot, binlog).where("event_name = 'error'").orderBy("seq").collect()
    assert [(r["seq"], r["ta_format"]) for r in rows] == [(6, "X-v1"), (7, None)]
    assert rows[0]["valid_to"] == rows[1]["valid_from"] and rows[1]["valid_to"] is None


def _rule_tables(spark, folder, snapshot, changes):
    """Write a made-up rule table ``(id, name, text, app)`` and its change feed ``(op, after)``."""
    rows = [(i, name, text, app, None, T0, T0) for i, name, text, app in snapshot]
    columns = "id bigint, event_name string, ta_format string, app_id string, remark string, create_time timestamp, update_time timestamp"
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/rule_snapshot.parquet")
    keys = ("id", "event_name", "ta_format", "app_id")
    feed = [(n, T0, json.dumps({"op": op, "before": dict(zip(keys, after)), "after": dict(zip(keys, after))})) for n, (op, after) in enumerate(changes, 1)]
    spark.createDataFrame(feed, "seq bigint, arrived_at timestamp, value string").write.parquet(f"{folder}/rule_binlog.parquet")


def test_rows_whose_text_another_row_replaced_are_listed(spark, tmp_path):
    _rule_tables(spark, tmp_path, [(1, "a", "x", "p"), (2, "a", "y", "p"), (3, "b", "x", "p"), (4, "c", None, "p")],
                 [("u", (1, "a", "x", "p")), ("c", (5, "b", "z", "p")), ("c", (6, "c", None, "p"))])
    got = plans.shadowed_rule_rows(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == [(2, "a", 1, 1), (3, "b", 5, 2)]


def test_rules_come_from_all_listed_tables_and_no_other(spark, tmp_path):
    _rule_tables(spark, tmp_path, [(1, "a", "x", "p"), (2, "b", "y", "q"), (3, "c", "z", "r")],
                 [("u", (2, "a", "w", "q")), ("u", (1, "b", "v", "r")), ("c", (9, "d", "u", None))])
    for databases in ("p,q", "q, p"):
        got = plans.rules_from_listed_tables(spark, str(tmp_path), databases, "p.event_mapping,q.event_mapping,r.event_mapping")
        assert sorted(map(tuple, got.collect())) == [("a", "w", 1, "q"), ("b", "y", 0, "q")]
