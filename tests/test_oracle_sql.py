"""Queries with reference SQL: the Spark result equals DuckDB's over the same tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from trackshape.plans import monitoring, rules, streams
from trackshape.plans.sql import oracle_queries

QUERIES = {
    "cdc_after_images": rules.cdc_after_images,
    "latest_rules": rules.latest_rules,
    "rule_validity_intervals": rules.rule_validity_intervals,
    "source_rule_snapshot": rules.source_rule_snapshot,
    "source_rule_changes": streams.source_rule_changes,
    "dedupe_raw_events": monitoring.dedupe_raw_events,
}
TABLES = ("raw_events", "rule_snapshot", "rule_binlog")


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1000)
    if isinstance(v, decimal.Decimal):
        return int(v)
    return v


def rows(seq):
    return sorted((tuple(norm(x) for x in r) for r in seq), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    if not os.path.exists(os.path.join(folder, "raw_events.parquet")):
        folder = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = rows(con.execute(oracle_queries()[name]).fetchall())
    got = rows(QUERIES[name](spark, folder).collect())
    assert got == expected
