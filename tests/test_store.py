"""Merging the live jobs' stored batches while readers go on."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from trackshape.operators.sizing import matching_paths
from trackshape.streaming import store


def write_batch(spark, out, batch, offsets, day=2):
    rows = [(0, i, "login", f"record {i}", dt.date(2026, 3, day)) for i in offsets]
    columns = "kafka_partition int, kafka_offset bigint, route string, value string, event_date date"
    spark.createDataFrame(rows, columns).write.mode("overwrite").parquet(f"{out}/tracks/batch={batch}")


def offsets(spark, out):
    return sorted(r["kafka_offset"] for r in store.read_stored(spark, out).collect())


def report(merged):
    return [(r["event_date"].day, r["records"], r["repeats"], r["files"]) for r in merged.collect()]


def test_merge_keeps_each_record_once_and_a_second_one_changes_nothing(spark, tmp_path):
    out = str(tmp_path)
    write_batch(spark, out, 0, range(10))
    write_batch(spark, out, 1, range(5, 20))
    write_batch(spark, out, 2, range(20, 25), day=3)
    assert report(store.merge_stored(spark, out)) == [(2, 20, 5, 1), (3, 5, 0, 1)]
    assert offsets(spark, out) == list(range(25))
    files = matching_paths(spark, f"{out}/*/*/*/*")
    assert report(store.merge_stored(spark, out)) == [(2, 20, 0, 1), (3, 5, 0, 1)]
    assert matching_paths(spark, f"{out}/*/*/*/*") == files


def test_later_batches_are_read_beside_merged_files_and_join_them_next_time(spark, tmp_path):
    out = str(tmp_path)
    write_batch(spark, out, 0, range(10))
    write_batch(spark, out, 1, range(10, 12), day=3)
    store.merge_stored(spark, out)
    kept = matching_paths(spark, f"{out}/tracks_merged/*/event_date=2026-03-03/*")
    write_batch(spark, out, 2, range(8, 15))
    assert offsets(spark, out) == sorted([*range(12), *range(8, 15)])
    assert report(store.merge_stored(spark, out)) == [(2, 15, 2, 1), (3, 2, 0, 1)]
    assert matching_paths(spark, f"{out}/tracks_merged/*/event_date=2026-03-03/*") == kept


def test_a_merge_that_breaks_off_changes_nothing_for_readers(spark, tmp_path, monkeypatch):
    out = str(tmp_path)
    write_batch(spark, out, 0, range(10))
    write_batch(spark, out, 1, range(10, 20))
    reader = store.read_stored(spark, out)
    with monkeypatch.context() as patch:
        patch.setattr(store, "_MERGE", "broken")
        with pytest.raises(Exception):
            store.merge_stored(spark, out)
    assert matching_paths(spark, f"{out}/tracks_merged/*") and offsets(spark, out) == list(range(20))
    store.merge_stored(spark, out)
    # A reader that began before the merge still finds its files.
    assert reader.count() == 20 and offsets(spark, out) == list(range(20))


def test_batches_still_being_written_wait_for_the_next_merge(spark, tmp_path):
    out = str(tmp_path)
    write_batch(spark, out, 0, range(3))
    shutil.copytree(f"{out}/tracks/batch=0", f"{out}/tracks/batch=1", ignore=lambda *_: ["_SUCCESS", "._SUCCESS.crc"])
    assert offsets(spark, out) == [0, 1, 2]
    assert report(store.merge_stored(spark, out)) == [(2, 3, 0, 1)]
    write_batch(spark, out, 1, range(3, 5))
    assert offsets(spark, out) == [0, 1, 2, 3, 4]


def test_large_dates_get_several_files(spark, tmp_path):
    out = str(tmp_path)
    write_batch(spark, out, 0, range(5000))
    size = store._read(spark, out, "tracks", [0], {}).agg(F.max("_bytes")).first()[0]
    (_, records, _, files), = report(store.merge_stored(spark, out, file_bytes=size // 8))
    stored = store._sizes(store._read(spark, out, "tracks", [], store._merged(spark, out, "tracks")[2]))
    assert records == 5000 and 1 < files <= 1 + list(stored.values())[0][2] / (size // 8)
