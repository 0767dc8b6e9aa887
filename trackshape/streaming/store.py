"""Stored output of the live jobs: batches in folders of their own, merged into larger files now and then.

A merge never touches a file that readers may be using.  It writes the records
of new batches, together with those stored for the same dates, to a new folder,
and then adds a small table that says which folder holds each date and up to
which batch.  Readers follow the latest such table, so they switch over at
once; batches that arrive meanwhile are read beside it.  A merge that breaks off
leaves no such table and changes nothing.

Batch ids must not start again in the same folder: a job with a new checkpoint
needs a new output folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackshape.operators.reshape import RECORD_KEY
from trackshape.operators.sizing import matching_paths

FILE_BYTES = 128 << 20
_MERGE = "event_date date, folder string, last_batch bigint"


def _numbers(spark: SparkSession, pattern: str) -> set[int]:
    """The numbers in the folder names ``<name>=<number>`` that match ``pattern``."""
    names = (part for path in matching_paths(spark, pattern) for part in path.split("/")[-2:] if "=" in part)
    return {int(name.split("=")[1]) for name in names}


def _merged(spark: SparkSession, out_dir: str, kind: str) -> tuple[int, int, dict]:
    """The latest merge: its number, the last batch it holds, and the folder of each date."""
    number = max(_numbers(spark, f"{out_dir}/{kind}_merges/merge=*/_SUCCESS"), default=0)
    if not number:
        return 0, -1, {}
    dates = spark.read.schema(_MERGE).parquet(f"{out_dir}/{kind}_merges/merge={number}").collect()
    return number, max(d["last_batch"] for d in dates), {d["event_date"]: d["folder"] for d in dates}


def _new_batches(spark: SparkSession, out_dir: str, kind: str, after: int) -> list[int]:
    """Batches written in full that follow batch ``after``, up to the first that is still being written."""
    done = _numbers(spark, f"{out_dir}/{kind}/batch=*/_SUCCESS")
    unfinished = min(_numbers(spark, f"{out_dir}/{kind}/batch=*") - done, default=None)
    return sorted(b for b in done if b > after and (unfinished is None or b < unfinished))


def _read(spark: SparkSession, out_dir: str, kind: str, batches: list[int], dates: dict) -> DataFrame:
    """Records of some batches and merged dates, each with the file that holds it."""
    parts = []
    if batches:
        paths = [f"{out_dir}/{kind}/batch={b}" for b in batches]
        parts.append(spark.read.option("basePath", f"{out_dir}/{kind}").parquet(*paths))
    for folder in sorted(set(dates.values())):
        paths = [f"{out_dir}/{folder}/event_date={date}" for date, f in dates.items() if f == folder]
        parts.append(spark.read.option("basePath", f"{out_dir}/{folder}").parquet(*paths))
    if not parts:
        raise ValueError(f"no finished batch in {out_dir}/{kind}")
    parts = [p.withColumns({"_file": F.col("_metadata.file_path"), "_bytes": F.col("_metadata.file_size")}).drop("batch") for p in parts]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def read_stored(spark: SparkSession, out_dir: str, kind: str = "tracks") -> DataFrame:
    """All stored records of one kind, ``tracks`` or ``rejects``, from merged files and the batches after them."""
    _, last, dates = _merged(spark, out_dir, kind)
    return _read(spark, out_dir, kind, _new_batches(spark, out_dir, kind, last), dates).drop("_file", "_bytes")


def _sizes(records: DataFrame) -> dict:
    """For each date: records, files that hold some, and their bytes."""
    files = records.groupBy("event_date", "_file", "_bytes").agg(F.count("*").alias("n"))
    rows = files.groupBy("event_date").agg(F.sum("n"), F.count("*"), F.sum("_bytes")).collect()
    return {date: tuple(rest) for date, *rest in rows}


def merge_stored(spark: SparkSession, out_dir: str, kind: str = "tracks", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge new batches into larger files and keep one copy of every record.

    Only dates with new records are written again, to files of one to two times
    ``file_bytes``.  Returns, for every stored date, its ``records`` and
    ``files`` now and the ``repeats`` left out.  Copies are records with the
    same partition and offset, which a restarted job may have written again.
    Replaced files stay for readers that are still at them; they may be deleted
    once these are done.  Of two merges at the same time, one fails.
    """
    number, last, dates = _merged(spark, out_dir, kind)
    batches = _new_batches(spark, out_dir, kind, last)
    repeats = {}
    if batches:
        new = _read(spark, out_dir, kind, batches, {})
        touched = {r[0] for r in new.select("event_date").distinct().collect()}
        records = _read(spark, out_dir, kind, batches, {d: f for d, f in dates.items() if d in touched})
        before, plan, first = _sizes(records), [], 0
        for date, (_, _, size) in sorted(before.items()):
            files = 1 + size // (2 * file_bytes)
            plan.append((date, first, files))
            first += files
        if plan:
            folder = f"{kind}_merged/{uuid.uuid4().hex}"
            places = F.broadcast(spark.createDataFrame(plan, "event_date date, _first bigint, _files bigint"))
            once = records.drop("_file", "_bytes").dropDuplicates(["event_date", *RECORD_KEY]).join(places, "event_date")
            place = F.col("_first") + F.pmod(F.xxhash64(*RECORD_KEY), "_files")
            once.repartitionById(first, place.cast("int")).drop("_first", "_files").write.partitionBy("event_date").parquet(f"{out_dir}/{folder}")
            dates |= dict.fromkeys(before, folder)
        if dates:
            rows = [(date, folder, batches[-1]) for date, folder in dates.items()]
            spark.createDataFrame(rows, _MERGE).coalesce(1).write.parquet(f"{out_dir}/{kind}_merges/merge={number + 1}")
        repeats = {date: n for date, (n, _, _) in before.items()}
    now = _sizes(_read(spark, out_dir, kind, [], dates)) if dates else {}
    report = [(date, n, repeats.get(date, n) - n, files) for date, (n, files, _) in sorted(now.items())]
    return spark.createDataFrame(report, "event_date date, records bigint, repeats bigint, files bigint")
