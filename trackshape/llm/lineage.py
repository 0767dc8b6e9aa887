"""Cutting the lineage of tables that several later steps read."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables below the one that ``spark.checkpoint.dir`` names.

    Only a session that runs on one machine may leave the setting out; it then
    gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="trackshape-"))
    return context.getCheckpointDir()


_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries defined in this block delete their shuffle files as soon as an action on them ends.

    Spark otherwise keeps these files on the executors' disks until the JVM
    happens to collect the query.  Only for queries that run once.
    """
    before = spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEAN_UP, before)


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder.

    Every executor can read it there, so losing one repeats no earlier work,
    and its shuffle files are not needed any more.
    """
    shared_folder(df.sparkSession)
    with brief_shuffles(df.sparkSession):
        return df.select("*").checkpoint(eager=True)
