"""Size checks before broadcasting, and where jobs keep their working files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rule-side tables above this many rows are joined by shuffle instead of broadcast.
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count runs over the small rule side only (a bounded ``limit``), so the
    check stays cheap even when the table is unexpectedly large; beyond the
    bound the planner joins by shuffle, with adaptive skew handling.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


_EXPRESSIONS: dict = {}


def cached_expression(key: str, build):
    """An expression built once per Spark application and options.

    Building the large conversion expressions takes many calls into the
    JVM; the unresolved expression is the same for every query of an
    application, so it is built once and reused.
    """
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    full = (sc.applicationId if sc is not None else "", key)
    if full not in _EXPRESSIONS:
        _EXPRESSIONS[full] = build()
    return _EXPRESSIONS[full]


def prepare_session(spark: SparkSession) -> None:
    """Session settings the reshaping relies on.

    A nested JSON object that repeats a key keeps its last value (as the
    top-level members do) instead of failing the whole record.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints and intermediate tables go below it, so they
    survive the loss of any executor.  Raises when it is not configured.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below :func:`shared_dir` for one run of job ``name``."""
    base = shared_dir(spark).rstrip("/")
    path = f"{base}/trackshape/{name}-{uuid.uuid4().hex[:12]}"
    fs, folder = _file_system(spark, path)
    fs.mkdirs(folder)
    return path


def _file_system(spark: SparkSession, path: str):
    """The file system that Spark itself uses for ``path``, and the path for it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark reads."""
    fs, folder = _file_system(spark, path)
    return fs.exists(folder)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, on any storage that Spark reads."""
    fs, pattern_path = _file_system(spark, pattern)
    return [str(status.getPath()) for status in fs.globStatus(pattern_path) or []]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any storage that Spark reads."""
    fs, folder = _file_system(spark, path)
    return fs.exists(folder) and fs.getFileStatus(folder).isDirectory()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for folders that the caller itself wrote in this run."""
    fs, folder = _file_system(spark, path)
    fs.delete(folder, True)
