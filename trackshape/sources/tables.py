"""Batch readers for the job's three inputs kept as tables or files.

``raw_events`` holds event-topic records (partition, offset, arrival time,
key, value text); ``rule_snapshot`` the rule table as read at first start;
``rule_binlog`` the rule table's change records in arrival order.  Each reader
takes the folder (or any Spark-readable location) holding ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_EVENTS = "raw_events"
RULE_SNAPSHOT = "rule_snapshot"
RULE_BINLOG = "rule_binlog"

RAW_EVENT_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value"]
SNAPSHOT_COLUMNS = ["id", "event_name", "ta_format", "app_id", "remark", "create_time", "update_time"]
BINLOG_COLUMNS = ["seq", "arrived_at", "value"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


#: Partitions that :func:`spread` makes of one; converted records take several times the room of stored ones.
SPREAD = 4


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event records, spread evenly over the cluster: reshaping costs far more CPU per record than moving it."""
    return spread(read_table(spark, data_dir, RAW_EVENTS).select(*RAW_EVENT_COLUMNS))


def spread(df: DataFrame) -> DataFrame:
    """Deal ``df`` evenly to more partitions than it has, and no fewer than the default parallelism.

    Partitions of files follow their bytes, but one task reads a whole row
    group, so a few of many partitions can hold all records.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, SPREAD * df.rdd.getNumPartitions()))


def read_rule_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RULE_SNAPSHOT).select(*SNAPSHOT_COLUMNS)


def read_rule_binlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RULE_BINLOG).select(*BINLOG_COLUMNS)


def read_rule_table_jdbc(spark: SparkSession, url: str, table: str, properties: dict) -> DataFrame:
    """The rule table read once through a database connection (first start)."""
    return spark.read.jdbc(url, table, properties=properties).select(
        *[F.col(c) for c in SNAPSHOT_COLUMNS]
    )
