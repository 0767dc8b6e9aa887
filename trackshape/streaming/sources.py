"""Streaming sources and sinks: the event topic, the rule change feed, the output topic.

Kafka is the production transport.  Folders of files (Parquet with the same
columns as the tables, or one table file picked from a folder) serve
backfills and tests; both give the same columns, so every job downstream is
the same.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackshape.operators.sizing import is_folder
from trackshape.sources import tables as T


def kafka_event_stream(
    spark: SparkSession, brokers: str, topic: str, group: str | None = None, starting: str = "latest",
    extra: dict | None = None,
) -> DataFrame:
    """One Kafka topic as records ``(kafka_partition, kafka_offset, kafka_ts, msg_key, value)``.

    Starts at the latest offsets unless told otherwise; later restarts resume
    from the checkpoint, not from ``starting``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    if group:
        reader = reader.option("kafka.group.id", group)
    for k, v in (extra or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def file_stream(spark: SparkSession, location: str, schema, max_files: int | None = None) -> DataFrame:
    """Parquet files as a stream; ``location`` is a folder, or one file (its folder, filtered to it)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if location.endswith(".parquet") and not is_folder(spark, location):
        folder, name = location.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(location)


def file_event_stream(spark: SparkSession, location: str, max_files: int | None = None) -> DataFrame:
    """Event records from Parquet files with the ``raw_events`` columns."""
    schema = spark.read.parquet(location).schema
    return file_stream(spark, location, schema, max_files).select(*T.RAW_EVENT_COLUMNS)


def kafka_change_stream(spark: SparkSession, brokers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Rule change records from Debezium topics, separated by commas, as ``(topic, seq, arrived_at, value)``.

    ``seq`` orders the records of one (single-partition) topic by offset.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(
        "topic", (F.col("offset") + 1).alias("seq"), F.col("timestamp").alias("arrived_at"), F.col("value").cast("string").alias("value")
    )


def file_change_stream(spark: SparkSession, location: str, max_files: int | None = None) -> DataFrame:
    """Rule change records from Parquet files with the ``rule_binlog`` columns."""
    schema = spark.read.parquet(location).schema
    return file_stream(spark, location, schema, max_files).select(*T.BINLOG_COLUMNS)


def change_topics(streams: dict[str | None, DataFrame]) -> DataFrame:
    """Change records of several topics as one stream that keeps a position for each."""
    named = [stream.withColumn("topic", F.lit(topic).cast("string")) for topic, stream in streams.items()]
    return reduce(DataFrame.unionByName, named)


def write_values(df: DataFrame, target: str, fmt: str = "text", options: dict | None = None) -> None:
    """Write the ``value`` column, value only: one message per value to a topic, or one line per value.

    ``fmt`` is ``kafka`` (``target`` is the topic; pass ``kafka.bootstrap.servers``
    in ``options``) or ``text`` (``target`` is a folder).  Values are written
    byte for byte as produced.
    """
    values = df.select(F.col("value").cast("string").alias("value"))
    if fmt == "kafka":
        values.write.format("kafka").options(**(options or {})).option("topic", target).save()
    else:
        values.write.mode("append").text(target)
