"""Command-line entry: run the streaming job, or one scheduled batch of it, from one settings file.

Usage: ``spark-submit trackshape/cli.py [--once] SETTINGS`` (or ``python -m trackshape.cli [--once] SETTINGS``).
With ``--once`` the records that arrived since the last such run are handled and their balance is printed.

The settings file is a Java-style properties file with ten connection
settings::

    kafka.brokers, kafka.topic, kafka.group, kafka.topic.ta,
    mysql.host, mysql.port, mysql.username, mysql.password, mysql.databaseList, mysql.tableList

``kafka.topic`` holds the events and ``kafka.topic.ta`` receives the track
records.  The two lists are separated by commas; a table without a database
name is read from every listed database.  Each rule table is read once over
JDBC; its changes are read from the topic ``<server>.<database>.<table>``
(``rules.changes.topic`` overrides these topics).  For file-based runs, ``events.path``, ``rules.snapshot.path``,
``rules.changes.path`` and ``output.path`` replace the connections.
``checkpoint.dir`` defaults to a folder below ``spark.checkpoint.dir``.
Passwords are never logged or printed.
"""

from __future__ import annotations

import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

REQUIRED = (
    "kafka.brokers",
    "kafka.topic",
    "kafka.group",
    "kafka.topic.ta",
    "mysql.host",
    "mysql.port",
    "mysql.username",
    "mysql.password",
    "mysql.databaseList",
    "mysql.tableList",
)
SECRET_WORDS = ("password", "secret", "token")


class Settings(dict):
    """Settings whose printed form hides secrets."""

    def __repr__(self) -> str:
        shown = {k: ("***" if any(w in k.lower() for w in SECRET_WORDS) else v) for k, v in self.items()}
        return f"Settings({shown})"

    __str__ = __repr__


def read_settings(path: str) -> Settings:
    """Parse ``key=value`` lines; ``#`` and ``!`` start comments."""
    out = Settings()
    with open(path, encoding="utf-8") as fh:
        for line in fh:
            line = line.strip()
            if not line or line[0] in "#!":
                continue
            sep = min((i for i in (line.find("="), line.find(":")) if i >= 0), default=-1)
            if sep < 0:
                continue
            out[line[:sep].strip()] = line[sep + 1 :].strip()
    return out


def rule_tables(settings: dict) -> list[tuple[str, str]]:
    """``(database, table)`` of every rule table that the two lists name."""
    databases = [d.strip() for d in settings["mysql.databaseList"].split(",") if d.strip()]
    tables = [t.strip() for t in settings["mysql.tableList"].split(",") if t.strip()]
    pairs = [(d, t) for t in tables for d in ([t.split(".", 1)[0]] if "." in t else databases)]
    return list(dict.fromkeys((d, t.split(".", 1)[-1]) for d, t in pairs))


def file_mode(settings: dict) -> bool:
    return "events.path" in settings


def _wire(spark: SparkSession, settings: dict, name: str, starting: str) -> tuple:
    """Events, a function that starts the rule log, its folder, state folder, output folder and sink of job ``name``.

    Changes of the database come from one topic for each table, so they are put in the order of the server's log.
    """
    from trackshape.streaming import jobs as SJ
    from trackshape.operators.sizing import new_work_dir, prepare_session, shared_dir
    from trackshape.sources import tables as T
    from trackshape.streaming import sources as SS

    prepare_session(spark)
    base = settings.get("checkpoint.dir") or f"{shared_dir(spark).rstrip('/')}/trackshape/{name}"
    if file_mode(settings):
        events = SS.file_event_stream(spark, settings["events.path"])
        snapshot = spark.read.parquet(settings["rules.snapshot.path"]).select(*T.SNAPSHOT_COLUMNS)
        changes = SS.file_change_stream(spark, settings["rules.changes.path"])
        out_dir = settings.get("output.path") or new_work_dir(spark, f"{name}_out")

        def sink(df: DataFrame) -> None:
            SS.write_values(df, f"{out_dir}/values")
    else:
        brokers = settings["kafka.brokers"]
        events = SS.kafka_event_stream(spark, brokers, settings["kafka.topic"], settings["kafka.group"], starting)
        url = f"jdbc:mysql://{settings['mysql.host']}:{settings['mysql.port']}"
        props = {"user": settings["mysql.username"], "password": settings["mysql.password"]}
        listed = rule_tables(settings)
        server = settings.get("mysql.server", "mysql_binlog_source")
        tables = [
            T.read_rule_table_jdbc(spark, f"{url}/{db}", table, props).withColumn("topic", F.lit(f"{server}.{db}.{table}")) for db, table in listed
        ]
        snapshot = reduce(DataFrame.unionByName, tables)
        topic = settings.get("rules.changes.topic") or ",".join(f"{server}.{db}.{table}" for db, table in listed)
        changes = SS.kafka_change_stream(spark, brokers, topic)
        out_dir = f"{base}/out"
        out_topic = settings["kafka.topic.ta"]

        def sink(df: DataFrame) -> None:
            SS.write_values(df, out_topic, "kafka", {"kafka.bootstrap.servers": brokers})

    log_dir = f"{base}/rule_log"

    def start_log(trigger: str | None = None) -> StreamingQuery:
        return SJ.start_rule_log(snapshot, changes, log_dir, f"{base}/ckpt/rule_log", trigger, by_commit=not file_mode(settings))

    return events, start_log, log_dir, base, out_dir, sink


def run_job(spark: SparkSession, settings: dict, trigger: str | None = "60 seconds", wait: bool = True) -> str:
    """Wire sources, the rule log, the live job and the sink; return the output folder.

    Checkpoints keep offsets and the rule log, so a restart with the same
    settings resumes where the last committed batch ended.
    """
    from trackshape.streaming import jobs as SJ

    events, start_log, log_dir, base, out_dir, sink = _wire(spark, settings, "track_job", "latest")
    # Events start only when the rule log holds all changes that have arrived by now.
    start_log().awaitTermination()
    running = [start_log(trigger)] if trigger is not None else []
    running.append(SJ.start_live_rules(events, log_dir, out_dir, f"{base}/ckpt/live", trigger, sink=sink))
    if wait:
        end_together(running)
    return out_dir


def end_together(running: list[StreamingQuery]) -> None:
    """Wait until one of the queries ends, then stop the others and raise what ended it.

    Without its rule log the live job would go on under old rules.
    """
    while all(q.isActive for q in running):
        for q in running:
            q.awaitTermination(1)
    for q in running:
        q.stop()
    for q in running:
        if q.exception() is not None:
            raise q.exception()


def run_batch(spark: SparkSession, settings: dict) -> DataFrame:
    """Handle all records that arrived since the last run, and return the balance of all runs."""
    from trackshape.streaming import jobs as SJ

    events, start_log, log_dir, base, out_dir, sink = _wire(spark, settings, "track_batch", "earliest")
    start_log().awaitTermination()
    SJ.start_track_batch(events, log_dir, out_dir, f"{base}/ckpt/batch", sink=sink).awaitTermination()
    return SJ.track_balance(spark, out_dir)


def main(argv: list[str]) -> int:
    once = argv[:1] == ["--once"]
    if len(argv) != 1 + once:
        print("usage: trackshape.cli [--once] SETTINGS_FILE", file=sys.stderr)
        return 2
    settings = read_settings(argv[-1])
    missing = [k for k in REQUIRED if k not in settings] if not file_mode(settings) else []
    if missing:
        print(f"missing settings: {', '.join(missing)}", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("trackshape-track-job").getOrCreate()
    if once:
        run_batch(spark, settings).orderBy("kafka_partition").show(1000, truncate=False)
    else:
        run_job(spark, settings)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
