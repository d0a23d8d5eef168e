"""Backed-up pipeline lines in dated files: keeping them, reading a range of days
and sending it again or taking its events in.

Every backup file has a folder of its own that begins with the day it was
written, so a range of days is a range of folders and no other file is opened.
Lines travel as JSON strings, which keep every character.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline import config
from chalkline.schemas import TELEMETRY_EVENT
from chalkline.session import scratch_path
from chalkline.sources.sinks import publish_events
from chalkline.sources.tables import read_dated, read_table

STORED_LINE = "name string, line_no int, value string"


def store_backups(lines: DataFrame, path: str) -> None:
    """Keep backup lines (`folder, file_name, line_no, value`) in gzipped files, one folder per backup file."""
    lines.withColumn("name", F.col("file_name")).hint("rebalance", "folder", "file_name") \
        .write.option("compression", "gzip").partitionBy("folder", "file_name").json(path)


def read_backups(spark: SparkSession, path: str, folder: str, start, end) -> DataFrame:
    """The kept lines of one pipeline stage whose files were written from ``start`` to ``end``, both included."""
    lines = read_dated(spark, f"{path}/folder={folder}/file_name=", start, end, STORED_LINE)
    return lines.select("file_day", F.col("name").alias("file_name"), "line_no", F.coalesce("value", F.lit("")).alias("value"))


def backup_republish(spark: SparkSession, root: str, folder: str = "denorm", start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """The lines of a range of days as they go out again: unread and unchanged.

    The backup lines are kept in dated files first and read from there.
    """
    path = scratch_path(spark, f"backups-{uuid.uuid4().hex}")
    store_backups(read_table(spark, root, "backup_lines"), path)
    return read_backups(spark, path, folder, start, end)


def run_backup_republish(spark: SparkSession, path: str, out_path: str, folder: str = "denorm", start=config.DEFAULT_START,
                         end=config.DEFAULT_END, publish_options: dict | None = None) -> None:
    """Publish the lines kept at ``path``, each as one message, or write them to files on a dry run.

    The files of a dry run are Parquet, because a line may hold line breaks.
    """
    lines = read_backups(spark, path, folder, start, end)
    publish_events(lines, F.col("value"), fmt="kafka" if publish_options else "parquet", options=publish_options, path=out_path,
                   key=F.concat_ws(":", "file_name", "line_no"))


def ingest_event_files(spark: SparkSession, prefix: str, start, end) -> tuple[DataFrame, DataFrame]:
    """(events, quarantined lines) of the event files of a range of days.

    Lines that are no events of the declared schema come out of the scan itself, as
    text; events without message id, kind or time are quarantined as JSON.
    """
    rows = read_dated(spark, prefix, start, end, TELEMETRY_EVENT, broken="broken_line")
    fields = F.struct(*TELEMETRY_EVENT.names)
    complete = F.col("broken_line").isNull() & F.col("mid").isNotNull() & F.col("eid").isNotNull() & F.col("ets").isNotNull()
    rejected = rows.filter(~complete).select("file_day", F.coalesce("broken_line", F.to_json(fields)).alias("value"))
    return rows.filter(complete).drop("broken_line"), rejected


def run_event_file_ingest(spark: SparkSession, prefix: str, out_path: str, start, end) -> None:
    """Write the events of a range of days by file day, and the quarantined lines beside them."""
    events, rejected = ingest_event_files(spark, prefix, start, end)
    events.write.mode("overwrite").partitionBy("file_day").parquet(f"{out_path}/events")
    rejected.write.mode("overwrite").parquet(f"{out_path}/quarantine")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named as the tables) stating what the job
# above returns; the tests compare it with its SQL.

BACKUP_REPUBLISH_SQL = """
SELECT CAST(try_strptime(substr(file_name, 1, 10), '%Y-%m-%d') AS DATE) AS file_day, file_name, line_no, value
FROM backup_lines
WHERE folder = 'denorm' AND try_strptime(substr(file_name, 1, 10), '%Y-%m-%d') BETWEEN DATE '2024-01-01' AND DATE '2024-02-04'
"""
