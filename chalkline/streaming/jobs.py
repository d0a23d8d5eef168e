"""Structured Streaming versions of the incremental jobs.

* ``enrolment_series_stream`` - hourly local enrolment counts kept current
  as telemetry arrives; a watermark on arrival time bounds the message-id
  de-duplication state, and events arriving late for their hour are absorbed.
* ``request_rate_stream`` - the seven-day request-rate series, rewritten
  each micro-batch from the running per-bucket counts.
* ``replay_failed_stream`` - validator failures repaired as backup files
  arrive; repaired lines are published, rejected ones kept apart.

Every stream keeps a checkpoint, and every micro-batch writes under its own
batch id. The series are whole tables, each built from the newest version
below its own, so a batch replayed after a failure or restart makes the same
version again: the outputs are exactly-once.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline import config
from chalkline.functions.dates import ntz_from_epoch_seconds
from chalkline.plans.health import duration_repairs
from chalkline.plans.series import rolling_series
from chalkline.session import scratch_path
from chalkline.sources.sinks import publish_events, upsert
from chalkline.sources.tables import table_path
from chalkline.sources.versions import is_complete, newest_version, write_version


def stream_source(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream (a single-file table is matched by a one-name glob)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    glob = path if path.endswith("/") or "*" in path or "[" in path else path[:-1] + f"[{path[-1]}]"
    return reader.parquet(glob)


def _batch_writer(out: str):
    """foreachBatch sink: each micro-batch replaces only its own ``batch_id`` partition (idempotent on replay)."""

    def write(df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(out)
        )

    return write


def _run(query_builder, checkpoint: str, sink) -> None:
    q = query_builder.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _work_dir(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return work_dir or scratch_path(spark, os.path.join("streams", f"{name}-{uuid.uuid4().hex}"))


# ------------------------------------------------------ enrolment series ----

def run_enrolment_series_stream(spark: SparkSession, source: DataFrame, work_dir: str,
                                lateness_days: int = 40, offset: int = config.LOCAL_OFFSET_SECONDS) -> DataFrame:
    """Run (or resume) the hourly enrolment stream and return the current output table.

    Copies of a message are dropped with state kept for ``lateness_days`` of
    arrival time (``syncts``): the watermark follows arrivals, so an event
    stamped far in the future cannot push it ahead and drop later events.
    Counts are kept per local hour (state bounded by the calendar) and every
    micro-batch upserts the hours it changed.
    """
    local_s = F.floor(F.col("ets") / 1000) + F.lit(offset)
    e = source.filter(F.col("edata.type") == "enrol").select(
        "mid",
        F.timestamp_millis("syncts").alias("arrived"),
        (local_s - F.pmod(local_s, F.lit(3600))).alias("bucket"),
    )
    deduped = e.withWatermark("arrived", f"{lateness_days} days").dropDuplicatesWithinWatermark(["mid"])
    counts = deduped.groupBy("bucket").agg(F.count("*").alias("enrolments"))
    rows = counts.select(
        ntz_from_epoch_seconds("bucket").alias("bucket_start"), F.col("enrolments").cast("long").alias("enrolments")
    )
    table = os.path.join(work_dir, "hours")

    def write(df: DataFrame, batch_id: int) -> None:
        before = newest_version(spark, table, below=batch_id)
        write_version(df if before is None else upsert(before, df, ["bucket_start"]), table, batch_id)

    _run(rows.writeStream.outputMode("update"), os.path.join(work_dir, "checkpoint"), write)
    return newest_version(spark, table).orderBy("bucket_start")


def enrolment_series_stream(spark: SparkSession, root: str, lateness_days: int = 40, work_dir: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Hourly local enrolment counts kept current as telemetry arrives as a stream, with late data absorbed."""
    path = table_path(root, "telemetry")
    schema = spark.read.parquet(path).schema
    src = stream_source(spark, path, schema, max_files)
    return run_enrolment_series_stream(spark, src, _work_dir(spark, "enrolments", work_dir), lateness_days)


# ------------------------------------------------------ request rates ----

def run_request_rate_stream(spark: SparkSession, source: DataFrame, work_dir: str, as_of=config.DEFAULT_AS_OF,
                            days: int = 7, lateness_days: int = 40,
                            offset: int = config.LOCAL_OFFSET_SECONDS) -> DataFrame:
    """Run (or resume) the request-rate stream; each batch rewrites the kept series."""
    arrivals = source.select(F.timestamp_millis("syncts").alias("arrived"))
    counts = arrivals.withWatermark("arrived", f"{lateness_days} days").groupBy(
        F.window("arrived", "15 minutes").alias("w")
    ).agg(F.count("*").alias("n"))
    samples = counts.select(
        ntz_from_epoch_seconds(F.unix_seconds(F.col("w.start")) + offset).alias("time_local"),
        F.ceil(F.col("n") / 900).cast("long").alias("tps"),
    )
    series_root = os.path.join(work_dir, "series")

    def rewrite(df: DataFrame, batch_id: int) -> None:
        write_version(rolling_series(df, as_of, days, newest_version(spark, series_root, below=batch_id)), series_root, batch_id)

    _run(samples.writeStream.outputMode("update"), os.path.join(work_dir, "checkpoint"), rewrite)
    return newest_version(spark, series_root).orderBy("time_local")


def request_rate_stream(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF, days: int = 7,
                        work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep the seven-day request-rate series current as telemetry arrives as a stream."""
    path = table_path(root, "telemetry")
    schema = spark.read.parquet(path).schema
    src = stream_source(spark, path, schema, max_files).select("syncts")
    return run_request_rate_stream(spark, src, _work_dir(spark, "rates", work_dir), as_of, days)


# ------------------------------------------------------- failed replay ----

def run_replay_failed_stream(spark: SparkSession, source: DataFrame, work_dir: str,
                             publish_options: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Run (or resume) the replay stream; returns (repaired lines, rejected lines) written so far.

    Repaired and rejected lines go to outputs of their own. With
    ``publish_options`` the repaired events are also sent to that Kafka topic,
    each under its file and line as the message key. A ledger of the batches sent
    is kept beside the outputs, so a batch that is repeated after a restart isn't
    sent again. Only when the stream was stopped between sending a batch and noting
    it can messages repeat; they repeat with the same keys.
    """
    outputs = {status: os.path.join(work_dir, status) for status in ("repaired", "rejected")}
    key = F.concat_ws(":", "file_name", "line_no")

    def write(df: DataFrame, batch_id: int) -> None:
        for status, out in outputs.items():
            lines = df.filter(F.col("status") == status).select("file_name", "line_no", "value")
            _batch_writer(out)(lines, batch_id)
        noted = os.path.join(work_dir, "published", str(batch_id))
        if publish_options and not is_complete(spark, noted):
            publish_events(df.filter("status = 'repaired'"), F.col("value"), fmt="kafka", options=publish_options, key=key)
            spark.range(1).select(F.current_timestamp().alias("published_at")).write.mode("overwrite").parquet(noted)

    _run(duration_repairs(source).writeStream, os.path.join(work_dir, "checkpoint"), write)
    schema = "file_name string, line_no int, value string, batch_id long"
    return tuple(spark.read.schema(schema).parquet(out).drop("batch_id") for out in outputs.values())


def replay_failed_stream(spark: SparkSession, root: str, work_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Repair failed validator events as backup files arrive; the republished (repaired) lines."""
    path = table_path(root, "backup_lines")
    schema = spark.read.parquet(path).schema
    src = stream_source(spark, path, schema, max_files)
    repaired, _ = run_replay_failed_stream(spark, src, _work_dir(spark, "replay", work_dir))
    return repaired.orderBy("file_name", "line_no")



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named as the tables) stating the final
# state of the streams after the whole table has been read.

ENROLMENT_SERIES_STREAM_SQL = """
SELECT make_timestamp(b * 1000000) AS bucket_start, COUNT(DISTINCT mid) AS enrolments
FROM (SELECT mid, (ets // 1000 + 19800) - (ets // 1000 + 19800) % 3600 AS b FROM telemetry WHERE edata.type = 'enrol')
GROUP BY b ORDER BY 1
"""
