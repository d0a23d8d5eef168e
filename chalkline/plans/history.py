"""A daily usage history that grows with the arrivals.

Events reach the platform up to weeks after they happened. Each run takes in the
days of arrival since the last one and corrects the event dates that they touch;
the files of all other dates stay as they are. Beside the history, the distinct
messages and devices of each run are kept, so that copies that arrive in
different runs still count once.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import epoch_ms_of_date, utc_date_of_ms
from chalkline.functions.text import last_part_title
from chalkline.plans.telemetry import load_telemetry
from chalkline.plans.usage import is_play
from chalkline.session import scratch_path
from chalkline.sources.sinks import append_history
from chalkline.sources.versions import newest_version, write_version

SEEN = "producer string, kind string, value string, syncts long, event_date date, arrived date"
USAGE = "producer string, events long, plays long, devices long, updated_on date, event_date date"
RUN_DAYS = 7


def seen_values(events: DataFrame) -> DataFrame:
    """The distinct messages, plays and devices per event date and producer, with their latest arrival."""
    values = [("events", F.col("mid")), ("plays", F.when(is_play(), F.col("mid"))), ("devices", F.col("context.did"))]
    return events.select(
        utc_date_of_ms("ets").alias("event_date"), F.coalesce(last_part_title("context.pdata.id"), F.lit("Unknown")).alias("producer"), "syncts",
        F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in values]))) \
        .filter(F.col("value").isNotNull()).groupBy("event_date", "producer", "kind", "value").agg(F.max("syncts").alias("syncts"))


def usage_of(seen: DataFrame) -> DataFrame:
    """One history row per event date and producer."""
    once = seen.groupBy("event_date", "producer", "kind", "value").agg(F.max("syncts").alias("syncts"))
    counts = [F.count_if(F.col("kind") == kind).alias(kind) for kind in ("events", "plays", "devices")]
    return once.groupBy("event_date", "producer").agg(*counts, utc_date_of_ms(F.max("syncts")).alias("updated_on"))


def take_in(spark: SparkSession, arrivals: DataFrame, path: str, first_day) -> None:
    """Add the events of some arrival days, the first of which names the run, to the history at ``path``.

    Taking the same days in again replaces what they left before, so it changes nothing.
    """
    append_history(seen_values(arrivals).withColumn("arrived", F.lit(first_day)), os.path.join(path, "seen"), ["event_date", "arrived"])
    seen = spark.read.schema(SEEN).parquet(os.path.join(path, "seen"))
    touched = [r[0] for r in seen.filter(F.col("arrived") == F.lit(first_day)).select("event_date").distinct().collect()]
    append_history(usage_of(seen.filter(F.col("event_date").isin(touched))), os.path.join(path, "usage"), "event_date")


def update_usage_history(spark: SparkSession, telemetry: DataFrame, path: str, run_days: int = RUN_DAYS) -> DataFrame:
    """Take in all arrival days after the last finished run, ``run_days`` at a time, and return the history."""
    runs = os.path.join(path, "runs")
    last = newest_version(spark, runs)
    day = utc_date_of_ms("syncts")
    new = telemetry if last is None else telemetry.filter(day > F.lit(last.first()["last_day"]))
    days = sorted(r[0] for r in new.select(day.alias("day")).distinct().collect())
    for run in (days[at: at + run_days] for at in range(0, len(days), run_days)):
        # a range of the stored milliseconds reaches the scan
        arrived = F.col("syncts").between(epoch_ms_of_date(run[0]), epoch_ms_of_date(run[-1] + dt.timedelta(days=1)) - 1)
        take_in(spark, telemetry.filter(arrived), path, run[0])
        write_version(spark.range(1).select(F.lit(run[-1]).alias("last_day")), runs)
    columns = ["event_date", "producer", "events", "plays", "devices", "updated_on"]
    if not days and last is None:
        return spark.createDataFrame([], USAGE).select(columns)
    return spark.read.schema(USAGE).parquet(os.path.join(path, "usage")).select(columns)


def daily_usage_history(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Events, plays and devices per event date and producer, kept current in runs of seven arrival days."""
    return update_usage_history(spark, load_telemetry(spark, root), path or scratch_path(spark, f"usage-{uuid.uuid4().hex}"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named as the tables) stating the history
# after the last run: one count over the whole table.

DAILY_USAGE_HISTORY_SQL = """
WITH e AS (
  SELECT *, CAST(make_timestamp(ets * 1000) AS DATE) AS event_date, split_part(context.pdata.id, '.', -1) AS app,
    eid = 'START' AND edata.type = 'content' AND edata.mode = 'play' AS play FROM telemetry)
SELECT event_date, COALESCE(upper(app[1]) || lower(app[2:]), 'Unknown') AS producer, COUNT(DISTINCT mid) AS events,
  COUNT(DISTINCT mid) FILTER (WHERE play) AS plays, COUNT(DISTINCT context.did) AS devices,
  CAST(make_timestamp(MAX(syncts) * 1000) AS DATE) AS updated_on
FROM e GROUP BY 1, 2
"""
