"""Time series over telemetry: the hourly rollup with device sketches, merged
device estimates, local-time enrolment and event series, and request rates.

Local time is UTC+05:30 (a fixed offset). Buckets are computed on epoch
seconds shifted by the offset, so two-hour buckets align to local midnight,
and bucket starts are wall-clock ``timestamp_ntz`` values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline import config
from chalkline.functions.dates import ntz_from_epoch_seconds, utc_date_of_ts
from chalkline.operators.aggregates import merge_sketches, message_and_entity_counts, sketch
from chalkline.operators.timeseries import bucket_grid as local_bucket_grid
from chalkline.operators.timeseries import with_local_bucket
from chalkline.operators.windows import first_arrivals, keep_best
from chalkline.plans.telemetry import load_telemetry
from chalkline.sources.versions import newest_version, write_version

ROLLUP_KEYS = ["hour", "eid", "producer", "env", "edata_type", "edata_pageid", "object_type"]


def rollup(telemetry: DataFrame, period_seconds: int = 3600, dims: list[str] | None = None,
           lg_k: int = config.SKETCH_LG_K) -> DataFrame:
    """Time-bucketed rollup: event counts, time spent and a mergeable device sketch per dimension group.

    ``dims`` maps to flat event fields (default: eid, producer, env,
    edata_type, edata_pageid, object_type); nulls form their own groups.
    A message counts once, in the group of its first copy to arrive.
    """
    fields = {
        "eid": F.col("eid"),
        "producer": F.col("context.pdata.id"),
        "env": F.col("context.env"),
        "edata_type": F.col("edata.type"),
        "edata_pageid": F.col("edata.pageid"),
        "object_type": F.col("object.type"),
        "channel": F.col("context.channel"),
        "pid": F.col("context.pdata.pid"),
        "edata_mode": F.col("edata.mode"),
    }
    dims = list(dims) if dims is not None else ROLLUP_KEYS[1:]
    e = telemetry.select(
        F.timestamp_seconds(F.floor(F.col("ets") / (period_seconds * 1000)) * period_seconds).alias("hour"),
        *[fields[d].alias(d) for d in dims],
        "mid",
        "syncts",
        F.col("context.did").alias("did"),
        F.coalesce(F.col("edata.duration"), F.lit(0.0)).alias("duration"),
    )
    keys = ["hour", *dims]
    return first_arrivals(e).groupBy(*keys).agg(
        F.count("*").alias("total_count"),
        F.sum("duration").alias("total_time_spent"),
        sketch(F.col("did"), lg_k).alias("device_sketch"),
    ).withColumn("devices_estimate", F.hll_sketch_estimate("device_sketch").cast("double"))


def hourly_rollup(telemetry: DataFrame, lg_k: int = config.SKETCH_LG_K) -> DataFrame:
    """The hourly rollup over the default dimensions."""
    return rollup(telemetry, 3600, None, lg_k)


def build_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rollup of telemetry with event counts, time spent and a mergeable distinct-device sketch."""
    return hourly_rollup(load_telemetry(spark, root))


def approx_unique_devices(spark: SparkSession, root: str) -> DataFrame:
    """Approximate unique devices per UTC day and producer, by merging the hourly device sketches."""
    rollup = hourly_rollup(load_telemetry(spark, root)).withColumn("day", utc_date_of_ts("hour"))
    return merge_sketches(rollup, ["day", "producer"], "device_sketch", "devices_estimate").orderBy("day", "producer")


def daily_login_devices(spark: SparkSession, root: str) -> DataFrame:
    """Approximate unique app and portal devices per day, from per-hour sketches merged over the day."""
    t = load_telemetry(spark, root).filter(F.col("context.pdata.id").isin(config.APP, config.PORTAL))
    hourly = t.groupBy(
        F.floor(F.col("ets") / 3_600_000).alias("h"), F.col("context.pdata.id").alias("producer")
    ).agg(sketch(F.col("context.did")).alias("s"))
    per_day = merge_sketches(
        hourly.withColumn("day", F.date_from_unix_date(F.floor(F.col("h") / 24).cast("int"))), ["day", "producer"], "s", "n"
    )
    return per_day.groupBy("day").agg(
        F.coalesce(F.max(F.when(F.col("producer") == config.APP, F.col("n"))), F.lit(0.0)).alias("app_devices"),
        F.coalesce(F.max(F.when(F.col("producer") == config.PORTAL, F.col("n"))), F.lit(0.0)).alias("portal_devices"),
    ).orderBy("day")


def local_bucket_counts(events: DataFrame, width: int, start, end, offset: int) -> DataFrame:
    return with_local_bucket(events, "ets", width, start, end, offset)


def bucket_grid(spark: SparkSession, width: int, start, end, offset: int) -> DataFrame:
    return local_bucket_grid(spark, width, start, end)


def enrolment_series(spark: SparkSession, root: str, period: str = "hour", start=config.DEFAULT_START,
                     end=config.DEFAULT_END, offset: int = config.LOCAL_OFFSET_SECONDS) -> DataFrame:
    """Enrolment events per local hour or day, every bucket of the range present (0 when empty)."""
    width = 3600 if period == "hour" else 86400
    t = load_telemetry(spark, root).filter(F.col("edata.type") == "enrol").select("mid", "syncts", "ets")
    e = local_bucket_counts(t, width, start, end, offset)
    counts = first_arrivals(e).groupBy("bucket").agg(F.count("*").alias("enrolments"))
    grid = bucket_grid(spark, width, start, end, offset)
    return (
        grid.join(counts, on="bucket", how="left")
        .select(ntz_from_epoch_seconds("bucket").alias("bucket_start"),
                F.coalesce("enrolments", F.lit(0)).cast("long").alias("enrolments"))
        .orderBy("bucket_start")
    )


def event_series_2h(spark: SparkSession, root: str, start=config.DEFAULT_START, end=config.DEFAULT_END,
                    offset: int = config.LOCAL_OFFSET_SECONDS) -> DataFrame:
    """Events and devices per producer in two-hour local buckets aligned to local midnight, gaps filled."""
    width = 7200
    t = load_telemetry(spark, root).select(
        "mid", "syncts", "ets", F.col("context.pdata.id").alias("producer"), F.col("context.did").alias("did")
    ).filter(F.col("producer").isin(list(config.PRODUCERS)))
    e = local_bucket_counts(t, width, start, end, offset)
    counts = message_and_entity_counts(first_arrivals(e), ["bucket", "producer"]).select(
        "bucket", "producer", F.col("messages").alias("events"), F.col("entities").alias("devices")
    )
    grid = bucket_grid(spark, width, start, end, offset).select(
        "bucket", F.explode(F.array(*[F.lit(p) for p in config.PRODUCERS])).alias("producer")
    )
    return (
        grid.join(counts, on=["bucket", "producer"], how="left")
        .select(ntz_from_epoch_seconds("bucket").alias("bucket_start"), "producer",
                F.coalesce("events", F.lit(0)).cast("long").alias("events"),
                F.coalesce("devices", F.lit(0)).cast("long").alias("devices"))
        .orderBy("bucket_start", "producer")
    )


def rate_samples(telemetry: DataFrame, offset: int = config.LOCAL_OFFSET_SECONDS) -> DataFrame:
    """Request-rate samples: rows per 900-second UTC bucket of arrival, stamped in local wall-clock time."""
    b = F.floor(F.col("syncts") / 900_000) * 900
    counts = telemetry.groupBy(b.alias("b")).agg(F.count("*").alias("n"))
    return counts.select(
        ntz_from_epoch_seconds(F.col("b") + offset).alias("time_local"),
        F.ceil(F.col("n") / 900).cast("long").alias("tps"),
    )


def rolling_series(samples: DataFrame, as_of, days: int = 7, history: DataFrame | None = None) -> DataFrame:
    """Merge samples into a history, keep the newest sample per ``time_local`` and only the window
    ``[local midnight of as_of - days, local midnight of as_of)``."""
    as_of = config.as_date(as_of)
    lo = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())
    hi = dt.datetime.combine(as_of, dt.time())
    new = samples.withColumn("__rank", F.lit(0))
    merged = new if history is None else new.unionByName(history.select("time_local", "tps").withColumn("__rank", F.lit(1)))
    in_window = merged.filter(
        (F.col("time_local") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("time_local") < F.lit(hi).cast("timestamp_ntz"))
    )
    return keep_best(in_window, ["time_local"], [F.col("__rank")]).select("time_local", "tps").orderBy("time_local")


def request_rate_series(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF, days: int = 7,
                        offset: int = config.LOCAL_OFFSET_SECONDS) -> DataFrame:
    """Seven-day series of request rates per 15 minutes in local time, rounded up, newest window only."""
    as_of = config.as_date(as_of)
    lo_local = (as_of - dt.timedelta(days=days) - dt.date(1970, 1, 1)).days * 86400
    hi_local = (as_of - dt.date(1970, 1, 1)).days * 86400
    # buckets whose local start lies in the window: prune arrivals on the raw column first
    t = load_telemetry(spark, root).filter(
        (F.col("syncts") >= (lo_local - offset - 900) * 1000) & (F.col("syncts") < (hi_local - offset + 900) * 1000)
    )
    return rolling_series(rate_samples(t, offset), as_of, days)


def run_request_rate_series(spark: SparkSession, root: str, history: str, as_of=config.DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Merge the window's request rates into the series kept at ``history`` and return the series.

    A newly counted bucket replaces the kept one of the same time, buckets that are
    no longer in telemetry stay, and days before the window are dropped.
    """
    return write_version(rolling_series(request_rate_series(spark, root, as_of, days), as_of, days, newest_version(spark, history)), history)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named as the tables) stating what the
# series above return; the tests compare each series with its SQL.

ENROLMENT_SERIES_SQL = """
WITH e AS (
  SELECT mid, (ets // 1000 + 19800) AS local_s FROM telemetry
  WHERE edata.type = 'enrol' AND ets >= 1704047400000 AND ets < 1707071400000),
c AS (SELECT local_s - local_s % 3600 AS b, COUNT(DISTINCT mid) AS n FROM e GROUP BY 1),
grid AS (SELECT g AS b FROM generate_series(1704067200, 1707091200 - 3600, 3600) t(g))
SELECT make_timestamp(grid.b * 1000000) AS bucket_start, CAST(COALESCE(c.n, 0) AS BIGINT) AS enrolments
FROM grid LEFT JOIN c USING (b) ORDER BY 1
"""

EVENT_SERIES_2H_SQL = """
WITH e AS (
  SELECT mid, context.did AS did, context.pdata.id AS producer, (ets // 1000 + 19800) AS local_s FROM telemetry
  WHERE ets >= 1704047400000 AND ets < 1707071400000
    AND context.pdata.id IN ('org.demo.app', 'org.demo.portal', 'org.demo.desktop', 'org.demo.bot', 'org.demo.lms')),
c AS (
  SELECT local_s - local_s % 7200 AS b, producer, COUNT(DISTINCT mid) AS events, COUNT(DISTINCT did) AS devices
  FROM e GROUP BY 1, 2),
grid AS (
  SELECT g AS b, p AS producer
  FROM generate_series(1704067200, 1707091200 - 7200, 7200) t(g),
       (VALUES ('org.demo.app'), ('org.demo.portal'), ('org.demo.desktop'), ('org.demo.bot'), ('org.demo.lms')) v(p))
SELECT make_timestamp(grid.b * 1000000) AS bucket_start, grid.producer,
  CAST(COALESCE(c.events, 0) AS BIGINT) AS events, CAST(COALESCE(c.devices, 0) AS BIGINT) AS devices
FROM grid LEFT JOIN c USING (b, producer) ORDER BY 1, 2
"""

REQUEST_RATE_SERIES_SQL = """
WITH b AS (SELECT (syncts // 900000) * 900 AS s, COUNT(*) AS n FROM telemetry GROUP BY 1)
SELECT make_timestamp((s + 19800) * 1000000) AS time_local, CAST(ceil(n / 900.0) AS BIGINT) AS tps
FROM b
WHERE s + 19800 >= 1706486400 AND s + 19800 < 1707091200
ORDER BY 1
"""
