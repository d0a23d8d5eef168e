"""The two-hour dashboard of the training platform, from its hourly usage rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline import config
from chalkline.functions.dates import ntz_from_epoch_seconds
from chalkline.operators.aggregates import distinct_count
from chalkline.operators.timeseries import bucket_grid, with_local_bucket
from chalkline.sources.sinks import write_report
from chalkline.sources.tables import read_table

#: Metrics that every bucket shows, with 0 where nothing happened.
ALWAYS_SHOWN = ("Course_Play", "Registration_Count")

#: What an hour's events count for: name of the metric and the rows it takes.
EVENT_METRICS = {
    "concat('OTP_', coalesce(nullif(edata_id, ''), 'unknown'))": "edata_pageid = 'otp'",
    "'Course_Play'": "eid = 'START' AND edata_type = 'content' AND edata_mode = 'play' AND collection_type = 'Course'",
    "'Registration_Count'": "first_time_user AND eid = 'IMPRESSION' AND edata_type = 'page-loaded' AND edata_pageid = 'splash' "
                            "AND context_env = 'onboarding'",
}


def dashboard_metrics(rollup: DataFrame, start, end, offset: int = config.LOCAL_OFFSET_SECONDS) -> DataFrame:
    """`bucket_start, metric, value` for the two-hour local buckets from ``start`` to the end of ``end``.

    Events on the one-time-password page (``OTP_<element>``), plays inside courses and
    registrations are sums of the rollup's counts, so partial rows of an hour add up.
    Users (``Users_<sign-in type>``) are distinct ids over both hours of a bucket; rows
    without a sign-in type are shown as ``Users_Not_Available_Signin_Type``.
    """
    lo, hi = (F.lit(config.as_date(d)).cast("timestamp_ntz") for d in (start, end))
    day = F.expr("INTERVAL 1 DAY")
    # whole days around the range reach the scan as a filter on the stored time; the exact range follows
    near = rollup.filter((F.col("__time") >= (lo - day).cast("timestamp")) & (F.col("__time") < (hi + day + day).cast("timestamp")))
    hours = with_local_bucket(near.withColumn("ms", F.unix_millis("__time")), "ms", 7200, start, end, offset)
    labels = ", ".join(f"CASE WHEN {rows} THEN {name} END" for name, rows in EVENT_METRICS.items())
    counted = hours.select("bucket", F.expr(f"explode(array_compact(array({labels})))").alias("metric"), F.col("total_count").alias("value"))
    shown = bucket_grid(rollup.sparkSession, 7200, start, end).select(
        "bucket", F.explode(F.array(*map(F.lit, ALWAYS_SHOWN))).alias("metric"), F.lit(0).cast("long").alias("value"))
    sums = counted.unionByName(shown).groupBy("bucket", "metric").agg(F.sum("value").alias("value"))
    signin = F.concat(F.lit("Users_"), F.coalesce("user_signin_type", F.lit("Not_Available_Signin_Type")))
    users = distinct_count(hours.filter(F.col("user_id").isNotNull() & (F.col("total_count") > 0)).select("bucket", signin.alias("metric"), "user_id"),
                           ["bucket", "metric"], "user_id", "value")
    return sums.unionByName(users).select(ntz_from_epoch_seconds("bucket").alias("bucket_start"), "metric", "value").orderBy("bucket_start", "metric")


def training_dashboard(spark: SparkSession, root: str, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Two-hour local dashboard of OTP page views, course plays, registrations and unique users by sign-in type."""
    return dashboard_metrics(read_table(spark, root, "training_rollup"), start, end)


def write_training_dashboard(spark: SparkSession, root: str, path: str, **dates) -> None:
    """Write the dashboard as a report with one row per bucket and one column per metric; gaps are 0."""
    long = training_dashboard(spark, root, **dates)
    wide = long.groupBy("bucket_start").pivot("metric").agg(F.first("value")).na.fill(0)
    write_report(wide.orderBy("bucket_start"), path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named as the tables) stating what the job
# above returns; the tests compare it with its SQL.

TRAINING_DASHBOARD_SQL = """
WITH r AS (
  SELECT *, (epoch_ms(__time) // 1000 + 19800) // 7200 * 7200 AS b FROM training_rollup
  WHERE epoch_ms(__time) >= 1704047400000 AND epoch_ms(__time) < 1707071400000),
m AS (
  SELECT b, 'OTP_' || COALESCE(NULLIF(edata_id, ''), 'unknown') AS metric, total_count AS n FROM r WHERE edata_pageid = 'otp'
  UNION ALL
  SELECT b, 'Course_Play', total_count FROM r
  WHERE eid = 'START' AND edata_type = 'content' AND edata_mode = 'play' AND collection_type = 'Course'
  UNION ALL
  SELECT b, 'Registration_Count', total_count FROM r
  WHERE first_time_user AND eid = 'IMPRESSION' AND edata_type = 'page-loaded' AND edata_pageid = 'splash' AND context_env = 'onboarding'
  UNION ALL
  SELECT b, k, 0 FROM generate_series(1704067200, 1707091200 - 7200, 7200) g(b), (VALUES ('Course_Play'), ('Registration_Count')) v(k)),
u AS (
  SELECT b, 'Users_' || COALESCE(user_signin_type, 'Not_Available_Signin_Type') AS metric, COUNT(DISTINCT user_id) AS n
  FROM r WHERE user_id IS NOT NULL AND total_count > 0 GROUP BY 1, 2)
SELECT make_timestamp(b * 1000000) AS bucket_start, metric, CAST(SUM(n) AS BIGINT) AS value
FROM (SELECT * FROM m UNION ALL SELECT * FROM u) GROUP BY 1, 2 ORDER BY 1, 2
"""
