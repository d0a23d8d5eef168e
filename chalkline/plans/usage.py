"""Who uses what: textbook plays, scans by district, device summaries, weekly
retention and where learners leave a course.

One device, textbook or course may hold a large share of the rows. Every report
therefore groups by a key that includes the message, device or learner first, and
by the report's own key after that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline import config
from chalkline.functions.dates import epoch_ms_of_date
from chalkline.operators.aggregates import distinct_count, distinct_counts
from chalkline.operators.joins import align_metrics
from chalkline.plans.consumption import daily_plays_by_type
from chalkline.plans.enrolments import course_leaves
from chalkline.plans.locations import master_pairs
from chalkline.plans.series import daily_login_devices, enrolment_series
from chalkline.plans.telemetry import QR_OBJECT_TYPES, load_telemetry
from chalkline.sources.tables import read_table

DAY_MS = 86_400_000
BOOK_COLUMNS = ["slug", "identifier", "name", "board", "medium", "gradeLevel", "subject"]


def is_play() -> Column:
    """Whether a telemetry row is the start of playing a content."""
    return (F.col("eid") == "START") & (F.col("edata.type") == "content") & (F.col("edata.mode") == "play")


def textbook_usage(events: DataFrame, catalogue: DataFrame, organisation: DataFrame) -> DataFrame:
    """Plays and devices per textbook; textbooks with a null in a label are left out."""
    linked = catalogue.filter(F.col("tb_id").isNotNull()).select(F.col("identifier").alias("content"), F.col("tb_id").alias("identifier")).distinct()
    plays = events.filter(is_play()).select("mid", F.col("context.did").alias("did"), F.col("object.id").alias("content"))
    # copies of a message can name contents of different books, and count in each
    counts = distinct_counts(plays.join(linked, "content"), ["identifier"], {"plays": "mid", "devices": "did"})
    tenants = organisation.select(F.col("id").alias("channel"), "slug").dropDuplicates(["channel"])
    books = catalogue.filter(F.col("contentType") == "TextBook").dropDuplicates(["identifier"]).join(tenants, "channel")
    return books.select(*BOOK_COLUMNS).dropna().join(counts, "identifier").select(
        *BOOK_COLUMNS, "plays", "devices")


def textbook_usage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per textbook: plays of its content and the devices that played it."""
    return textbook_usage(load_telemetry(spark, root), read_table(spark, root, "catalogue"), read_table(spark, root, "organisation"))


def daily_overview(spark: SparkSession, root: str) -> DataFrame:
    """Enrolments, log-in devices and plays of each day side by side, with a row for every day that any of them has."""
    enrolments = enrolment_series(spark, root, "day").select(F.col("bucket_start").cast("date").alias("day"), "enrolments")
    return align_metrics([enrolments, daily_login_devices(spark, root), daily_plays_by_type(spark, root)], ["day"], fill=0).orderBy("day")


def scans_by_district(events: DataFrame, devices: DataFrame, locations: DataFrame, state: str | None = None) -> DataFrame:
    """QR scans per known (state, district), by where the device was detected; `state` keeps one state."""
    places = devices.select(F.col("device_id").alias("did"), F.col("state_custom").alias("state"), F.col("district_custom").alias("district")) \
        .join(master_pairs(locations), ["state", "district"], "left_semi")
    if state is not None:
        places = places.filter(F.col("state") == state)
    scans = events.filter((F.col("eid") == "SEARCH") & F.col("object.type").isin(*QR_OBJECT_TYPES)).select("mid", F.col("context.did").alias("did"))
    return distinct_count(scans.join(places, "did"), ["state", "district"], "mid", "scans")


def district_qr_scans(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """QR code scans per known district."""
    return scans_by_district(load_telemetry(spark, root), read_table(spark, root, "device_profile"), read_table(spark, root, "locations"), state)


def summarise_devices(events: DataFrame) -> DataFrame:
    """First and last use, sessions, contents and play time per device, app and channel.

    Each event gives a row for its session, one for the content it plays and one for
    the play time it ends. These are reduced per session, content and message before
    they meet in their device.
    """
    keys = ["device_id", "app_id", "channel"]
    ends = (F.col("eid") == "END") & (F.col("edata.type") == "content")

    def part(kind: str, value: str, seconds: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(value).alias("value"), seconds.cast("double").alias("seconds"))

    parts = F.array(
        part("session", "context.sid", F.lit(None)),
        F.when(is_play(), part("content", "object.id", F.lit(None))),
        F.when(ends, part("end", "mid", F.coalesce(F.nanvl(F.col("edata.duration").cast("double"), F.lit(0.0)), F.lit(0.0)))))
    rows = events.select(F.col("context.did").alias("device_id"), F.col("context.pdata.id").alias("app_id"), F.col("context.channel").alias("channel"),
                         "ets", F.explode(F.filter(parts, lambda p: p.isNotNull())).alias("p")).dropna(subset=keys)
    reduced = rows.groupBy(*keys, "p.kind", "p.value").agg(F.min("ets").alias("first"), F.max("ets").alias("last"), F.max("p.seconds").alias("seconds"))

    def only(kind: str, value: Column) -> Column:
        return F.when(F.col("kind") == kind, value)

    return reduced.groupBy(*keys).agg(
        F.timestamp_millis(F.min(only("session", F.col("first")))).alias("start_time"),
        F.timestamp_millis(F.max(only("session", F.col("last")))).alias("end_time"),
        F.count(only("session", F.col("value"))).alias("num_sessions"),
        F.count(only("content", F.col("value"))).alias("num_contents"),
        F.timestamp_millis(F.min(only("content", F.col("first")))).alias("play_start_time"),
        F.timestamp_millis(F.max(only("content", F.col("last")))).alias("last_played_on"),
        F.min(only("content", F.when(F.col("value").isNotNull(), F.struct(-F.col("last"), "value"))))["value"].alias("last_played_content"),
        F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("total_play_time"))


def device_usage_summary(spark: SparkSession, root: str) -> DataFrame:
    """The usage summary per device, app and channel over all telemetry."""
    return summarise_devices(load_telemetry(spark, root))


def retention(events: DataFrame, start, weeks: int) -> DataFrame:
    """Devices by the week they were first active in, and how many were active again in each later week."""
    first_day = config.as_date(start)
    low = epoch_ms_of_date(first_day)
    inside = events.filter((F.col("ets") >= low) & (F.col("ets") < low + 7 * weeks * DAY_MS) & F.col("context.did").isNotNull())
    active = inside.select(F.col("context.did").alias("did"), F.floor((F.col("ets") - low) / (7 * DAY_MS)).cast("int").alias("week")).distinct()
    cohorts = active.groupBy("did").agg(F.min("week").alias("cohort"), F.collect_set("week").alias("weeks"))  # at most `weeks` values
    counts = cohorts.select("cohort", F.explode("weeks").alias("week")).groupBy("cohort", "week").agg(F.count("*").alias("n"))
    grid = events.sparkSession.range(weeks).select(F.col("id").cast("int").alias("cohort")) \
        .select("cohort", F.explode(F.sequence("cohort", F.lit(weeks - 1))).alias("week"))
    n = F.coalesce("n", F.lit(0)).cast("long")
    size = F.max(F.when(F.col("week") == F.col("cohort"), n)).over(Window.partitionBy("cohort"))
    return grid.join(counts, ["cohort", "week"], "left").select(
        F.date_add(F.lit(first_day), F.col("cohort") * 7).alias("cohort_week"), (F.col("week") - F.col("cohort")).alias("week_offset"),
        size.alias("devices"), n.alias("active_devices")).orderBy("cohort_week", "week_offset")


def device_retention(spark: SparkSession, root: str, start: dt.date | str = config.DEFAULT_START, weeks: int = 5) -> DataFrame:
    """Weekly retention of the devices first seen in each week."""
    return retention(load_telemetry(spark, root), start, weeks)


def dropoff(consumption: DataFrame, leaves: DataFrame) -> DataFrame:
    """Learners who started, completed and stopped at each content of each course.

    A learner is a user in a batch. The contents of one learner are gathered in a
    list, which is no longer than the course.
    """
    listed = leaves.dropDuplicates(["course_id"]).select("course_id", F.posexplode("leaf_nodes").alias("at", "content_id")).filter("content_id is not null") \
        .groupBy("course_id", "content_id").agg((F.min("at") + 1).alias("position"))
    last = F.max("position").over(Window.partitionBy("course_id"))
    places = listed.select("course_id", "content_id", "position", last.alias("last"))
    reached = consumption.select(F.col("courseid").alias("course_id"), F.col("contentid").alias("content_id"), "userid", "batchid", "status") \
        .join(places, ["course_id", "content_id"]) \
        .groupBy("course_id", "userid", "batchid", "position", "last").agg(F.max(F.coalesce(F.col("status") == 2, F.lit(False))).alias("done"))
    learners = reached.groupBy("course_id", "userid", "batchid", "last").agg(
        F.max(F.when(F.col("done"), F.col("position"))).alias("furthest"), F.collect_list(F.struct("position", "done")).alias("contents"))
    counts = learners.select("course_id", "last", "furthest", F.inline("contents")).groupBy("course_id", "position").agg(
        F.count("*").alias("started"), F.count_if("done").alias("completed"),
        F.count_if((F.col("position") == F.col("furthest")) & (F.col("furthest") < F.col("last"))).alias("stopped"))
    return places.join(counts, ["course_id", "position"], "left").select(
        "course_id", "content_id", "position", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("started", "completed", "stopped")))


def course_dropoff_report(spark: SparkSession, root: str) -> DataFrame:
    """Per course and content: learners who started it, completed it and stopped there."""
    return dropoff(read_table(spark, root, "content_consumption"), course_leaves(read_table(spark, root, "content_hierarchy")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named as the tables) stating what the
# reports above return; the tests compare each report with its SQL.

TEXTBOOK_USAGE_REPORT_SQL = """
WITH books AS (
  SELECT DISTINCT o.slug, c.identifier, c.name, c.board, c.medium, c.gradeLevel, c.subject
  FROM catalogue c JOIN organisation o ON o.id = c.channel WHERE c.contentType = 'TextBook')
SELECT b.*, COUNT(DISTINCT t.mid) AS plays, COUNT(DISTINCT t.context.did) AS devices
FROM telemetry t JOIN catalogue c ON c.identifier = t.object.id JOIN books b ON b.identifier = c.tb_id
WHERE t.eid = 'START' AND t.edata.type = 'content' AND t.edata.mode = 'play' AND b.slug IS NOT NULL AND b.name IS NOT NULL
  AND b.board IS NOT NULL AND b.medium IS NOT NULL AND b.gradeLevel IS NOT NULL AND b.subject IS NOT NULL
GROUP BY ALL
"""

DISTRICT_QR_SCANS_SQL = """
WITH known AS (
  SELECT DISTINCT s.name AS state, d.name AS district FROM locations d JOIN locations s ON s.id = d.parentid
  WHERE lower(d.type) = 'district' AND lower(s.type) = 'state')
SELECT k.state, k.district, COUNT(DISTINCT t.mid) AS scans
FROM telemetry t JOIN device_profile p ON p.device_id = t.context.did
JOIN known k ON k.state = p.state_custom AND k.district = p.district_custom
WHERE t.eid = 'SEARCH' AND t.object.type IN ('DialCode', 'dialcode', 'qr', 'Qr')
GROUP BY 1, 2
"""

DEVICE_USAGE_SUMMARY_SQL = """
WITH e AS (
  SELECT context.did AS device_id, context.pdata.id AS app_id, context.channel AS channel, mid, ets, context.sid AS sid, object.id AS content,
    COALESCE(eid = 'START' AND edata.type = 'content' AND edata.mode = 'play', false) AS play,
    COALESCE(eid = 'END' AND edata.type = 'content', false) AS ended,
    CASE WHEN edata.duration IS NULL OR isnan(CAST(edata.duration AS DOUBLE)) THEN 0 ELSE edata.duration END AS seconds
  FROM telemetry WHERE context.did IS NOT NULL AND context.pdata.id IS NOT NULL AND context.channel IS NOT NULL),
spent AS (
  SELECT device_id, app_id, channel, SUM(seconds) AS total
  FROM (SELECT device_id, app_id, channel, mid, MAX(seconds) AS seconds FROM e WHERE ended GROUP BY ALL) GROUP BY ALL)
SELECT device_id, app_id, channel, make_timestamp(MIN(ets) * 1000) AS start_time, make_timestamp(MAX(ets) * 1000) AS end_time,
  COUNT(DISTINCT sid) AS num_sessions, COUNT(DISTINCT content) FILTER (WHERE play) AS num_contents,
  make_timestamp(MIN(ets) FILTER (WHERE play) * 1000) AS play_start_time, make_timestamp(MAX(ets) FILTER (WHERE play) * 1000) AS last_played_on,
  FIRST(content ORDER BY ets DESC, content) FILTER (WHERE play AND content IS NOT NULL) AS last_played_content,
  CAST(COALESCE(ANY_VALUE(total), 0) AS DOUBLE) AS total_play_time
FROM e LEFT JOIN spent USING (device_id, app_id, channel) GROUP BY 1, 2, 3
"""

DEVICE_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT context.did AS did, (ets - 1704067200000) // 604800000 AS week FROM telemetry
  WHERE ets >= 1704067200000 AND ets < 1707091200000 AND context.did IS NOT NULL),
c AS (SELECT did, MIN(week) AS cohort FROM a GROUP BY 1)
SELECT CAST(DATE '2024-01-01' + CAST(7 * k AS INTEGER) AS DATE) AS cohort_week, CAST(w - k AS INTEGER) AS week_offset,
  (SELECT COUNT(*) FROM c WHERE cohort = k) AS devices,
  (SELECT COUNT(*) FROM a JOIN c USING (did) WHERE cohort = k AND week = w) AS active_devices
FROM range(5) x(k), range(5) y(w) WHERE w >= k ORDER BY 1, 2
"""

COURSE_DROPOFF_REPORT_SQL = """
WITH h AS (SELECT DISTINCT identifier AS course_id, CAST(hierarchy AS JSON) AS j FROM content_hierarchy WHERE json_valid(hierarchy)),
n AS (SELECT course_id, unnest(CAST(json_extract(j, '$.leafNodes') AS VARCHAR[])) AS content_id,
        generate_subscripts(CAST(json_extract(j, '$.leafNodes') AS VARCHAR[]), 1) AS place
      FROM h WHERE json_extract_string(j, '$.contentType') = 'Course'),
p AS (SELECT course_id, content_id, CAST(MIN(place) AS INTEGER) AS position FROM n WHERE content_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT p.*, c.userid, c.batchid, bool_or(COALESCE(c.status = 2, false)) AS done
      FROM p JOIN content_consumption c ON c.courseid = p.course_id AND c.contentid = p.content_id GROUP BY ALL),
s AS (SELECT course_id, userid, batchid, MAX(position) AS position FROM r WHERE done GROUP BY 1, 2, 3)
SELECT p.course_id, p.content_id, p.position,
  (SELECT COUNT(*) FROM r WHERE r.course_id = p.course_id AND r.content_id = p.content_id) AS started,
  (SELECT COUNT(*) FROM r WHERE r.course_id = p.course_id AND r.content_id = p.content_id AND done) AS completed,
  CASE WHEN p.position = MAX(p.position) OVER (PARTITION BY p.course_id) THEN 0
       ELSE (SELECT COUNT(*) FROM s WHERE s.course_id = p.course_id AND s.position = p.position) END AS stopped
FROM p
"""
