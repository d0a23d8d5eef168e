"""Course batch reports: normalised batch dates, per-batch enrolment,
completion and certificate totals, and their per-tenant sums.

Enrolments are aggregated to one row per batch before any join, so the
joins see batch-sized inputs; every tenant is reported in one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import utc_date_of_ts
from chalkline.operators.filters import decode_batch_status
from chalkline.sources.tables import read_table

TRAINING_SINCE = dt.date(2020, 4, 1)


def text_date_at_utc(text) -> Column:
    """``yyyy-MM-dd`` text as midnight UTC (unparsable gives null), independent of the session zone."""
    c = F.col(text) if isinstance(text, str) else text
    d = F.try_to_date(c, "yyyy-MM-dd")
    return F.timestamp_seconds(F.unix_date(d).cast("long") * 86400)


def normalise_batch_dates(batches: DataFrame) -> DataFrame:
    """Adds ``start_at`` / ``end_at`` (timestamp, else text twin), ``end_grace``, ``start_epoch`` and ``status_text``."""
    start_at = F.coalesce(F.col("start_date"), text_date_at_utc("startdate"))
    end_at = F.coalesce(F.col("end_date"), text_date_at_utc("enddate"))
    return batches.withColumns(
        {
            "start_at": start_at,
            "end_at": end_at,
            "end_grace": F.timestamp_micros(F.unix_micros(end_at) + 86_400_000_000),  # 24 hours in any session zone
            "start_epoch": F.unix_seconds(start_at),
            "status_text": decode_batch_status("status"),
        }
    )


def batch_dates_normalised(spark: SparkSession, root: str) -> DataFrame:
    """Course batches with one start and end time each, from the timestamp column or else its text twin."""
    b = normalise_batch_dates(read_table(spark, root, "course_batch"))
    return b.select("courseid", "batchid", "start_at", "end_at", "end_grace", "start_epoch", "status_text")


def has_issued_certificate(col: str = "issued_certificates") -> Column:
    """True when the list holds an item with a non-empty ``identifier``."""
    return F.coalesce(
        F.exists(F.col(col), lambda m: F.coalesce(F.length(m["identifier"]) > 0, F.lit(False))), F.lit(False)
    )


def batch_totals(enrolments: DataFrame) -> DataFrame:
    """Per (courseid, batchid): enrolment rows, completions (status 2) and certified enrolments."""
    return enrolments.groupBy("courseid", "batchid").agg(
        F.count("*").alias("Total_Enrollment"),
        F.count_if(F.col("status") == 2).alias("Total_Completion"),
        F.count_if(has_issued_certificate()).alias("Total_Certifications"),
    )


def batch_report_rows(spark: SparkSession, root: str, status: int | None = None) -> DataFrame:
    """Per course batch (optionally of one status): totals, certificate flag and lag, course and tenant names."""
    batches = read_table(spark, root, "course_batch").dropDuplicates(["courseid", "batchid"])
    if status is not None:
        batches = batches.filter(F.col("status") == status)
    totals = batch_totals(read_table(spark, root, "user_enrolments"))
    cat = read_table(spark, root, "catalogue").select(
        F.col("identifier").alias("courseid"), F.col("name").alias("course_name"), F.col("channel")
    )
    org = read_table(spark, root, "organisation").select(
        F.col("id").alias("channel"), F.trim("orgname").alias("tenant_name"), "slug", "istenant"
    )
    b = (
        batches.join(totals, on=["courseid", "batchid"], how="left")
        .join(cat, on="courseid", how="left")
        .join(org, on="channel", how="left")
        .fillna(0, subset=["Total_Enrollment", "Total_Completion", "Total_Certifications"])
    )
    has_cert = F.coalesce(F.size("cert_templates") > 0, F.lit(False))
    return b.select(
        "tenant_name",
        F.col("courseid").alias("course_id"),
        "course_name",
        F.col("batchid").alias("batch_id"),
        F.coalesce(utc_date_of_ts("start_date"), F.try_to_date("startdate", "yyyy-MM-dd")).alias("start_date"),
        F.coalesce(utc_date_of_ts("end_date"), F.try_to_date("enddate", "yyyy-MM-dd")).alias("end_date"),
        F.col("Total_Enrollment").cast("long").alias("Total_Enrollment"),
        F.col("Total_Completion").cast("long").alias("Total_Completion"),
        F.when(has_cert, "Y").otherwise("N").alias("has_certificate"),
        F.col("Total_Certifications").cast("long").alias("Total_Certifications"),
        F.when(has_cert, F.col("Total_Completion") - F.col("Total_Certifications")).otherwise(0).cast("long").alias("Cert_Lag"),
        "slug",
        "istenant",
        "channel",
    )


REPORT_COLUMNS = ["tenant_name", "course_id", "course_name", "batch_id", "start_date", "end_date", "Total_Enrollment",
                  "Total_Completion", "has_certificate", "Total_Certifications", "Cert_Lag"]


def course_batch_report(spark: SparkSession, root: str, status: int = 1) -> DataFrame:
    """Per course batch of one status: enrolments, completions, certificates issued and certificate lag."""
    return batch_report_rows(spark, root, status).select(*REPORT_COLUMNS)


def course_tenant_report(spark: SparkSession, root: str) -> DataFrame:
    """Course batch totals of every status summed per tenant, with the lag computed per batch first."""
    rows = batch_report_rows(spark, root, None).filter(F.col("tenant_name").isNotNull())
    return rows.groupBy("tenant_name").agg(
        F.count("*").alias("batches"),
        *[F.sum(c).cast("long").alias(c) for c in ("Total_Enrollment", "Total_Completion", "Total_Certifications", "Cert_Lag")],
    ).orderBy("tenant_name")


def training_courses_by_batch(spark: SparkSession, root: str, since=TRAINING_SINCE) -> DataFrame:
    """Per tenant and batch: enrolment, completion and certificate totals for batches starting on or after ``since``."""
    rows = batch_report_rows(spark, root, None).filter(
        (F.col("start_date") >= F.lit(since)) & F.coalesce(F.col("istenant"), F.lit(False)) & F.col("slug").isNotNull()
    )
    return rows.select(
        "slug", "course_id", "course_name", "batch_id", "start_date",
        F.col("Total_Enrollment").alias("total_enrolment"),
        F.col("Total_Completion").alias("total_completion"),
        F.col("Total_Certifications").alias("total_certificates"),
    )


def training_overall(spark: SparkSession, root: str, since=TRAINING_SINCE) -> DataFrame:
    """Per tenant: enrolment, completion and certificate totals over batches starting on or after ``since``."""
    rows = training_courses_by_batch(spark, root, since)
    return rows.groupBy("slug").agg(
        F.count_distinct("course_id").alias("courses"),
        F.count("*").alias("batches"),
        *[F.sum(c).cast("long").alias(c) for c in ("total_enrolment", "total_completion", "total_certificates")],
    ).orderBy("slug")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named as the tables) stating what the
# reports above return; the tests compare each report with its SQL.

BATCH_DATES_NORMALISED_SQL = """
WITH b AS (
  SELECT courseid, batchid, status,
    COALESCE(make_timestamp(epoch_us(start_date)), CAST(try_strptime(startdate, '%Y-%m-%d') AS TIMESTAMP)) AS start_at,
    COALESCE(make_timestamp(epoch_us(end_date)), CAST(try_strptime(enddate, '%Y-%m-%d') AS TIMESTAMP)) AS end_at
  FROM course_batch)
SELECT courseid, batchid, start_at, end_at, end_at + INTERVAL 1 DAY AS end_grace,
  CAST(epoch(start_at) AS BIGINT) AS start_epoch,
  CASE status WHEN 0 THEN 'Upcoming' WHEN 1 THEN 'Ongoing' WHEN 2 THEN 'Expired' END AS status_text
FROM b
"""

BATCH_ROWS_SQL = """
WITH b AS (SELECT DISTINCT ON (courseid, batchid) * FROM course_batch),
t AS (
  SELECT courseid, batchid, COUNT(*) AS n, COUNT(*) FILTER (WHERE status = 2) AS c,
    COUNT(*) FILTER (WHERE COALESCE(list_bool_or(list_transform(issued_certificates,
      lambda m: COALESCE(length(m['identifier']) > 0, false))), false)) AS certs
  FROM user_enrolments GROUP BY 1, 2)
SELECT trim(o.orgname) AS tenant_name, o.slug, o.istenant, b.status,
  b.courseid AS course_id, cat.name AS course_name, b.batchid AS batch_id,
  COALESCE(CAST(make_timestamp(epoch_us(b.start_date)) AS DATE), CAST(try_strptime(b.startdate, '%Y-%m-%d') AS DATE)) AS start_date,
  COALESCE(CAST(make_timestamp(epoch_us(b.end_date)) AS DATE), CAST(try_strptime(b.enddate, '%Y-%m-%d') AS DATE)) AS end_date,
  CAST(COALESCE(t.n, 0) AS BIGINT) AS Total_Enrollment,
  CAST(COALESCE(t.c, 0) AS BIGINT) AS Total_Completion,
  CASE WHEN cardinality(b.cert_templates) > 0 THEN 'Y' ELSE 'N' END AS has_certificate,
  CAST(COALESCE(t.certs, 0) AS BIGINT) AS Total_Certifications,
  CAST(CASE WHEN cardinality(b.cert_templates) > 0 THEN COALESCE(t.c, 0) - COALESCE(t.certs, 0) ELSE 0 END AS BIGINT) AS Cert_Lag
FROM b LEFT JOIN t USING (courseid, batchid)
LEFT JOIN catalogue cat ON cat.identifier = b.courseid
LEFT JOIN organisation o ON o.id = cat.channel
"""

COURSE_BATCH_REPORT_SQL = f"""
SELECT tenant_name, course_id, course_name, batch_id, start_date, end_date, Total_Enrollment, Total_Completion,
  has_certificate, Total_Certifications, Cert_Lag
FROM ({BATCH_ROWS_SQL}) WHERE status = 1
"""

COURSE_TENANT_REPORT_SQL = f"""
SELECT tenant_name, COUNT(*) AS batches, CAST(SUM(Total_Enrollment) AS BIGINT) AS Total_Enrollment,
  CAST(SUM(Total_Completion) AS BIGINT) AS Total_Completion, CAST(SUM(Total_Certifications) AS BIGINT) AS Total_Certifications,
  CAST(SUM(Cert_Lag) AS BIGINT) AS Cert_Lag
FROM ({BATCH_ROWS_SQL}) WHERE tenant_name IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TRAINING_COURSES_BY_BATCH_SQL = f"""
SELECT slug, course_id, course_name, batch_id, start_date, Total_Enrollment AS total_enrolment,
  Total_Completion AS total_completion, Total_Certifications AS total_certificates
FROM ({BATCH_ROWS_SQL}) WHERE start_date >= DATE '2020-04-01' AND istenant AND slug IS NOT NULL
"""

TRAINING_OVERALL_SQL = f"""
SELECT slug, COUNT(DISTINCT course_id) AS courses, COUNT(*) AS batches,
  CAST(SUM(total_enrolment) AS BIGINT) AS total_enrolment, CAST(SUM(total_completion) AS BIGINT) AS total_completion,
  CAST(SUM(total_certificates) AS BIGINT) AS total_certificates
FROM ({TRAINING_COURSES_BY_BATCH_SQL}) GROUP BY slug ORDER BY slug
"""
