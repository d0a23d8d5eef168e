"""Content catalogue reports: per-tenant progress counts, live and pending
resource lists, and a cleaned catalogue for matching.

A tenant's resources are catalogue rows made for it (``createdFor`` equal to
its id) that are not textbooks or courses. All tenants are reported in one
pass, with the tenant slug as a grouping key, instead of one job per tenant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import iso_date_part, utc_date_of_ts
from chalkline.functions.text import dedupe_list, draft_base_id, is_draft_copy, match_key
from chalkline.sources.sinks import write_report
from chalkline.sources.tables import read_table

MISSING = "Missing Metadata"
GROUP_COLS = ["board", "medium", "gradeLevel", "subject", "resourceType"]

# Formats reported in the progress report: column -> mime types.
FORMATS = {
    "application_ecml": ["application/vnd.demo.ecml-archive"],
    "video_youtube": ["video/x-youtube"],
    "video_mp4": ["video/mp4", "video/webm"],
    "application_pdf": ["application/pdf", "application/epub"],
    "application_html": ["application/vnd.demo.html-archive", "application/vnd.demo.h5p-archive"],
}


def tenant_resources(spark: SparkSession, root: str) -> DataFrame:
    """Resources of every tenant organisation, with its slug ('Unknown' when it has none)."""
    org = read_table(spark, root, "organisation").filter(F.coalesce(F.col("istenant"), F.lit(False))).select(
        F.col("id").alias("createdFor"), F.coalesce(F.col("slug"), F.lit("Unknown")).alias("slug")
    )
    cat = read_table(spark, root, "catalogue").filter(~F.col("contentType").isin("TextBook", "Course"))
    return cat.join(org, on="createdFor", how="inner")


def _status(s: str) -> Column:
    return F.count_if(F.col("status") == s)


def content_progress_report(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant, resource counts by board, medium, grade, subject and resource type,
    split by status and by format, in one grouped aggregate."""
    res = tenant_resources(spark, root).filter(
        F.col("board").isNotNull() | F.col("medium").isNotNull() | F.col("gradeLevel").isNotNull() | F.col("subject").isNotNull()
    )
    g = res.groupBy("slug", *GROUP_COLS).agg(
        _status("Live").alias("live"),
        _status("Review").alias("review"),
        _status("Draft").alias("draft"),
        _status("Unlisted").alias("unlisted"),
        *[F.count_if(F.col("mimeType").isin(v)).alias(k) for k, v in FORMATS.items()],
    )
    return g.select(
        "slug",
        *[F.coalesce(F.col(c), F.lit(MISSING)).alias(c) for c in GROUP_COLS],
        (F.col("live") + F.col("review") + F.col("draft")).cast("long").alias("totalContent"),
        *[F.col(c).cast("long").alias(c) for c in ("live", "review", "draft", "unlisted", *FORMATS)],
    )


def write_content_progress_report(spark: SparkSession, root: str, path: str) -> None:
    write_report(content_progress_report(spark, root), path, partition_by=["slug"], fill_text=None)


def live_content_report(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant, the live resources with creator, package version, and created and published dates."""
    res = tenant_resources(spark, root).filter(F.col("status") == "Live")
    cols = [
        F.col("slug"),
        *[F.col(c) for c in ("board", "medium", "gradeLevel", "subject", "identifier", "resourceType")],
        iso_date_part("createdOn").alias("createdOn"),
        F.col("pkgVersion"),
        F.col("creator"),
        iso_date_part("lastPublishedOn").alias("lastPublishDate"),
    ]
    out = res.select(*cols)
    return out.fillna(MISSING)


def pending_content_report(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant, resources in Review, Unlisted or Draft, with the date they have been pending since."""
    res = tenant_resources(spark, root).filter(F.col("status").isin("Review", "Unlisted", "Draft"))
    st = F.col("status")
    since = (
        F.when(st == "Review", F.col("lastSubmittedOn"))
        .when(st == "Unlisted", F.col("lastPublishedOn"))
        .otherwise(F.coalesce(F.col("lastPublishedOn"), F.col("createdOn")))
    )
    out = res.select(
        "slug", "board", "medium", "gradeLevel", "subject", "identifier", "resourceType",
        iso_date_part("createdOn").alias("createdOn"), "creator", "status",
        iso_date_part(since).alias("pendingInCurrentStatus"),
    )
    return out.fillna(MISSING)


ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"


def clean_catalogue(cat: DataFrame) -> DataFrame:
    """Normalised identifiers, list fields and dates of catalogue rows."""
    def ts(c: str) -> Column:
        return F.try_to_timestamp(F.col(c), F.lit(ISO_PATTERN))

    return cat.select(
        "identifier",
        draft_base_id("identifier").alias("base_id"),
        is_draft_copy("identifier").alias("draft_copy"),
        match_key("board").alias("board_key"),
        dedupe_list("medium").alias("mediums"),
        dedupe_list("gradeLevel").alias("grades"),
        dedupe_list("subject").alias("subjects"),
        ts("createdOn").alias("created_at"),
        ts("lastSubmittedOn").alias("submitted_at"),
        ts("lastPublishedOn").alias("published_at"),
    ).withColumn("created_date", utc_date_of_ts("created_at"))


def catalogue_clean(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue with normalised identifiers, list fields and dates, ready for matching and reporting."""
    return clean_catalogue(read_table(spark, root, "catalogue"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named as the tables) stating what the
# reports above return; the tests compare each report with its SQL.

TENANT_RESOURCES_SQL = """
SELECT c.*, COALESCE(o.slug, 'Unknown') AS slug
FROM catalogue c JOIN organisation o ON o.id = c.createdFor
WHERE o.istenant AND c.contentType NOT IN ('TextBook', 'Course')
"""

CONTENT_PROGRESS_REPORT_SQL = f"""
WITH r AS ({TENANT_RESOURCES_SQL}),
g AS (
  SELECT slug, board, medium, gradeLevel, subject, resourceType,
    COUNT(*) FILTER (WHERE status = 'Live') AS live, COUNT(*) FILTER (WHERE status = 'Review') AS review,
    COUNT(*) FILTER (WHERE status = 'Draft') AS draft, COUNT(*) FILTER (WHERE status = 'Unlisted') AS unlisted,
    COUNT(*) FILTER (WHERE mimeType = 'application/vnd.demo.ecml-archive') AS application_ecml,
    COUNT(*) FILTER (WHERE mimeType = 'video/x-youtube') AS video_youtube,
    COUNT(*) FILTER (WHERE mimeType IN ('video/mp4', 'video/webm')) AS video_mp4,
    COUNT(*) FILTER (WHERE mimeType IN ('application/pdf', 'application/epub')) AS application_pdf,
    COUNT(*) FILTER (WHERE mimeType IN ('application/vnd.demo.html-archive', 'application/vnd.demo.h5p-archive'))
      AS application_html
  FROM r
  WHERE NOT (board IS NULL AND medium IS NULL AND gradeLevel IS NULL AND subject IS NULL)
  GROUP BY 1, 2, 3, 4, 5, 6)
SELECT slug, COALESCE(board, 'Missing Metadata') AS board, COALESCE(medium, 'Missing Metadata') AS medium,
  COALESCE(gradeLevel, 'Missing Metadata') AS gradeLevel, COALESCE(subject, 'Missing Metadata') AS subject,
  COALESCE(resourceType, 'Missing Metadata') AS resourceType,
  CAST(live + review + draft AS BIGINT) AS totalContent, live, review, draft, unlisted,
  application_ecml, video_youtube, video_mp4, application_pdf, application_html
FROM g
"""

LIVE_CONTENT_REPORT_SQL = f"""
SELECT slug, COALESCE(board, 'Missing Metadata') AS board, COALESCE(medium, 'Missing Metadata') AS medium,
  COALESCE(gradeLevel, 'Missing Metadata') AS gradeLevel, COALESCE(subject, 'Missing Metadata') AS subject,
  identifier, COALESCE(resourceType, 'Missing Metadata') AS resourceType,
  COALESCE(split_part(createdOn, 'T', 1), 'Missing Metadata') AS createdOn,
  COALESCE(pkgVersion, 'Missing Metadata') AS pkgVersion, COALESCE(creator, 'Missing Metadata') AS creator,
  COALESCE(split_part(lastPublishedOn, 'T', 1), 'Missing Metadata') AS lastPublishDate
FROM ({TENANT_RESOURCES_SQL}) WHERE status = 'Live'
"""

PENDING_CONTENT_REPORT_SQL = f"""
SELECT slug, COALESCE(board, 'Missing Metadata') AS board, COALESCE(medium, 'Missing Metadata') AS medium,
  COALESCE(gradeLevel, 'Missing Metadata') AS gradeLevel, COALESCE(subject, 'Missing Metadata') AS subject,
  identifier, COALESCE(resourceType, 'Missing Metadata') AS resourceType,
  COALESCE(split_part(createdOn, 'T', 1), 'Missing Metadata') AS createdOn,
  COALESCE(creator, 'Missing Metadata') AS creator, status,
  COALESCE(split_part(CASE status WHEN 'Review' THEN lastSubmittedOn WHEN 'Unlisted' THEN lastPublishedOn
                                  ELSE COALESCE(lastPublishedOn, createdOn) END, 'T', 1), 'Missing Metadata')
    AS pendingInCurrentStatus
FROM ({TENANT_RESOURCES_SQL}) WHERE status IN ('Review', 'Unlisted', 'Draft')
"""

CATALOGUE_CLEAN_SQL = """
WITH c AS (
  SELECT *,
    list_filter(list_transform(string_split(medium, ','), lambda x: trim(x)), lambda x: x <> '') AS m,
    list_filter(list_transform(string_split(gradeLevel, ','), lambda x: trim(x)), lambda x: x <> '') AS g,
    list_filter(list_transform(string_split(subject, ','), lambda x: trim(x)), lambda x: x <> '') AS s,
    make_timestamp(epoch_us(try_strptime(createdOn, '%Y-%m-%dT%H:%M:%S.%g%z'))) AS created_at
  FROM catalogue)
SELECT identifier,
  regexp_replace(identifier, '\\.img$', '') AS base_id,
  COALESCE(ends_with(identifier, '.img'), false) AS draft_copy,
  lower(trim(board)) AS board_key,
  COALESCE(list_filter(m, lambda x, i: list_position(m, x) = i), []) AS mediums,
  COALESCE(list_filter(g, lambda x, i: list_position(g, x) = i), []) AS grades,
  COALESCE(list_filter(s, lambda x, i: list_position(s, x) = i), []) AS subjects,
  created_at,
  make_timestamp(epoch_us(try_strptime(lastSubmittedOn, '%Y-%m-%dT%H:%M:%S.%g%z'))) AS submitted_at,
  make_timestamp(epoch_us(try_strptime(lastPublishedOn, '%Y-%m-%dT%H:%M:%S.%g%z'))) AS published_at,
  CAST(created_at AS DATE) AS created_date
FROM c
"""
