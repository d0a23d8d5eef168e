"""Course enrolment audit and reconciliation.

Each repair returns a patch frame keyed by (userid, courseid, batchid);
``sources.sinks.patch_rows`` applies them in one join inside the plan, so a dry
run reports the true after-state and writes the patched table to a copy.

Joins between enrolments (large) and batches or course trees (one row per
batch or course) are left to adaptive execution: the small side is
broadcast when its measured size allows, and a skewed batch key is split by
the skew-join rule otherwise.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline import config
from chalkline.functions.dates import truncate_to_second, utc_date_of_ts
from chalkline.functions.maps import flag_completed, flag_svg_template, prune_status_map, status_map_changed
from chalkline.plans.courses import normalise_batch_dates
from chalkline.session import checkpoint_dir
from chalkline.sources.sinks import append_history, merge_partitions, patch_rows, publish_events
from chalkline.sources.tables import read_table
from chalkline.sources.versions import is_complete

KEY = ["userid", "courseid", "batchid"]
TEXT_TIME = "yyyy-MM-dd HH:mm:ss:SSSZ"
AUDIT_COLUMNS = ["missingEnrolmentDate", "missingCompletionDate", "batchStartDtGTEnrolmentDt",
                 "completionDtGTBatchEndDt", "missingCompletionDateCount"]


def course_leaves(hierarchy: DataFrame) -> DataFrame:
    """Per course tree: its leaf content list (empty when absent) and stored leaf count (0 when absent)."""
    root = F.from_json("hierarchy", "contentType string, leafNodes array<string>, leafNodesCount string")
    parsed = hierarchy.select(F.col("identifier").alias("course_id"), root.alias("r"))
    return parsed.filter(F.col("r.contentType") == "Course").select(
        "course_id",
        F.coalesce(F.col("r.leafNodes"), F.array().cast("array<string>")).alias("leaf_nodes"),
        F.coalesce(F.col("r.leafNodesCount").try_cast("double").cast("int"), F.lit(0)).alias("leaf_nodes_count"),
    )


def course_leaf_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Per course, the list and count of leaf contents read from its hierarchy, with defaults when absent."""
    return course_leaves(read_table(spark, root, "content_hierarchy"))


def enrolments_missing_dates(spark: SparkSession, root: str) -> DataFrame:
    """Enrolments that carry no enrolment date in either form."""
    e = read_table(spark, root, "user_enrolments")
    missing = F.col("enrolled_date").isNull() & (F.col("enrolleddate").isNull() | (F.trim("enrolleddate") == ""))
    return e.filter(missing).select(*KEY, "status").dropDuplicates(KEY)


def enrol_time():
    return F.coalesce(F.col("enrolled_date"), F.try_to_timestamp(F.col("enrolleddate"), F.lit(TEXT_TIME)))


def consumption_time():
    return F.coalesce(F.col("last_completed_time"), F.try_to_timestamp(F.col("lastcompletedtime"), F.lit(TEXT_TIME)))


def audit(enrolments: DataFrame, batches: DataFrame, leaves: DataFrame) -> DataFrame:
    """Five data-quality counts over enrolments joined to batches on ``batchid`` (one row)."""
    b = normalise_batch_dates(batches).select("batchid", "start_at", "end_at")
    lv = leaves.select(F.col("course_id").alias("courseid"), "leaf_nodes", "leaf_nodes_count")
    e = enrolments.select(*KEY, "completedon", "contentstatus", enrol_time().alias("enrol_time"))
    j = e.join(b, on="batchid", how="inner").join(lv, on="courseid", how="left")
    end_limit = F.timestamp_seconds((F.unix_date(utc_date_of_ts("end_at")).cast("long") + 1) * 86400)
    pruned = prune_status_map("contentstatus", "leaf_nodes")
    known_course = F.col("leaf_nodes_count").isNotNull()
    return j.agg(
        F.count_if(F.col("enrol_time").isNull()).alias("missingEnrolmentDate"),
        F.count_if(F.col("completedon").isNull()).alias("missingCompletionDate"),
        F.count_if(F.unix_seconds("start_at") > F.unix_seconds("enrol_time")).alias("batchStartDtGTEnrolmentDt"),
        F.count_if(F.col("completedon") > end_limit).alias("completionDtGTBatchEndDt"),
        F.count_if(F.col("completedon").isNull() & known_course & flag_completed(pruned, "leaf_nodes_count")).alias(
            "missingCompletionDateCount"
        ),
    )


def _tables(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "user_enrolments"),
        read_table(spark, root, "course_batch"),
        course_leaves(read_table(spark, root, "content_hierarchy")),
        read_table(spark, root, "content_consumption"),
    )


def enrolment_audit(spark: SparkSession, root: str) -> DataFrame:
    """Five data-quality counts over course enrolments joined to their batches."""
    e, b, lv, _ = _tables(spark, root)
    return audit(e, b, lv)


def progress(enrolments: DataFrame, leaves: DataFrame) -> DataFrame:
    """Unfinished enrolments of known courses: status map pruned to current leaves, with changed/complete flags."""
    lv = leaves.select(F.col("course_id").alias("courseid"), "leaf_nodes", "leaf_nodes_count")
    e = enrolments.filter(F.col("completedon").isNull()).select(*KEY, "contentstatus").dropDuplicates(KEY)
    j = e.join(lv, on="courseid", how="inner")
    pruned = prune_status_map("contentstatus", "leaf_nodes")
    return j.select(
        *KEY,
        pruned.alias("contentstatus"),
        status_map_changed("contentstatus", pruned).alias("status_map_changed"),
        flag_completed(pruned, "leaf_nodes_count").alias("completed"),
    )


def reconcile_progress(spark: SparkSession, root: str) -> DataFrame:
    """Prune progress maps of unfinished enrolments to the course's current leaves; flag changed and complete rows."""
    e, _, lv, _ = _tables(spark, root)
    return progress(e, lv)


def completion_patch(progress_rows: DataFrame, consumption: DataFrame, batches: DataFrame) -> DataFrame:
    """Status 2 and the latest completion time (capped at the batch end) for complete progress rows."""
    done = progress_rows.filter("completed").select(*KEY)
    latest = (
        consumption.filter(F.col("status") == 2)
        .select(*KEY, consumption_time().alias("t"))
        .groupBy(*KEY)
        .agg(F.max("t").alias("latest"))
        .filter(F.col("latest").isNotNull())
    )
    b = normalise_batch_dates(batches).select("batchid", "end_at").dropDuplicates(["batchid"])
    j = done.join(latest, on=KEY, how="inner").join(b, on="batchid", how="inner")
    capped = F.when(F.col("end_at").isNotNull(), F.least("end_at", "latest")).otherwise(F.col("latest"))
    return j.select(*KEY, F.lit(2).alias("status"), truncate_to_second(capped).alias("completedon"))


def backfill_completions(spark: SparkSession, root: str) -> DataFrame:
    """Completion patches for enrolments whose pruned progress is complete."""
    e, b, lv, c = _tables(spark, root)
    return completion_patch(progress(e, lv), c, b)


def enrol_date_patch(enrolments: DataFrame, consumption: DataFrame, batches: DataFrame) -> DataFrame:
    """Missing enrolment dates: the later of batch start and first content completion; null ``active`` -> true."""
    missing = enrolments.filter(enrol_time().isNull()).select(*KEY, "active").dropDuplicates(KEY)
    first = consumption.select(*KEY, consumption_time().alias("t")).groupBy(*KEY).agg(F.min("t").alias("first"))
    b = normalise_batch_dates(batches).select("batchid", "start_at").dropDuplicates(["batchid"]).withColumn("has_batch", F.lit(True))
    j = missing.join(first, on=KEY, how="left").join(b, on="batchid", how="left")
    date = F.when(F.col("has_batch"), F.greatest("start_at", "first"))
    return j.select(*KEY, truncate_to_second(date).alias("enrolled_date"),
                    F.coalesce(F.col("active"), F.lit(True)).alias("active"))


def backfill_enrol_dates(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing enrolment dates; set a null active flag to true."""
    e, b, _, c = _tables(spark, root)
    return enrol_date_patch(e, c, b)


def certificate_requests(enrolments: DataFrame, batches: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """One issue-certificate request per completed enrolment whose batch has an SVG template and no certificate yet.

    Message ids are the MD5 of the enrolment key and ``as_of``, so a rerun
    produces the same messages.
    """
    def empty(c: str):
        return F.col(c).isNull() | (F.size(c) == 0)

    e = enrolments.filter(F.col("completedon").isNotNull() & empty("certificates") & empty("issued_certificates"))
    b = batches.filter(flag_svg_template("cert_templates")).select("batchid")
    j = e.select(*KEY).join(b, on="batchid", how="inner")
    ets = int(dt.datetime.combine(config.as_date(as_of), dt.time(), dt.timezone.utc).timestamp() * 1000)
    object_id = F.concat_ws("_", "batchid", "courseid")
    message = F.to_json(
        F.struct(
            F.lit("BE_JOB_REQUEST").alias("eid"),
            F.lit(ets).alias("ets"),
            F.md5(F.concat_ws("|", "userid", "courseid", "batchid", F.lit(str(as_of)))).alias("mid"),
            F.struct(object_id.alias("id"), F.lit("CourseCertificateGeneration").alias("type")).alias("object"),
            F.struct(
                F.array("userid").alias("userIds"),
                F.lit("issue-certificate").alias("action"),
                F.lit(1).alias("iteration"),
                F.col("batchid").alias("batchId"),
                F.lit(False).alias("reIssue"),
                F.col("courseid").alias("courseId"),
            ).alias("edata"),
        )
    )
    return j.select(*KEY, object_id.alias("object_id"), F.lit("issue-certificate").alias("action"), message.alias("message"))


def missing_certificate_requests(spark: SparkSession, root: str) -> DataFrame:
    """One issue-certificate request per completed enrolment whose batch has an SVG template and who has no certificate."""
    e, b, _, _ = _tables(spark, root)
    return certificate_requests(e, b)


def _metric_rows(prefix: str, one_row: DataFrame) -> DataFrame:
    return one_row.select(
        F.inline(F.array(*[F.struct(F.lit(prefix + c).alias("metric"), F.col(c).cast("long").alias("value")) for c in AUDIT_COLUMNS]))
    )


def repair_patches(enrolments: DataFrame, batches: DataFrame, leaves: DataFrame, consumption: DataFrame) -> list[DataFrame]:
    """The patches for progress, completion and enrolment date, in this order.

    They feed several branches (counts, the patched table, audits), so they are
    computed once and checkpointed to the shared folder.
    """
    checkpoint_dir(enrolments.sparkSession)
    rows = progress(enrolments, leaves).checkpoint(eager=True)
    return [
        rows.filter("status_map_changed").select(*KEY, "contentstatus"),
        completion_patch(rows, consumption, batches).checkpoint(eager=True),
        enrol_date_patch(enrolments, consumption, batches).checkpoint(eager=True),
    ]


def reconcile(enrolments: DataFrame, batches: DataFrame, leaves: DataFrame, patches: list[DataFrame],
              as_of=config.DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Audit, apply the patches of ``repair_patches`` and audit again.

    Returns (metric rows, patched enrolment table, certificate requests).
    Certificate requests see the completions backfilled by this run.
    """
    patched = patch_rows(enrolments, patches, KEY)
    # enrolment dates don't matter to certificates, so the requests can be read off the finished table
    requests = certificate_requests(patched, batches, as_of)
    counts = zip(["status_maps_updated", "completions_backfilled", "enrol_dates_backfilled", "certificate_requests"], [*patches, requests], strict=True)
    count_rows = [df.agg(F.lit(name).alias("metric"), F.count("*").alias("value")) for name, df in counts]
    metrics = reduce(
        DataFrame.unionByName,
        [_metric_rows("before_", audit(enrolments, batches, leaves)), *count_rows,
         _metric_rows("after_", audit(patched, batches, leaves))],
    )
    return metrics, patched, requests


def enrolment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The reconciliation job's counts: audit before, repairs applied, audit after."""
    e, b, lv, c = _tables(spark, root)
    checkpoint_dir(spark)
    # the course leaves are parsed from JSON once and reused by every audit
    lv = lv.checkpoint(eager=True)
    return reconcile(e, b, lv, repair_patches(e, b, lv, c))[0]


def enrolment_reconciliation_patched_table(spark: SparkSession, root: str) -> DataFrame:
    """The whole enrolment table with progress, completion and enrolment-date repairs applied."""
    e, b, lv, c = _tables(spark, root)
    return patch_rows(e, repair_patches(e, b, lv, c), KEY)


def run_enrolment_reconciliation(spark: SparkSession, root: str, out_path: str, dry_run: bool = True,
                                 publish_options: dict | None = None) -> DataFrame:
    """Run the reconciliation, write its results and return its counts.

    A dry run writes the whole patched enrolment table under ``out_path``.
    Otherwise the table kept there, stored by batch, gets the repaired rows, and
    only the files of their batches are written anew; the first run creates it.
    Certificate requests are published, or written to files on a dry run.
    """
    e, b, lv, c = _tables(spark, root)
    patches = repair_patches(e, b, lv, c)
    metrics, patched, requests = reconcile(e, b, lv, patches)
    table = f"{out_path}/user_enrolments"
    if dry_run:
        patched.write.mode("overwrite").parquet(table)
    elif is_complete(spark, table):
        repaired = reduce(DataFrame.union, [p.select(*KEY) for p in patches])
        merge_partitions(spark, table, patched.join(repaired, KEY, "left_semi"), KEY, "batchid")
    else:
        append_history(patched, table, "batchid")
    if dry_run or not publish_options:
        publish_events(requests, F.col("message"), fmt="text", path=f"{out_path}/certificate_requests")
    else:
        publish_events(requests, F.col("message"), fmt="kafka", options=publish_options)
    return metrics


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named as the tables) stating what the
# audit jobs above return; the tests compare each job with its SQL.

ENROLMENTS_MISSING_DATES_SQL = """
SELECT DISTINCT ON (userid, courseid, batchid) userid, courseid, batchid, status FROM user_enrolments
WHERE enrolled_date IS NULL AND (enrolleddate IS NULL OR trim(enrolleddate) = '')
"""

COURSE_LEAF_NODES_SQL = """
WITH h AS (SELECT identifier, CAST(hierarchy AS JSON) AS j FROM content_hierarchy WHERE json_valid(hierarchy))
SELECT identifier AS course_id,
  COALESCE(CAST(json_extract(j, '$.leafNodes') AS VARCHAR[]), CAST([] AS VARCHAR[])) AS leaf_nodes,
  COALESCE(TRY_CAST(TRY_CAST(json_extract_string(j, '$.leafNodesCount') AS DOUBLE) AS INTEGER), 0) AS leaf_nodes_count
FROM h WHERE json_extract_string(j, '$.contentType') = 'Course'
"""

def _audit_sql(enrolments: str) -> str:
    """The five audit counts over an enrolment relation (a table or CTE name)."""
    return f"""
WITH b AS (
  SELECT batchid,
    COALESCE(make_timestamp(epoch_us(start_date)), CAST(try_strptime(startdate, '%Y-%m-%d') AS TIMESTAMP)) AS start_at,
    COALESCE(make_timestamp(epoch_us(end_date)), CAST(try_strptime(enddate, '%Y-%m-%d') AS TIMESTAMP)) AS end_at
  FROM course_batch),
lv AS ({COURSE_LEAF_NODES_SQL}),
e AS (
  SELECT courseid, batchid, contentstatus, make_timestamp(epoch_us(completedon)) AS completedon,
    COALESCE(make_timestamp(epoch_us(enrolled_date)),
             make_timestamp(epoch_us(try_strptime(enrolleddate, '%Y-%m-%d %H:%M:%S:%g%z')))) AS enrol_time
  FROM {enrolments}),
j AS (
  SELECT e.*, b.start_at, b.end_at, lv.leaf_nodes, lv.leaf_nodes_count
  FROM e JOIN b USING (batchid) LEFT JOIN lv ON lv.course_id = e.courseid),
p AS (
  SELECT *,
    CASE WHEN contentstatus IS NULL OR leaf_nodes IS NULL THEN contentstatus
         ELSE map_from_entries(list_filter(map_entries(contentstatus), lambda x: list_contains(leaf_nodes, x.key)))
    END AS pruned
  FROM j)
SELECT
  COUNT(*) FILTER (WHERE enrol_time IS NULL) AS missingEnrolmentDate,
  COUNT(*) FILTER (WHERE completedon IS NULL) AS missingCompletionDate,
  COUNT(*) FILTER (WHERE floor(epoch(start_at)) > floor(epoch(enrol_time))) AS batchStartDtGTEnrolmentDt,
  COUNT(*) FILTER (WHERE completedon > CAST(CAST(end_at AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)) AS completionDtGTBatchEndDt,
  COUNT(*) FILTER (WHERE completedon IS NULL AND leaf_nodes_count IS NOT NULL AND cardinality(pruned) > 0
                   AND len(list_filter(map_values(pruned), lambda v: v = 2)) = leaf_nodes_count)
    AS missingCompletionDateCount
FROM p
"""


ENROLMENT_AUDIT_SQL = _audit_sql("user_enrolments")

RECONCILE_PROGRESS_SQL = f"""
WITH lv AS ({COURSE_LEAF_NODES_SQL}),
e AS (
  SELECT DISTINCT ON (userid, courseid, batchid) userid, courseid, batchid, contentstatus
  FROM user_enrolments WHERE completedon IS NULL),
j AS (
  SELECT e.*, lv.leaf_nodes, lv.leaf_nodes_count,
    CASE WHEN contentstatus IS NULL THEN NULL
         ELSE map_from_entries(list_filter(map_entries(contentstatus), lambda x: list_contains(lv.leaf_nodes, x.key)))
    END AS pruned
  FROM e JOIN lv ON lv.course_id = e.courseid)
SELECT userid, courseid, batchid, pruned AS contentstatus,
  COALESCE(cardinality(contentstatus) > cardinality(pruned), false) AS status_map_changed,
  COALESCE(cardinality(pruned) > 0 AND len(list_filter(map_values(pruned), lambda v: v = 2)) = leaf_nodes_count, false)
    AS completed
FROM j
"""

CONSUMPTION_TIME_SQL = """COALESCE(make_timestamp(epoch_us(last_completed_time)),
           make_timestamp(epoch_us(try_strptime(lastcompletedtime, '%Y-%m-%d %H:%M:%S:%g%z'))))"""

BACKFILL_COMPLETIONS_SQL = f"""
WITH p AS ({RECONCILE_PROGRESS_SQL}),
c AS (
  SELECT userid, courseid, batchid, MAX({CONSUMPTION_TIME_SQL}) AS latest
  FROM content_consumption WHERE status = 2 GROUP BY 1, 2, 3),
b AS (
  SELECT DISTINCT ON (batchid) batchid,
    COALESCE(make_timestamp(epoch_us(end_date)), CAST(try_strptime(enddate, '%Y-%m-%d') AS TIMESTAMP)) AS end_at
  FROM course_batch)
SELECT p.userid, p.courseid, p.batchid, 2 AS status,
  date_trunc('second', CASE WHEN b.end_at IS NOT NULL THEN least(b.end_at, c.latest) ELSE c.latest END) AS completedon
FROM p JOIN c USING (userid, courseid, batchid) JOIN b USING (batchid)
WHERE p.completed AND c.latest IS NOT NULL
"""

BACKFILL_ENROL_DATES_SQL = f"""
WITH m AS (
  SELECT DISTINCT ON (userid, courseid, batchid) userid, courseid, batchid, active FROM user_enrolments
  WHERE COALESCE(make_timestamp(epoch_us(enrolled_date)),
                 make_timestamp(epoch_us(try_strptime(enrolleddate, '%Y-%m-%d %H:%M:%S:%g%z')))) IS NULL),
f AS (SELECT userid, courseid, batchid, MIN({CONSUMPTION_TIME_SQL}) AS first FROM content_consumption GROUP BY 1, 2, 3),
b AS (
  SELECT DISTINCT ON (batchid) batchid,
    COALESCE(make_timestamp(epoch_us(start_date)), CAST(try_strptime(startdate, '%Y-%m-%d') AS TIMESTAMP)) AS start_at
  FROM course_batch)
SELECT m.userid, m.courseid, m.batchid,
  date_trunc('second', CASE WHEN b.batchid IS NOT NULL THEN greatest(b.start_at, f.first) END) AS enrolled_date,
  COALESCE(m.active, true) AS active
FROM m LEFT JOIN f USING (userid, courseid, batchid) LEFT JOIN b USING (batchid)
"""

MISSING_CERTIFICATE_KEYS_SQL = """
  SELECT e.userid, e.courseid, e.batchid FROM {enrolments} e JOIN course_batch b ON b.batchid = e.batchid
  WHERE e.completedon IS NOT NULL AND COALESCE(contains(lower(CAST(to_json(b.cert_templates) AS VARCHAR)), '.svg'), false)
    AND (e.certificates IS NULL OR len(e.certificates) = 0)
    AND (e.issued_certificates IS NULL OR len(e.issued_certificates) = 0)
"""

ENROLMENT_RECONCILIATION_SQL = f"""
WITH prog AS ({RECONCILE_PROGRESS_SQL}),
comp AS ({BACKFILL_COMPLETIONS_SQL}),
dates AS ({BACKFILL_ENROL_DATES_SQL}),
after_completion AS (
  SELECT e.* REPLACE (
      CASE WHEN p.status_map_changed THEN p.contentstatus ELSE e.contentstatus END AS contentstatus,
      CASE WHEN c.userid IS NOT NULL THEN c.status ELSE e.status END AS status,
      CASE WHEN c.userid IS NOT NULL THEN c.completedon ELSE e.completedon END AS completedon)
  FROM user_enrolments e
  LEFT JOIN prog p ON p.userid = e.userid AND p.courseid = e.courseid AND p.batchid = e.batchid
  LEFT JOIN comp c ON c.userid = e.userid AND c.courseid = e.courseid AND c.batchid = e.batchid),
patched AS (
  SELECT a.* REPLACE (
      CASE WHEN d.userid IS NOT NULL THEN d.enrolled_date ELSE a.enrolled_date END AS enrolled_date,
      CASE WHEN d.userid IS NOT NULL THEN d.active ELSE a.active END AS active)
  FROM after_completion a
  LEFT JOIN dates d ON d.userid = a.userid AND d.courseid = a.courseid AND d.batchid = a.batchid),
before_audit AS ({_audit_sql("user_enrolments")}),
after_audit AS ({_audit_sql("patched")}),
requests AS ({MISSING_CERTIFICATE_KEYS_SQL.format(enrolments="after_completion")})
SELECT 'before_' || metric AS metric, CAST(value AS BIGINT) AS value
FROM (UNPIVOT before_audit ON COLUMNS(*) INTO NAME metric VALUE value)
UNION ALL SELECT 'status_maps_updated', (SELECT COUNT(*) FROM prog WHERE status_map_changed)
UNION ALL SELECT 'completions_backfilled', (SELECT COUNT(*) FROM comp)
UNION ALL SELECT 'certificate_requests', (SELECT COUNT(*) FROM requests)
UNION ALL SELECT 'enrol_dates_backfilled', (SELECT COUNT(*) FROM dates)
UNION ALL
SELECT 'after_' || metric, CAST(value AS BIGINT) FROM (UNPIVOT after_audit ON COLUMNS(*) INTO NAME metric VALUE value)
"""
