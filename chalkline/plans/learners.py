"""What each learner has reached, exported for the people who run a course batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import utc_date_of_ts
from chalkline.plans.assessments import best_scores
from chalkline.plans.enrolments import COURSE_LEAF_NODES_SQL, course_leaf_nodes, enrol_time
from chalkline.sources.sinks import write_single_file
from chalkline.sources.tables import read_table


def day_first(time: Column) -> Column:
    """The UTC date of a time as ``dd-MM-yyyy``, empty when there is none."""
    return F.coalesce(F.date_format(utc_date_of_ts(time), "dd-MM-yyyy"), F.lit(""))


def percent_done(status_map: str, leaves: str) -> Column:
    """Percent of a course's contents that a status map marks as done, rounded down; null for a course without contents."""
    contents = F.array_distinct(F.array_compact(leaves))
    done = F.coalesce(F.map_keys(F.map_filter(status_map, lambda k, v: v == 2)), F.array().cast("array<string>"))
    return F.when(F.size(contents) > 0, F.floor(100 * F.size(F.array_intersect(contents, done)) / F.size(contents)).cast("int"))


def learner_progress_export(spark: SparkSession, root: str, batch_ids: list[str] | None = None) -> DataFrame:
    """Per enrolment that isn't inactive: dates, progress, assessment scores and whether a certificate was issued."""
    enrolments = read_table(spark, root, "user_enrolments").filter(F.coalesce("active", F.lit(True)))
    if batch_ids is not None:
        enrolments = enrolments.filter(F.col("batchid").isin(batch_ids))
    courses = read_table(spark, root, "catalogue").select(F.col("identifier").alias("courseid"), F.col("name").alias("course_name"))
    batches = read_table(spark, root, "course_batch").select("courseid", "batchid", F.col("name").alias("batch_name")).dropDuplicates(["courseid", "batchid"])
    leaves = course_leaf_nodes(spark, root).select(F.col("course_id").alias("courseid"), "leaf_nodes")
    context = F.concat(F.lit("cb:"), "batchid")
    scores = best_scores(spark, root, batch_ids).groupBy(F.col("user_id").alias("userid"), F.col("course_id").alias("courseid"), "context_id").agg(
        F.count("*").alias("assessments"), F.sum("best_score").alias("score"), F.sum("total_max_score").alias("max_score"))
    certified = F.exists("issued_certificates", lambda c: F.coalesce(c["identifier"], F.lit("")) != "")
    return (
        enrolments.withColumn("context_id", context)
        .join(courses, "courseid", "left").join(batches, ["courseid", "batchid"], "left").join(leaves, "courseid", "left")
        .join(scores, ["userid", "courseid", "context_id"], "left")
        .select("batchid", "courseid", "userid", "course_name", "batch_name",
                day_first(enrol_time()).alias("enrolled_on"), day_first(F.col("completedon")).alias("completed_on"),
                percent_done("contentstatus", "leaf_nodes").alias("progress"),
                F.coalesce("assessments", F.lit(0)).alias("assessments"), "score", "max_score",
                F.when(certified, "Y").otherwise("N").alias("certificate"))
    )


def run_learner_progress_export(spark: SparkSession, root: str, path: str, batch_ids: list[str] | None = None) -> None:
    """Write one CSV file with a header line for each course batch, its learners in order."""
    write_single_file(learner_progress_export(spark, root, batch_ids), path, order_by=["courseid", "batchid", "userid"], per=["courseid", "batchid"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named as the tables) stating what the
# export above returns; the tests compare it with its SQL.

LEARNER_PROGRESS_EXPORT_SQL = f"""
WITH lv AS ({COURSE_LEAF_NODES_SQL}),
l AS (SELECT course_id, list_distinct(list_filter(leaf_nodes, lambda x: x IS NOT NULL)) AS contents FROM lv),
b AS (SELECT user_id, course_id, batch_id, content_id, MAX(total_score) AS best_score,
        arg_max({{'m': total_max_score}}, {{'s': COALESCE(total_score, -1), 'm': COALESCE(total_max_score, -1)}})['m'] AS top FROM assessment_aggregator GROUP BY 1, 2, 3, 4),
s AS (SELECT user_id, course_id, batch_id, COUNT(*) AS assessments, SUM(best_score) AS score, SUM(top) AS max_score FROM b GROUP BY 1, 2, 3),
n AS (SELECT DISTINCT ON (courseid, batchid) courseid, batchid, name FROM course_batch),
e AS (SELECT *, COALESCE(enrolled_date, try_strptime(enrolleddate, '%Y-%m-%d %H:%M:%S:%g%z')) AS enrolled FROM user_enrolments WHERE active IS NOT FALSE)
SELECT e.batchid, e.courseid, e.userid, c.name AS course_name, n.name AS batch_name,
  COALESCE(strftime(enrolled, '%d-%m-%Y'), '') AS enrolled_on, COALESCE(strftime(completedon, '%d-%m-%Y'), '') AS completed_on,
  CASE WHEN len(contents) > 0 THEN CAST(floor(100 * COALESCE(len(list_filter(contents, lambda x: contentstatus[x] = 2)), 0) / len(contents)) AS INTEGER) END AS progress,
  COALESCE(assessments, 0) AS assessments, score, max_score,
  CASE WHEN len(list_filter(issued_certificates, lambda x: x['identifier'] <> '')) > 0 THEN 'Y' ELSE 'N' END AS certificate
FROM e LEFT JOIN catalogue c ON c.identifier = e.courseid
  LEFT JOIN n ON n.courseid = e.courseid AND n.batchid = e.batchid LEFT JOIN l ON l.course_id = e.courseid
  LEFT JOIN s ON s.user_id = e.userid AND s.course_id = e.courseid AND s.batch_id = e.batchid
"""
