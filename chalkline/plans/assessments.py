"""Self-assessment repairs: rebuilding attempts from raw events for replay,
finding attempts whose answers do not match the question count, the
correction job's summary and side outputs, and best-score migration into
course activity aggregates.

Attempt-level groups are keyed by (content, course, user, attempt, batch),
so a group holds one learner's attempt and stays small however large the
tables grow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline import config
from chalkline.functions.maps import append_new_by_id, merge_entries
from chalkline.functions.text import pick_tagged
from chalkline.operators.windows import first_arrivals
from chalkline.plans.telemetry import load_telemetry
from chalkline.sources.sinks import delete_keys, publish_events, upsert
from chalkline.sources.tables import read_table

ATTEMPT_KEY = ["course_id", "batch_id", "content_id", "attempt_id", "user_id"]
DEFAULT_RUN_MS = 1707091200000  # 2024-02-05T00:00:00Z, the default run time of replay messages


def _batch_filter(col: str, batch_ids) -> Column:
    return F.col(col).isin(list(batch_ids)) if batch_ids else F.lit(True)


def self_assess_content(catalogue: DataFrame) -> DataFrame:
    return catalogue.filter(F.col("contentType") == "SelfAssess").select(F.col("identifier").alias("content_id"))


# ---------------------------------------------------------------- replay ----

def attempt_groups(telemetry: DataFrame, catalogue: DataFrame, enrolments: DataFrame, batch_ids=None) -> DataFrame:
    """ASSESS events of self-assessment content grouped per (content, course, user, attempt, enrolled batch).

    Each event joins every active, dated enrolment of its (course, user), so
    it is replayed into each such batch. The group keeps the event structs
    (``event_structs``) for message building.
    """
    ev = first_arrivals(telemetry.filter(F.col("eid") == "ASSESS"))
    ev = ev.join(self_assess_content(catalogue), ev["object"]["id"] == F.col("content_id"), "left_semi")
    event_struct = F.struct(*[F.col(c) for c in telemetry.columns])
    ev = ev.select(
        F.col("object.id").alias("contentId"),
        F.col("object.rollup.l1").alias("courseId"),
        F.when(F.col("actor.type") == "User", F.col("actor.id")).otherwise(F.lit("")).alias("userId"),
        pick_tagged(F.col("context.cdata"), "AttemptId").alias("attempt"),
        event_struct.alias("event"),
    )
    enrolled = enrolments.filter(
        F.coalesce(F.col("active"), F.lit(False))
        & (F.col("enrolled_date").isNotNull() | F.col("enrolleddate").isNotNull())
        & _batch_filter("batchid", batch_ids)
    ).select(F.col("courseid").alias("courseId"), F.col("userid").alias("userId"), F.col("batchid").alias("batchId")).distinct()
    j = ev.join(enrolled, on=["courseId", "userId"], how="inner")
    g = j.groupBy("contentId", "courseId", "userId", "attempt", "batchId").agg(
        F.collect_list("event").alias("event_structs")
    )
    attempt_id = F.when(F.col("attempt") == "", F.md5(F.concat("contentId", "courseId", "userId", "batchId"))).otherwise(
        F.col("attempt")
    )
    return g.withColumn("attemptId", attempt_id).drop("attempt")


def rebuilt_attempts(groups: DataFrame, run_ms: int = DEFAULT_RUN_MS) -> DataFrame:
    return groups.select(
        F.lit(run_ms).cast("long").alias("assessmentTs"),
        "batchId", "courseId", "userId", "attemptId", "contentId",
        F.size("event_structs").cast("long").alias("event_count"),
        F.transform("event_structs", lambda e: F.to_json(e)).alias("events"),
    )


def replay_message(groups: DataFrame, run_ms: int = DEFAULT_RUN_MS) -> Column:
    """Compact JSON message of an attempt (null fields omitted; events as objects)."""
    return F.to_json(
        F.struct(
            F.lit(run_ms).cast("long").alias("assessmentTs"),
            "batchId", "courseId", "userId", "attemptId", "contentId",
            F.col("event_structs").alias("events"),
        )
    )


def _replay_inputs(spark: SparkSession, root: str, batch_ids=None) -> DataFrame:
    return attempt_groups(
        load_telemetry(spark, root), read_table(spark, root, "catalogue"),
        read_table(spark, root, "user_enrolments"), batch_ids,
    )


def rebuild_assessment_attempts(spark: SparkSession, root: str, batch_ids=None, run_ms: int = DEFAULT_RUN_MS) -> DataFrame:
    """Rebuild self-assessment attempts from raw ASSESS events, one message per content, course, user, attempt and batch."""
    return rebuilt_attempts(_replay_inputs(spark, root, batch_ids), run_ms)


def split_oversized(groups: DataFrame, max_bytes: int = config.MAX_MESSAGE_BYTES, run_ms: int = DEFAULT_RUN_MS):
    """(publishable messages, oversized messages): a message is oversized when its UTF-8 size is strictly above ``max_bytes``."""
    m = groups.select("batchId", "courseId", "userId", "attemptId", "contentId",
                      replay_message(groups, run_ms).alias("value"))
    m = m.withColumn("size", F.octet_length("value").cast("long"))
    return m.filter(F.col("size") <= max_bytes), m.filter(F.col("size") > max_bytes)


def oversized_messages(spark: SparkSession, root: str, max_bytes: int = config.MAX_MESSAGE_BYTES) -> DataFrame:
    """The rebuilt attempt messages whose JSON is strictly larger than the message size limit."""
    _, big = split_oversized(_replay_inputs(spark, root), max_bytes)
    return big.select("batchId", "courseId", "userId", "attemptId", "contentId", "size")


def run_attempt_replay(spark: SparkSession, root: str, out_path: str, dry_run: bool = True,
                       publish_options: dict | None = None, max_bytes: int = config.MAX_MESSAGE_BYTES) -> None:
    """Divert oversized messages to ``out_path/oversized`` and publish the rest (files on a dry run)."""
    ok, big = split_oversized(_replay_inputs(spark, root), max_bytes)
    big.write.mode("overwrite").parquet(f"{out_path}/oversized")
    if dry_run or not publish_options:
        publish_events(ok, F.col("value"), fmt="text", path=f"{out_path}/messages")
    else:
        publish_events(ok, F.col("value"), fmt="kafka", options=publish_options)


# ------------------------------------------------------- score correction ----

def attempt_question_counts(aggregator: DataFrame, batch_ids=None) -> DataFrame:
    """Per attempt: the number of non-null question ids over all its rows (a null list adds 0)."""
    answered = F.coalesce(F.size(F.filter("question", lambda q: q["id"].isNotNull())), F.lit(0))
    a = aggregator.filter(_batch_filter("batch_id", batch_ids))
    return a.groupBy(*ATTEMPT_KEY).agg(F.sum(F.when(F.col("question").isNull(), 0).otherwise(answered)).cast("long").alias("total_question"))


def checked_catalogue(attempts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Attempts with their content's type and question total; an unknown content id fails the job."""
    cat = catalogue.select(F.col("identifier").alias("content_id"), "contentType", "totalQuestions",
                           F.lit(True).alias("__known"))
    j = attempts.join(cat, on="content_id", how="left")
    checked_type = F.when(
        F.col("__known").isNull(), F.raise_error(F.concat(F.lit("content not in catalogue: "), F.col("content_id")))
    ).otherwise(F.col("contentType"))
    return j.withColumn("contentType", checked_type).drop("__known")


def find_invalid(aggregator: DataFrame, catalogue: DataFrame, batch_ids=None) -> DataFrame:
    counts = checked_catalogue(attempt_question_counts(aggregator, batch_ids), catalogue)
    expected = F.coalesce(F.col("totalQuestions"), F.lit(0))
    return counts.filter((F.col("contentType") == "SelfAssess") & (F.col("total_question") != expected)).select(
        *ATTEMPT_KEY, "total_question", expected.cast("int").alias("expected")
    )


def invalid_attempts(spark: SparkSession, root: str, batch_ids=None) -> DataFrame:
    """Self-assessment attempts whose number of answered question ids differs from the content's total questions."""
    return find_invalid(read_table(spark, root, "assessment_aggregator"), read_table(spark, root, "catalogue"), batch_ids)


def correction_summary(aggregator: DataFrame, catalogue: DataFrame, invalid: DataFrame, batch_ids=None) -> DataFrame:
    pairs = aggregator.filter(_batch_filter("batch_id", batch_ids)).select("batch_id", "content_id").distinct()
    per = invalid.groupBy("batch_id", "content_id").agg(
        F.count("*").alias("invalidRecords"), F.count_distinct("user_id").alias("totalAffectedUsers")
    )
    cat = catalogue.select(F.col("identifier").alias("content_id"), "contentType", "totalQuestions")
    j = pairs.join(per, on=["batch_id", "content_id"], how="left").join(cat, on="content_id", how="left")
    self_assess = F.col("contentType") == "SelfAssess"
    return j.select(
        F.col("batch_id").alias("batchId"),
        F.col("content_id").alias("contentId"),
        F.when(self_assess, F.coalesce("invalidRecords", F.lit(0))).otherwise(0).cast("long").alias("invalidRecords"),
        F.when(self_assess, F.coalesce("totalAffectedUsers", F.lit(0))).otherwise(0).cast("long").alias("totalAffectedUsers"),
        F.coalesce("totalQuestions", F.lit(0)).cast("int").alias("contentTotalQuestions"),
    )


def assessment_correction_summary(spark: SparkSession, root: str, batch_ids=None) -> DataFrame:
    """The score-correction job's summary: per batch and content, invalid attempts, affected users and expected questions."""
    agg = read_table(spark, root, "assessment_aggregator")
    cat = read_table(spark, root, "catalogue")
    return correction_summary(agg, cat, find_invalid(agg, cat, batch_ids), batch_ids)


def revocations(invalid: DataFrame, enrolments: DataFrame) -> DataFrame:
    affected = invalid.select(
        "content_id", F.col("course_id").alias("courseid"), F.col("batch_id").alias("batchid"), F.col("user_id").alias("userid")
    ).distinct()
    e = enrolments.select("userid", "courseid", "batchid", "issued_certificates")
    j = affected.join(e, on=["userid", "courseid", "batchid"], how="inner")
    ids = j.select("content_id", "courseid", "batchid", "userid",
                   F.explode("issued_certificates").alias("cert")).select(
        "content_id", "courseid", "batchid", "userid", F.col("cert")["identifier"].alias("certificate_id")
    )
    return ids.filter(F.col("certificate_id").isNotNull() & (F.col("certificate_id") != "")).distinct()


def certificates_to_revoke(spark: SparkSession, root: str, batch_ids=None) -> DataFrame:
    """The issued certificate ids of enrolments affected by invalid assessment attempts."""
    inv = find_invalid(read_table(spark, root, "assessment_aggregator"), read_table(spark, root, "catalogue"), batch_ids)
    return revocations(inv, read_table(spark, root, "user_enrolments"))


def rescores(invalid: DataFrame, as_of_ms: int = DEFAULT_RUN_MS) -> DataFrame:
    return invalid.select(
        F.lit(as_of_ms).cast("long").alias("assessmentTs"),
        F.col("batch_id").alias("batchId"),
        F.col("course_id").alias("courseId"),
        F.col("user_id").alias("userId"),
        F.col("content_id").alias("contentId"),
    ).distinct()


def rescore_requests(spark: SparkSession, root: str, as_of_ms: int = DEFAULT_RUN_MS, batch_ids=None) -> DataFrame:
    """One rescoring request per user, batch, course and content affected by invalid attempts (each row's own course)."""
    inv = find_invalid(read_table(spark, root, "assessment_aggregator"), read_table(spark, root, "catalogue"), batch_ids)
    return rescores(inv, as_of_ms)


def purge_invalid_attempts(spark: SparkSession, root: str, batch_ids=None) -> DataFrame:
    """The attempt table without its invalid attempts (all other rows kept, repeats included)."""
    agg = read_table(spark, root, "assessment_aggregator")
    inv = find_invalid(agg, read_table(spark, root, "catalogue"), batch_ids)
    kept, _ = delete_keys(agg, inv, ATTEMPT_KEY)
    return kept.select("user_id", "course_id", "batch_id", "content_id", "attempt_id", "last_attempted_on",
                       "total_score", "total_max_score")


def run_score_correction(spark: SparkSession, root: str, out_path: str, dry_run: bool = True, batch_ids=None,
                         as_of_ms: int = DEFAULT_RUN_MS) -> DataFrame:
    """The score-correction job: summary, removed keys, rescore requests and certificates to revoke.

    Removed keys are always kept under ``out_path/removed_keys``; the purged
    attempt table is written (as a new snapshot under ``out_path``) only when
    not a dry run.
    """
    agg = read_table(spark, root, "assessment_aggregator")
    cat = read_table(spark, root, "catalogue")
    inv = find_invalid(agg, cat, batch_ids)
    kept, removed = delete_keys(agg, inv, ATTEMPT_KEY)
    removed.write.mode("overwrite").parquet(f"{out_path}/removed_keys")
    if not dry_run:
        kept.write.mode("overwrite").parquet(f"{out_path}/assessment_aggregator")
    publish_events(rescores(inv, as_of_ms), fmt="text", path=f"{out_path}/rescore_requests")
    revocations(inv, read_table(spark, root, "user_enrolments")).write.mode("overwrite").option("header", True).csv(
        f"{out_path}/certificates_to_revoke"
    )
    return correction_summary(agg, cat, inv, batch_ids)


# --------------------------------------------------------- score migration ----

def best_score_rows(aggregator: DataFrame, batch_ids=None, metrics_type: str = "attempt_metrics") -> DataFrame:
    """Per user, batch, course and content: best score, its maximum, attempt count and one JSON detail per attempt."""
    a = aggregator.filter(_batch_filter("batch_id", batch_ids))
    detail = F.to_json(
        F.struct(
            F.col("total_max_score").alias("max_score"),
            F.col("total_score").alias("score"),
            F.lit(metrics_type).alias("type"),
            "attempt_id",
            "content_id",
            F.unix_seconds("last_attempted_on").alias("attempted_on"),
        )
    )
    g = a.groupBy("user_id", "batch_id", "course_id", "content_id").agg(
        F.max("total_score").alias("best_score"),
        F.max_by("total_max_score", F.struct("total_score", "total_max_score")).alias("total_max_score"),
        F.count("attempt_id").alias("attempts_count"),
        F.array_sort(F.collect_list(detail)).alias("agg_details"),
    )
    return g.select("user_id", "course_id", F.concat(F.lit("cb:"), "batch_id").alias("context_id"), "content_id",
                    "best_score", "total_max_score", "attempts_count", "agg_details")


def best_scores(spark: SparkSession, root: str, batch_ids=None, metrics_type: str = "attempt_metrics") -> DataFrame:
    """Per user, batch, course and content: best score, its maximum, attempt count and one detail per attempt."""
    return best_score_rows(read_table(spark, root, "assessment_aggregator"), batch_ids, metrics_type)


ACTIVITY_KEY = ["activity_type", "user_id", "context_id", "activity_id"]


def course_activities(enrolments: DataFrame) -> DataFrame:
    """Course activity rows as stored for enrolments: a ``completedCount`` aggregate and nothing else."""
    done = F.coalesce(F.size(F.map_filter("contentstatus", lambda k, v: v == 2)), F.lit(0))
    return enrolments.select(
        F.lit("Course").alias("activity_type"),
        F.col("courseid").alias("activity_id"),
        F.col("userid").alias("user_id"),
        F.concat(F.lit("cb:"), "batchid").alias("context_id"),
        F.create_map(F.lit("completedCount"), done).alias("agg"),
        F.lit(None).cast("map<string,double>").alias("aggregates"),
        F.lit(None).cast("map<string,timestamp>").alias("agg_last_updated"),
        F.lit(None).cast("array<string>").alias("agg_details"),
    ).dropDuplicates(ACTIVITY_KEY)


def merge_scores(activities: DataFrame, best: DataFrame, force_merge: bool = True,
                 run_time: dt.datetime | None = None) -> DataFrame:
    """Fold best scores into activity aggregates, once per activity.

    Best-score rows are first reduced to one row per activity (entries and
    details of all its contents), so one join updates each activity once:
    ``agg`` (as doubles), then existing ``aggregates``, then the new
    ``score:``, ``max_score:`` and ``attempts_count:`` entries, later entries
    winning. Details are replaced (``force_merge``) or extended with attempts
    not yet present. Existing update times are kept; new keys get ``run_time``.
    """
    run_time = run_time or dt.datetime(2024, 2, 5, tzinfo=dt.timezone.utc)
    entries = F.array(
        F.struct(F.concat(F.lit("score:"), "content_id").alias("key"), F.col("best_score").cast("double").alias("value")),
        F.struct(F.concat(F.lit("max_score:"), "content_id").alias("key"), F.col("total_max_score").cast("double").alias("value")),
        F.struct(F.concat(F.lit("attempts_count:"), "content_id").alias("key"), F.col("attempts_count").cast("double").alias("value")),
    )
    per_activity = best.groupBy(
        F.col("course_id").alias("activity_id"), "user_id", "context_id"
    ).agg(
        F.flatten(F.collect_list(entries)).alias("new_entries"),
        F.flatten(F.collect_list("agg_details")).alias("new_details"),
    )
    j = activities.join(per_activity, on=["activity_id", "user_id", "context_id"], how="inner")
    agg_entries = F.coalesce(F.map_entries(F.transform_values("agg", lambda k, v: v.cast("double"))), F.array())
    old_entries = F.coalesce(F.map_entries("aggregates"), F.array())
    j = j.withColumn("aggregates", merge_entries(F.concat(agg_entries, old_entries, F.col("new_entries"))))
    last_updated = F.map_zip_with(
        "aggregates", F.coalesce(F.col("agg_last_updated"), F.create_map().cast("map<string,timestamp>")),
        lambda k, new, old: F.coalesce(old, F.lit(run_time)),
    )
    details = F.col("new_details") if force_merge else append_new_by_id("agg_details", "new_details")
    return j.select(
        "activity_type", "user_id", "context_id", "activity_id",
        "aggregates",
        last_updated.alias("agg_last_updated"),
        details.alias("agg_details"),
    )


def migrate_scores(spark: SparkSession, root: str, batch_ids=None, force_merge: bool = True) -> DataFrame:
    """Fold best scores into course activity aggregates per user and batch, merging once per activity."""
    acts = course_activities(read_table(spark, root, "user_enrolments"))
    best = best_score_rows(read_table(spark, root, "assessment_aggregator"), batch_ids)
    return merge_scores(acts, best, force_merge)


def user_activity_merge(spark: SparkSession, root: str, batch_ids=None, metrics_type: str = "attempt_metrics",
                        run_time: dt.datetime | None = None) -> DataFrame:
    """Stored activities with the best scores of their contents merged in; activities without a score are left out.

    Stored attempt details and update times stay; attempts that no detail names are added, and new
    score entries get ``run_time``. A second run on the merged table changes nothing.
    """
    stored = read_table(spark, root, "user_activity_agg")
    best = best_score_rows(read_table(spark, root, "assessment_aggregator"), batch_ids, metrics_type)
    scores = {"score:": "best_score", "max_score:": "total_max_score", "attempts_count:": "attempts_count"}
    entries = F.array(*(F.struct(F.concat(F.lit(prefix), "content_id").alias("key"), F.col(c).cast("double").alias("value"))
                        for prefix, c in scores.items()))
    per_activity = best.groupBy(F.col("course_id").alias("activity_id"), "user_id", "context_id").agg(
        F.filter(F.flatten(F.collect_list(entries)), lambda e: e["value"].isNotNull()).alias("new_entries"),
        F.flatten(F.collect_list("agg_details")).alias("new_details"))
    times = F.coalesce("agg_last_updated", F.create_map().cast("map<string,timestamp>"))
    counts = F.coalesce(F.map_entries(F.transform_values("agg", lambda k, v: v.cast("double"))), F.array())
    kept = F.filter(F.concat(counts, F.coalesce(F.map_entries("aggregates"), F.array())), lambda e: e["value"].isNotNull())
    added = F.array_except(F.transform("new_entries", lambda e: e["key"]), F.map_keys(times))
    now = F.lit(run_time or dt.datetime(2024, 2, 5, tzinfo=dt.timezone.utc))
    return stored.join(per_activity, ["activity_id", "user_id", "context_id"]).select(
        *ACTIVITY_KEY,
        merge_entries(F.concat(kept, "new_entries")).alias("aggregates"),
        F.map_concat(times, F.map_from_arrays(added, F.transform(added, lambda k: now))).alias("agg_last_updated"),
        append_new_by_id("agg_details", "new_details").alias("agg_details"))


def run_activity_merge(spark: SparkSession, root: str, out_path: str, batch_ids=None) -> DataFrame:
    """Write the activity table with the merged rows upserted as a new copy, and return it."""
    upsert(read_table(spark, root, "user_activity_agg"), user_activity_merge(spark, root, batch_ids), ACTIVITY_KEY).write.parquet(out_path)
    return spark.read.parquet(out_path)



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named as the tables) stating what the
# correction jobs above return; the tests compare each job with its SQL.

INVALID_ATTEMPTS_SQL = """
WITH a AS (
  SELECT course_id, batch_id, content_id, attempt_id, user_id,
    SUM(COALESCE(len(list_filter(question, lambda q: q.id IS NOT NULL)), 0)) AS total_question
  FROM assessment_aggregator GROUP BY 1, 2, 3, 4, 5)
SELECT a.course_id, a.batch_id, a.content_id, a.attempt_id, a.user_id, CAST(a.total_question AS BIGINT) AS total_question,
  CAST(COALESCE(c.totalQuestions, 0) AS INTEGER) AS expected
FROM a JOIN catalogue c ON c.identifier = a.content_id
WHERE c.contentType = 'SelfAssess' AND a.total_question <> COALESCE(c.totalQuestions, 0)
"""

RESCORE_REQUESTS_SQL = f"""
SELECT DISTINCT CAST(1707091200000 AS BIGINT) AS assessmentTs, batch_id AS batchId, course_id AS courseId,
  user_id AS userId, content_id AS contentId
FROM ({INVALID_ATTEMPTS_SQL})
"""

PURGE_INVALID_ATTEMPTS_SQL = f"""
SELECT user_id, course_id, batch_id, content_id, attempt_id, last_attempted_on, total_score, total_max_score
FROM assessment_aggregator a
WHERE NOT EXISTS (
  SELECT 1 FROM ({INVALID_ATTEMPTS_SQL}) i
  WHERE i.course_id = a.course_id AND i.batch_id = a.batch_id AND i.content_id = a.content_id
    AND i.attempt_id = a.attempt_id AND i.user_id = a.user_id)
"""

CERTIFICATES_TO_REVOKE_SQL = f"""
WITH i AS (SELECT DISTINCT content_id, course_id, batch_id, user_id FROM ({INVALID_ATTEMPTS_SQL})),
c AS (
  SELECT i.content_id, e.courseid, e.batchid, e.userid, unnest(e.issued_certificates)['identifier'] AS certificate_id
  FROM i JOIN user_enrolments e ON e.userid = i.user_id AND e.courseid = i.course_id AND e.batchid = i.batch_id)
SELECT DISTINCT content_id, courseid, batchid, userid, certificate_id FROM c
WHERE certificate_id IS NOT NULL AND certificate_id <> ''
"""

ASSESSMENT_CORRECTION_SUMMARY_SQL = f"""
WITH p AS (SELECT DISTINCT batch_id, content_id FROM assessment_aggregator),
i AS (
  SELECT batch_id, content_id, COUNT(*) AS n, COUNT(DISTINCT user_id) AS u
  FROM ({INVALID_ATTEMPTS_SQL}) GROUP BY 1, 2)
SELECT p.batch_id AS batchId, p.content_id AS contentId,
  CAST(CASE WHEN c.contentType = 'SelfAssess' THEN COALESCE(i.n, 0) ELSE 0 END AS BIGINT) AS invalidRecords,
  CAST(CASE WHEN c.contentType = 'SelfAssess' THEN COALESCE(i.u, 0) ELSE 0 END AS BIGINT) AS totalAffectedUsers,
  CAST(COALESCE(c.totalQuestions, 0) AS INTEGER) AS contentTotalQuestions
FROM p LEFT JOIN i USING (batch_id, content_id) LEFT JOIN catalogue c ON c.identifier = p.content_id
"""
