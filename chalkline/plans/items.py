"""How well the questions of an assessment work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.maps import merge_entries
from chalkline.sources.tables import read_table

#: Marks that differ by less count as equal: they can't tell learners apart.
LEAST_SPREAD = 1e-9


def marks_of_attempt(questions: str) -> Column:
    """The share of the points reached per question id; of a repeated question the best one."""
    def is_number(value: Column) -> Column:
        return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))

    answers = F.filter(questions, lambda q: q["id"].isNotNull() & is_number(q["score"]) & is_number(q["max_score"]) & (q["max_score"] > 0))
    # sorted by mark, so that the entry that wins on equal keys is the best one
    ranked = F.array_sort(F.transform(answers, lambda q: F.struct((q["score"] / q["max_score"]).alias("value"), q["id"].alias("key"))))
    return merge_entries(F.coalesce(F.transform(ranked, lambda a: F.struct(a["key"].alias("key"), a["value"].alias("value"))),
                                    F.array().cast("array<struct<key: string, value: double>>")))


def analyse_items(attempts: DataFrame) -> DataFrame:
    """Per content and question: answers, difficulty and discrimination.

    Difficulty is the mean mark, so 1 means that everybody was right. Discrimination
    is the correlation between a learner's mark and their mean mark on the attempt's
    other questions; it is null where too few attempts or equal marks say nothing.
    """
    marks = attempts.select("content_id", marks_of_attempt("question").alias("marks"))
    total = F.aggregate(F.map_values("marks"), F.lit(0.0), lambda a, m: a + m)
    answers = marks.select("content_id", F.size("marks").alias("n"), total.alias("total"), F.explode("marks").alias("question_id", "mark"))
    answers = answers.withColumn("others", F.when(F.col("n") > 1, (F.col("total") - F.col("mark")) / (F.col("n") - 1)))
    measures = {"low": "min(mark)", "high": "max(mark)", "others_low": "min(others)", "others_high": "max(others)",
                "together": "covar_pop(mark, others)", "apart": "stddev_pop(mark)", "others_apart": "stddev_pop(others)"}
    items = answers.groupBy("content_id", "question_id").agg(
        F.count("*").alias("answers"), F.avg("mark").alias("difficulty"), *[F.expr(f"{m} FILTER (WHERE n > 1)").alias(name) for name, m in measures.items()])
    differ = (F.col("high") - F.col("low") >= LEAST_SPREAD) & (F.col("others_high") - F.col("others_low") >= LEAST_SPREAD)
    correlation = F.col("together") / (F.col("apart") * F.col("others_apart"))
    told = F.when(differ, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)))
    return items.select("content_id", "question_id", "answers", "difficulty", told.alias("discrimination"))


def question_item_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Per assessment question, how difficult it is and how well it tells strong learners from weak ones."""
    return analyse_items(read_table(spark, root, "assessment_aggregator", ["content_id", "question"]))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named as the tables) stating what the job
# above returns; the tests compare it with its SQL.

QUESTION_ITEM_ANALYSIS_SQL = """
WITH a AS (SELECT row_number() OVER () AS attempt, content_id, question FROM assessment_aggregator),
q AS (SELECT attempt, content_id, unnest(question) AS q FROM a),
m AS (
  SELECT attempt, content_id, q.id AS question_id, MAX(q.score / q.max_score) AS mark FROM q
  WHERE q.id IS NOT NULL AND isfinite(q.score) AND isfinite(q.max_score) AND q.max_score > 0 GROUP BY 1, 2, 3),
o AS (
  SELECT *, COUNT(*) OVER w AS n, (SUM(mark) OVER w - mark) / NULLIF(COUNT(*) OVER w - 1, 0) AS others FROM m
  WINDOW w AS (PARTITION BY attempt))
SELECT content_id, question_id, COUNT(*) AS answers, AVG(mark) AS difficulty,
  CASE WHEN MAX(mark) FILTER (WHERE n > 1) - MIN(mark) FILTER (WHERE n > 1) >= 1e-9 AND MAX(others) - MIN(others) >= 1e-9
    THEN corr(mark, others) FILTER (WHERE n > 1) END AS discrimination
FROM o GROUP BY 1, 2
"""
