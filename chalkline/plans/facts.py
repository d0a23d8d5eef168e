"""Usage facts for every combination of tenant channel, app and content, by day, month and for all time."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.dates import utc_date_of_ms
from chalkline.plans.telemetry import load_telemetry
from chalkline.sources.tables import read_table

DIMENSIONS = ("d_channel", "d_app_id", "d_content_id")
#: The dimensions that a row of the result keeps; the others are totals.
LEVELS = [kept for n in range(4) for kept in combinations(DIMENSIONS, n)]
#: A day's periods. An id that is new in one of them is new in those before it, too.
PERIODS = ("day", "cast(day div 100 AS int)", "0")

#: Kinds of ids that the facts count: the id and the rows that it is taken from.
#: `combination` is not counted; it keeps combinations whose events have no session.
COUNTED = {
    "session": ("sid", "true"),
    "user": ("user", "true"),
    "device": ("did", "true"),
    "interaction": ("mid", "eid = 'INTERACT'"),
    "pageview": ("mid", "eid = 'IMPRESSION'"),
    "combination": ("cast(xxhash64(day, d_channel, d_app_id, d_content_id) AS string)", "sid IS NULL"),
}


def _in_totals(rows: DataFrame, columns: list[str], values: dict[str, str]) -> DataFrame:
    """Each row once for every level and period that it is part of, with the ``values`` for that ``cell``.

    Cells are numbered by level, then period. A row that lacks a dimension's value is part of that dimension's totals only.
    """
    cells = [[level, period] for level in range(len(LEVELS)) for period in range(len(PERIODS))]
    spread = rows.withColumn("cell", F.explode(F.array(*[F.lit(n) for n in range(len(cells))])))
    keeps = {d: f"cell IN ({', '.join(str(n) for n, (level, _) in enumerate(cells) if d in LEVELS[level])})" for d in DIMENSIONS}
    known = " AND ".join(f"({d} IS NOT NULL OR NOT {keep})" for d, keep in keeps.items())
    return spread.filter(known).select(
        *columns, F.expr(f"CASE cell % 3 WHEN 0 THEN {PERIODS[0]} WHEN 1 THEN {PERIODS[1]} ELSE {PERIODS[2]} END").alias("d_period"),
        *[F.expr(f"CASE WHEN {keep} THEN {d} END").alias(d) for d, keep in keeps.items()], *[F.expr(value).alias(name) for name, value in values.items()])


def usage_facts(events: DataFrame, contents: DataFrame) -> DataFrame:
    """Sessions, users, devices, interactions, page views and time per period and combination of dimensions.

    ``contents`` holds the known ``identifier`` values; other objects have no content id.
    Null marks a total. An event that lacks a dimension's value is part of that dimension's totals only.

    Distinct numbers don't add up over the parts of a total. An id is therefore counted in a total at the
    first of its rows there: the rows are brought together by id and sorted once per level, which marks
    those first rows. The marks do add up, so they are summed per day and combination, and only these sums
    are carried to the totals. Times are added as whole microseconds, so a rerun gives the same sums.
    """
    date = utc_date_of_ms("ets")
    known = contents.filter("identifier IS NOT NULL").select("identifier", F.col("identifier").alias("d_content_id")).distinct()
    flat = events.select(
        (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).alias("day"), F.col("context.channel").alias("d_channel"),
        F.col("context.pdata.id").alias("d_app_id"), F.col("object.id").alias("identifier"), "mid", "eid", F.col("edata.type").alias("type"),
        F.col("context.sid").alias("sid"), F.col("actor.id").alias("user"), F.col("context.did").alias("did"),
        F.expr("cast(round(coalesce(nanvl(edata.duration, 0D), 0D) * 1000000) AS bigint)").alias("micros")).join(known, "identifier", "left")

    kinds = ", ".join(f"named_struct('kind', {n}, 'id', CASE WHEN {rows} THEN {value} END)" for n, (value, rows) in enumerate(COUNTED.values()))
    # the rows are sorted often, so numbers stand for the ids: a hash, and a rank that tells ids of equal hashes apart
    ids = flat.select("day", *DIMENSIONS, F.expr(f"inline(array({kinds}))")).filter("id IS NOT NULL") \
        .withColumn("hash", F.xxhash64("kind", "id")).repartition("hash") \
        .withColumn("same_hash", F.dense_rank().over(Window.partitionBy("hash").orderBy("kind", "id"))) \
        .select("hash", "same_hash", "kind", "day", *DIMENSIONS, F.lit(0).alias("new"))
    for level, kept in enumerate(LEVELS):
        # two bits a level: in how many of the day's periods the id is new
        before = F.lag(F.struct(*kept, "day")).over(Window.partitionBy("hash", "same_hash").orderBy(*kept, "day"))
        same = " AND ".join(["before IS NOT NULL", *(f"before.{d} <=> {d}" for d in kept)])
        ids = ids.withColumn("before", before).withColumn("new", F.expr(
            f"new + shiftleft(CASE WHEN NOT ({same}) THEN 3 WHEN NOT before.day div 100 <=> day div 100 THEN 2 "
            f"WHEN NOT before.day <=> day THEN 1 ELSE 0 END, {2 * level})")).drop("before")
    firsts = ids.groupBy("day", *DIMENSIONS, "kind").agg(F.array(
        *[F.count_if(F.expr(f"(shiftright(new, {2 * level}) & 3) > {n}")) for level in range(len(LEVELS)) for n in range(len(PERIODS))]).alias("firsts"))
    numbers = _in_totals(
        firsts.groupBy("day", *DIMENSIONS).agg(F.map_from_entries(F.collect_list(F.struct("kind", "firsts"))).alias("firsts")), [],
        {kind: f"coalesce(firsts[{n}][cell], 0)" for n, kind in enumerate(COUNTED)})

    # copies of a message add the largest of their times to each total
    played = flat.filter("eid = 'END' AND type = 'content'").select("day", *DIMENSIONS, "mid", "micros").repartition("mid")
    times = _in_totals(played, ["mid"], {"time": "micros"}).groupBy("mid", "d_period", *DIMENSIONS).agg(F.max("time").alias("time"))

    counts = numbers.filter(" OR ".join(f"{kind} > 0" for kind in COUNTED)) \
        .unionByName(times.filter("mid IS NOT NULL").drop("mid"), allowMissingColumns=True) \
        .groupBy("d_period", *DIMENSIONS).agg(*[F.coalesce(F.sum(kind), F.lit(0)).alias(kind) for kind in ("time", *COUNTED)]) \
        .withColumn("m_total_ts", F.col("time") / 1_000_000)
    return counts.select(
        "d_period", *DIMENSIONS, "m_total_ts", F.col("session").alias("m_total_sessions"),
        F.expr("try_divide(m_total_ts, session)").alias("m_avg_ts_session"), F.col("interaction").alias("m_total_interactions"),
        F.expr("try_divide(interaction, m_total_ts / 60)").alias("m_avg_interactions_min"), F.col("pageview").alias("m_total_pageviews_count"),
        F.col("user").alias("m_total_users_count"), F.col("device").alias("m_total_devices_count"))


def usage_summary_facts(spark: SparkSession, root: str) -> DataFrame:
    """Usage facts per day, month and all time for every combination of tenant channel, app and content, with totals at each level."""
    return usage_facts(load_telemetry(spark, root), read_table(spark, root, "catalogue", ["identifier"]))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named as the tables) stating what the job
# above returns; the tests compare it with its SQL.

USAGE_SUMMARY_FACTS_SQL = """
WITH e AS (
  SELECT mid, eid, context.sid AS sid, actor.id AS uid, context.did AS did, context.channel AS ch, context.pdata.id AS app,
    c.identifier AS content, CAST(strftime(make_timestamp(ets * 1000), '%Y%m%d') AS INTEGER) AS day,
    CASE WHEN eid = 'END' AND edata.type = 'content' THEN mid END AS timed,
    CASE WHEN edata.duration IS NULL OR isnan(edata.duration) THEN 0 ELSE edata.duration END AS seconds
  FROM telemetry t LEFT JOIN catalogue c ON c.identifier = t.object.id),
x AS (
  SELECT e.*, UNNEST([day, day // 100, 0]) AS p FROM e),
g AS (
  SELECT p, ch, app, content, GROUPING(ch) AS gc, GROUPING(app) AS ga, GROUPING(content) AS gt,
    COUNT(DISTINCT sid) AS s, COUNT(DISTINCT uid) AS u, COUNT(DISTINCT did) AS d,
    COUNT(DISTINCT mid) FILTER (WHERE eid = 'INTERACT') AS i, COUNT(DISTINCT mid) FILTER (WHERE eid = 'IMPRESSION') AS v
  FROM x GROUP BY p, CUBE (ch, app, content)),
t AS (
  SELECT p, ch, app, content, gc, ga, gt, SUM(CAST(round(seconds * 1000000) AS BIGINT)) / 1000000 AS ts FROM (
    SELECT p, ch, app, content, GROUPING(ch) AS gc, GROUPING(app) AS ga, GROUPING(content) AS gt, timed, MAX(seconds) AS seconds
    FROM x WHERE timed IS NOT NULL GROUP BY p, timed, CUBE (ch, app, content))
  GROUP BY ALL)
SELECT g.p AS d_period, g.ch AS d_channel, g.app AS d_app_id, g.content AS d_content_id, COALESCE(ts, 0) AS m_total_ts,
  s AS m_total_sessions, COALESCE(ts, 0) / NULLIF(s, 0) AS m_avg_ts_session, i AS m_total_interactions,
  i / (NULLIF(COALESCE(ts, 0), 0) / 60) AS m_avg_interactions_min, v AS m_total_pageviews_count,
  u AS m_total_users_count, d AS m_total_devices_count
FROM g LEFT JOIN t ON g.p = t.p AND g.gc = t.gc AND g.ga = t.ga AND g.gt = t.gt AND g.ch IS NOT DISTINCT FROM t.ch
  AND g.app IS NOT DISTINCT FROM t.app AND g.content IS NOT DISTINCT FROM t.content
WHERE (g.ch IS NOT NULL OR g.gc = 1) AND (g.app IS NOT NULL OR g.ga = 1) AND (g.content IS NOT NULL OR g.gt = 1)
"""
