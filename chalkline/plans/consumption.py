"""Content consumption and play reports over the daily summary rollup.

A *play* is a rollup row with ``dimensions_type = 'content'`` and
``dimensions_mode = 'play'`` (exact case) from the app, portal or desktop
producer. Every report aggregates the rollup to its own grain first and only
then joins catalogue or organisation rows, so joins see one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline import config
from chalkline.functions.dates import utc_date_of_ms, utc_date_of_ts, utc_midnight
from chalkline.operators.aggregates import top_n
from chalkline.operators.windows import first_arrivals, top_k
from chalkline.sources.sinks import write_report
from chalkline.sources.tables import read_table

CONSUMPTION_START = dt.date(2019, 6, 1)
CONSUMPTION_END = dt.date(2024, 2, 5)


def play_rows(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Play rows of the summary rollup, optionally with ``start <= __time < end`` (UTC midnights)."""
    r = read_table(spark, root, "summary_rollup")
    cond = (
        (F.col("dimensions_type") == "content")
        & (F.col("dimensions_mode") == "play")
        & F.col("dimensions_pdata_id").isin(list(config.PLAY_PRODUCERS))
    )
    if start is not None:
        cond = cond & (F.col("__time") >= F.lit(utc_midnight(start)))
    if end is not None:
        cond = cond & (F.col("__time") < F.lit(utc_midnight(end)))
    return r.filter(cond)


def seconds(col: str = "total_time_spent") -> Column:
    """Time spent with NaN or null as 0."""
    c = F.col(col)
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def avg_minutes(time_col: str, plays_col: str) -> Column:
    """Seconds per play in minutes, rounded half-even to 2 places; 0 when there are no plays."""
    return F.when(F.col(plays_col) > 0, F.bround(F.col(time_col) / (F.col(plays_col) * 60), 2)).otherwise(F.lit(0.0))


def hours(time_col: str) -> Column:
    return F.bround(F.col(time_col) / 3600, 2)


def tenants(spark: SparkSession, root: str, require_tenant: bool = True, require_slug: bool = True) -> DataFrame:
    org = read_table(spark, root, "organisation")
    cond = F.lit(True)
    if require_tenant:
        cond = cond & F.coalesce(F.col("istenant"), F.lit(False))
    if require_slug:
        cond = cond & F.col("slug").isNotNull()
    return org.filter(cond)


CATALOGUE_TEXT = ["identifier", "name", "board", "medium", "gradeLevel", "subject", "contentType", "creator",
                  "createdOn", "lastPublishedOn", "verticals", "programs", "tb_id", "tb_name"]


def live_items(spark: SparkSession, root: str) -> DataFrame:
    """Live catalogue items whose channel is an organisation with a slug, with that slug."""
    cat = read_table(spark, root, "catalogue").filter(F.col("status") == "Live")
    org = read_table(spark, root, "organisation").filter(F.col("slug").isNotNull()).select(
        F.col("id").alias("channel"), "slug"
    )
    return cat.join(org, on="channel", how="inner")


def _plays_per_item(plays: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    keys = ["object_id"] + (extra_keys or [])
    p = F.col("dimensions_pdata_id")
    return plays.groupBy(*keys).agg(
        F.sum(F.when(p == config.APP, F.col("total_count")).otherwise(0)).cast("long").alias("app_plays"),
        F.sum(F.when(p == config.PORTAL, F.col("total_count")).otherwise(0)).cast("long").alias("portal_plays"),
        F.sum("total_count").cast("long").alias("total_plays"),
        F.sum(F.when(p == config.APP, seconds()).otherwise(0.0)).alias("app_time"),
        F.sum(F.when(p == config.PORTAL, seconds()).otherwise(0.0)).alias("portal_time"),
        F.sum(seconds()).alias("total_time"),
    )


def _consumption_columns(df: DataFrame) -> list[Column]:
    return [
        *[F.coalesce(F.col(c), F.lit("Unknown")).alias(c) for c in ["slug"] + CATALOGUE_TEXT],
        "me_totalRatings",
        "me_averageRating",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("app_plays", "portal_plays", "total_plays")],
        avg_minutes("app_time", "app_plays").alias("avg_app_minutes"),
        avg_minutes("portal_time", "portal_plays").alias("avg_portal_minutes"),
        avg_minutes("total_time", "total_plays").alias("avg_total_minutes"),
    ]


def consumption(items: DataFrame, plays: DataFrame) -> DataFrame:
    """Per item: plays on app, portal and in total, with average minutes per play; unplayed items get zeros."""
    per_item = _plays_per_item(plays)
    joined = items.join(per_item, items["identifier"] == per_item["object_id"], "left").fillna(
        0, subset=["app_plays", "portal_plays", "total_plays", "app_time", "portal_time", "total_time"]
    )
    return joined.select(*_consumption_columns(joined))


def content_consumption_report(spark: SparkSession, root: str, start=CONSUMPTION_START, end=CONSUMPTION_END) -> DataFrame:
    """Per live catalogue item: app, portal and total plays since a start date,
    average minutes per play, ratings and linked book, sorted for the report."""
    out = consumption(live_items(spark, root), play_rows(spark, root, start, end))
    return out.orderBy("slug", "board", "medium", "gradeLevel", "subject", F.col("total_plays").desc())


def write_content_consumption_report(spark: SparkSession, root: str, path: str, **kw) -> None:
    """Write the consumption report, one folder per tenant slug."""
    write_report(content_consumption_report(spark, root, **kw), path, partition_by=["slug"], fill_text=None)


def weekly_consumption_report(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF, weeks: int = 7) -> DataFrame:
    """The consumption report for each of the last ``weeks`` weeks before ``as_of``.

    Week ``w`` (0 = latest) covers ``[as_of - 7(w+1), as_of - 7w)``; all weeks
    come from one scan of the rollup, bucketed by days before ``as_of``.
    """
    as_of = config.as_date(as_of)
    first = as_of - dt.timedelta(days=7 * weeks)
    plays = play_rows(spark, root, first, as_of)
    days_before = F.datediff(F.lit(as_of), utc_date_of_ts("__time"))
    plays = plays.withColumn("week", F.floor((days_before - 1) / 7).cast("int"))
    per_item = _plays_per_item(plays, ["week"])
    items = live_items(spark, root).withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
    joined = items.join(
        per_item, (items["identifier"] == per_item["object_id"]) & (items["week"] == per_item["week"]), "left"
    ).drop(per_item["week"]).fillna(0, subset=["app_plays", "portal_plays", "total_plays", "app_time", "portal_time", "total_time"])
    out = joined.select(
        "week",
        F.date_sub(F.lit(as_of), F.col("week") * 7 + 1).alias("last_date_of_week"),
        *_consumption_columns(joined),
    )
    return out.select(
        "week", "last_date_of_week", "slug", "identifier", "name", "board", "medium", "gradeLevel", "subject",
        "app_plays", "portal_plays", "total_plays", "avg_app_minutes", "avg_portal_minutes", "avg_total_minutes",
    )


def write_weekly_consumption_report(spark: SparkSession, root: str, path: str, **kw) -> None:
    """Write the latest week and the bundle of earlier weeks, per tenant slug."""
    df = weekly_consumption_report(spark, root, **kw)
    write_report(df.filter(F.col("week") == 0), f"{path}/latest", partition_by=["slug"], fill_text=None)
    write_report(df.filter(F.col("week") > 0), f"{path}/earlier", partition_by=["slug"], fill_text=None)


def daily_plays_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Plays per day split into course, textbook and other collections, with the day's total."""
    ctype = F.col("collection_type")
    plays = play_rows(spark, root).withColumn("day", utc_date_of_ts("__time"))
    return plays.groupBy("day").agg(
        F.sum(F.when(ctype == "Course", F.col("total_count")).otherwise(0)).cast("long").alias("Course_plays"),
        F.sum(F.when(ctype.isin("TextBook", "TextBookUnit"), F.col("total_count")).otherwise(0)).cast("long").alias("Textbook_plays"),
        F.sum(F.when(ctype.isin("Course", "TextBook", "TextBookUnit"), 0).otherwise(F.col("total_count"))).cast("long").alias("Other_plays"),
        F.sum("total_count").cast("long").alias("Total_plays"),
    ).orderBy("day")


def plays_by_org_segment(spark: SparkSession, root: str, org_id: str = config.DEFAULT_ORG_ID) -> DataFrame:
    """Daily plays and play hours for content made for one organisation ('org') against all other content ('rest')."""
    plays = play_rows(spark, root).withColumn("day", utc_date_of_ts("__time"))
    is_org = F.col("content_created_for").eqNullSafe(org_id)
    daily = plays.groupBy("day").agg(
        F.sum(F.when(is_org, F.col("total_count")).otherwise(0)).cast("long").alias("org_plays"),
        F.sum(F.when(is_org, seconds()).otherwise(0.0)).alias("org_time"),
        F.sum(F.when(is_org, 0).otherwise(F.col("total_count"))).cast("long").alias("rest_plays"),
        F.sum(F.when(is_org, 0.0).otherwise(seconds())).alias("rest_time"),
    )
    rows = F.array(
        F.struct(F.lit("org").alias("segment"), F.col("org_plays").alias("plays"), hours("org_time").alias("hours")),
        F.struct(F.lit("rest").alias("segment"), F.col("rest_plays").alias("plays"), hours("rest_time").alias("hours")),
    )
    return daily.select("day", F.inline(rows)).orderBy("day", "segment")


def course_plays_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    """Daily course plays per tenant the course was made for; every tenant appears on every day with plays.

    The day list is one scalar subquery result (one entry per day, so bounded
    by the calendar) exploded beside each tenant row: the grid is a
    generator, not a join.
    """
    plays = play_rows(spark, root).filter(F.col("collection_type") == "Course")
    tenant_rows = tenants(spark, root, require_slug=False).select(
        F.col("id").alias("tenant_id"), F.trim(F.col("orgname")).alias("tenant_name")
    )
    mapped = plays.join(tenant_rows, plays["collection_created_for"] == tenant_rows["tenant_id"], "left_semi")
    daily = mapped.groupBy(utc_date_of_ts("__time").alias("day"), F.col("collection_created_for").alias("tenant_id")).agg(
        F.sum("total_count").cast("long").alias("plays")
    )
    grid = spark.sql(
        "SELECT tenant_id, tenant_name, explode((SELECT collect_set(day) FROM {daily})) AS day FROM {tenants}",
        daily=daily, tenants=tenant_rows,
    )
    return (
        grid.join(daily, on=["day", "tenant_id"], how="left")
        .select("day", "tenant_name", "tenant_id", F.coalesce("plays", F.lit(0)).cast("long").alias("plays"))
        .orderBy("day", "tenant_id")
    )


def trailing_plays_dashboard(spark: SparkSession, root: str, as_of=config.DEFAULT_END, days: int = 30) -> DataFrame:
    """Total content plays for each of the ``days + 1`` dates ending on ``as_of``, per tenant and overall."""
    as_of = config.as_date(as_of)
    first = as_of - dt.timedelta(days=days)
    plays = play_rows(spark, root, first, as_of + dt.timedelta(days=1)).withColumn("Date", utc_date_of_ts("__time"))
    per_tenant = plays.groupBy("Date", F.col("content_created_for").alias("id")).agg(F.sum("total_count").alias("n"))
    t = tenants(spark, root).select("id", "slug")
    tenant_daily = per_tenant.join(t, on="id", how="inner").groupBy("Date", "slug").agg(F.sum("n").alias("n"))
    overall = plays.groupBy("Date").agg(F.sum("total_count").alias("n")).withColumn("slug", F.lit("overall"))
    slugs = t.select("slug").unionByName(spark.range(1).select(F.lit("overall").alias("slug")))
    grid = slugs.select("slug", F.explode(F.sequence(F.lit(first), F.lit(as_of))).alias("Date"))
    return (
        grid.join(tenant_daily.unionByName(overall), on=["Date", "slug"], how="left")
        .select("slug", "Date", F.coalesce("n", F.lit(0)).cast("long").alias("total_content_plays"))
        .orderBy("slug", "Date")
    )


def write_trailing_plays_dashboard(spark: SparkSession, root: str, path: str, **kw) -> None:
    """Write one dashboard file per slug."""
    write_report(trailing_plays_dashboard(spark, root, **kw), path, partition_by=["slug"], fill_text=None)


PERIODS = [("before_2019_06", None, dt.date(2019, 6, 1)), ("2019_06_to_2020_05", dt.date(2019, 6, 1), dt.date(2020, 6, 1)),
           ("from_2020_06", dt.date(2020, 6, 1), None)]


def _period_of(day: Column) -> Column:
    out = None
    for name, lo, hi in PERIODS:
        c = F.lit(True)
        if lo is not None:
            c = c & (day >= F.lit(lo))
        if hi is not None:
            c = c & (day < F.lit(hi))
        out = F.when(c, name) if out is None else out.when(c, name)
    return out


def academic_year_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant: QR scans, downloads, plays and play hours in three academic periods
    cut at 1 June 2019 and 1 June 2020 (the outer two are open-ended)."""
    t = tenants(spark, root).select("id", "slug")
    plays = play_rows(spark, root).withColumn("period", _period_of(utc_date_of_ts("__time")))
    play_sums = plays.groupBy(F.col("content_created_for").alias("id"), "period").agg(
        F.sum("total_count").alias("plays"), F.sum(seconds()).alias("time")
    )
    tel = read_table(spark, root, "telemetry")
    scan = (F.col("eid") == "SEARCH") & F.coalesce(F.map_contains_key(F.col("edata.filters"), "dialcodes"), F.lit(False))
    download = (F.col("eid") == "SHARE") & (F.col("edata.type") == "CONTENT") & (F.col("edata.dir") == "In")
    ev = tel.filter(scan | download).select(
        "mid", "syncts", F.col("context.channel").alias("id"), _period_of(utc_date_of_ms("ets")).alias("period"),
        scan.alias("is_scan"), download.alias("is_download"),
    )
    ev_sums = first_arrivals(ev).groupBy("id", "period").agg(F.count_if("is_scan").alias("qr_scans"), F.count_if("is_download").alias("downloads"))
    grid = t.select("id", "slug", F.explode(F.array(*[F.lit(p[0]) for p in PERIODS])).alias("period"))
    return (
        grid.join(play_sums, on=["id", "period"], how="left")
        .join(ev_sums, on=["id", "period"], how="left")
        .select(
            "slug",
            "period",
            F.coalesce("qr_scans", F.lit(0)).cast("long").alias("qr_scans"),
            F.coalesce("downloads", F.lit(0)).cast("long").alias("downloads"),
            F.coalesce("plays", F.lit(0)).cast("long").alias("plays"),
            F.bround(F.coalesce("time", F.lit(0.0)) / 3600, 2).alias("play_hours"),
        )
        .orderBy("slug", "period")
    )


def top_content_by_dims(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The top ``n`` contents by plays across producer, collection and tenant dimensions."""
    g = play_rows(spark, root).groupBy(
        "object_id", F.col("dimensions_pdata_id").alias("producer"), "collection_type",
        F.col("content_created_for").alias("tenant_id"),
    ).agg(F.sum("total_count").cast("long").alias("plays"), (F.sum(seconds()) / 3600).alias("hours"))
    order = [F.col("plays").desc(), F.col("object_id").asc_nulls_first(), F.col("producer").asc_nulls_first(),
             F.col("collection_type").asc_nulls_first(), F.col("tenant_id").asc_nulls_first()]
    return top_k(g, order, n).select("rank", "object_id", "producer", "collection_type", "tenant_id", "plays", "hours")


def top_contents_by_period(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most played contents per UTC day (ties by object id)."""
    per = play_rows(spark, root).groupBy(utc_date_of_ts("__time").alias("day"), "object_id").agg(
        F.sum("total_count").cast("long").alias("plays")
    )
    ranked = top_n(per, ["day"], [F.col("plays").desc(), F.col("object_id").asc_nulls_first()], n)
    return ranked.select("day", "rank", "object_id", "plays").orderBy("day", "rank")



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named as the tables) stating what the
# reports above return; the tests compare each report with its SQL.

PLAY_ROWS_SQL = """
  dimensions_type = 'content' AND dimensions_mode = 'play'
  AND dimensions_pdata_id IN ('org.demo.app', 'org.demo.portal', 'org.demo.desktop')
"""

DAILY_PLAYS_BY_TYPE_SQL = f"""
SELECT CAST(make_timestamp(epoch_us(__time)) AS DATE) AS day,
  CAST(SUM(CASE WHEN collection_type = 'Course' THEN total_count ELSE 0 END) AS BIGINT) AS Course_plays,
  CAST(SUM(CASE WHEN collection_type IN ('TextBook', 'TextBookUnit') THEN total_count ELSE 0 END) AS BIGINT) AS Textbook_plays,
  CAST(SUM(CASE WHEN collection_type IN ('Course', 'TextBook', 'TextBookUnit') THEN 0 ELSE total_count END) AS BIGINT) AS Other_plays,
  CAST(SUM(total_count) AS BIGINT) AS Total_plays
FROM summary_rollup WHERE {PLAY_ROWS_SQL}
GROUP BY 1 ORDER BY 1
"""

PLAYS_BY_ORG_SEGMENT_SQL = f"""
WITH p AS (
  SELECT CAST(make_timestamp(epoch_us(__time)) AS DATE) AS day,
         (content_created_for IS NOT DISTINCT FROM '01269878389000000000000') AS is_org,
         total_count,
         CASE WHEN total_time_spent IS NULL OR isnan(total_time_spent) THEN 0 ELSE total_time_spent END AS t
  FROM summary_rollup WHERE {PLAY_ROWS_SQL}),
days AS (SELECT DISTINCT day FROM p),
segs AS (SELECT * FROM (VALUES ('org'), ('rest')) s(segment))
SELECT d.day, s.segment,
  CAST(COALESCE(SUM(p.total_count), 0) AS BIGINT) AS plays,
  round_even(COALESCE(SUM(p.t), 0) / 3600, 2) AS hours
FROM days d CROSS JOIN segs s LEFT JOIN p ON p.day = d.day AND p.is_org = (s.segment = 'org')
GROUP BY 1, 2 ORDER BY 1, 2
"""

TOP_CONTENTS_BY_PERIOD_SQL = f"""
WITH per AS (
  SELECT CAST(make_timestamp(epoch_us(__time)) AS DATE) AS day, object_id, CAST(SUM(total_count) AS BIGINT) AS plays
  FROM summary_rollup WHERE {PLAY_ROWS_SQL} GROUP BY 1, 2),
r AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY plays DESC, object_id ASC NULLS FIRST) AS INTEGER) AS rank,
         object_id, plays
  FROM per)
SELECT * FROM r WHERE rank <= 10 ORDER BY day, rank
"""

TOP_CONTENT_BY_DIMS_SQL = f"""
WITH g AS (
  SELECT object_id, dimensions_pdata_id AS producer, collection_type, content_created_for AS tenant_id,
         CAST(SUM(total_count) AS BIGINT) AS plays,
         SUM(CASE WHEN total_time_spent IS NULL OR isnan(total_time_spent) THEN 0 ELSE total_time_spent END) / 3600 AS hours
  FROM summary_rollup WHERE {PLAY_ROWS_SQL} GROUP BY 1, 2, 3, 4),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY plays DESC, object_id ASC NULLS FIRST, producer ASC NULLS FIRST,
                                 collection_type ASC NULLS FIRST, tenant_id ASC NULLS FIRST) AS INTEGER) AS rank, *
  FROM g)
SELECT rank, object_id, producer, collection_type, tenant_id, plays, hours FROM r WHERE rank <= 100 ORDER BY rank
"""

TRAILING_PLAYS_DASHBOARD_SQL = f"""
WITH p AS (
  SELECT CAST(make_timestamp(epoch_us(__time)) AS DATE) AS d, content_created_for AS id, total_count
  FROM summary_rollup WHERE {PLAY_ROWS_SQL}),
slugs AS (
  SELECT slug, id FROM organisation WHERE istenant AND slug IS NOT NULL
  UNION ALL SELECT 'overall', NULL),
dates AS (SELECT CAST(x AS DATE) AS "Date" FROM generate_series(DATE '2024-01-05', DATE '2024-02-04', INTERVAL 1 DAY) g(x))
SELECT s.slug, dt."Date",
  CAST(COALESCE((SELECT SUM(total_count) FROM p WHERE p.d = dt."Date" AND (s.slug = 'overall' OR p.id = s.id)), 0) AS BIGINT)
    AS total_content_plays
FROM slugs s CROSS JOIN dates dt ORDER BY 1, 2
"""

COURSE_PLAYS_BY_TENANT_SQL = f"""
WITH t AS (SELECT id AS tenant_id, trim(orgname) AS tenant_name FROM organisation WHERE istenant),
p AS (
  SELECT CAST(make_timestamp(epoch_us(__time)) AS DATE) AS day, collection_created_for AS tenant_id, total_count
  FROM summary_rollup WHERE {PLAY_ROWS_SQL} AND collection_type = 'Course'),
m AS (SELECT p.* FROM p JOIN t USING (tenant_id)),
days AS (SELECT DISTINCT day FROM m)
SELECT d.day, t.tenant_name, t.tenant_id, CAST(COALESCE(SUM(m.total_count), 0) AS BIGINT) AS plays
FROM days d CROSS JOIN t LEFT JOIN m ON m.day = d.day AND m.tenant_id = t.tenant_id
GROUP BY 1, 2, 3 ORDER BY 1, 3
"""

CONTENT_CONSUMPTION_REPORT_SQL = f"""
WITH items AS (
  SELECT c.*, o.slug FROM catalogue c JOIN organisation o ON c.channel = o.id
  WHERE c.status = 'Live' AND o.slug IS NOT NULL),
r AS (
  SELECT *, CASE WHEN total_time_spent IS NULL OR isnan(total_time_spent) THEN 0 ELSE total_time_spent END AS t
  FROM summary_rollup
  WHERE {PLAY_ROWS_SQL} AND epoch_us(__time) >= 1559347200000000 AND epoch_us(__time) < 1707091200000000),
p AS (
  SELECT object_id,
    SUM(CASE WHEN dimensions_pdata_id = 'org.demo.app' THEN total_count ELSE 0 END) AS app_plays,
    SUM(CASE WHEN dimensions_pdata_id = 'org.demo.portal' THEN total_count ELSE 0 END) AS portal_plays,
    SUM(total_count) AS total_plays,
    SUM(CASE WHEN dimensions_pdata_id = 'org.demo.app' THEN t ELSE 0 END) AS app_time,
    SUM(CASE WHEN dimensions_pdata_id = 'org.demo.portal' THEN t ELSE 0 END) AS portal_time,
    SUM(t) AS total_time
  FROM r GROUP BY object_id)
SELECT COALESCE(slug, 'Unknown') AS slug, COALESCE(identifier, 'Unknown') AS identifier, COALESCE(name, 'Unknown') AS name,
  COALESCE(board, 'Unknown') AS board, COALESCE(medium, 'Unknown') AS medium, COALESCE(gradeLevel, 'Unknown') AS gradeLevel,
  COALESCE(subject, 'Unknown') AS subject, COALESCE(contentType, 'Unknown') AS contentType,
  COALESCE(creator, 'Unknown') AS creator, COALESCE(createdOn, 'Unknown') AS createdOn,
  COALESCE(lastPublishedOn, 'Unknown') AS lastPublishedOn, COALESCE(verticals, 'Unknown') AS verticals,
  COALESCE(programs, 'Unknown') AS programs, COALESCE(tb_id, 'Unknown') AS tb_id, COALESCE(tb_name, 'Unknown') AS tb_name,
  me_totalRatings, me_averageRating,
  CAST(COALESCE(app_plays, 0) AS BIGINT) AS app_plays,
  CAST(COALESCE(portal_plays, 0) AS BIGINT) AS portal_plays,
  CAST(COALESCE(total_plays, 0) AS BIGINT) AS total_plays,
  CASE WHEN COALESCE(app_plays, 0) > 0 THEN round_even(app_time / (app_plays * 60), 2) ELSE 0 END AS avg_app_minutes,
  CASE WHEN COALESCE(portal_plays, 0) > 0 THEN round_even(portal_time / (portal_plays * 60), 2) ELSE 0 END AS avg_portal_minutes,
  CASE WHEN COALESCE(total_plays, 0) > 0 THEN round_even(total_time / (total_plays * 60), 2) ELSE 0 END AS avg_total_minutes
FROM items LEFT JOIN p ON p.object_id = items.identifier
ORDER BY 1, 4, 5, 6, 7, total_plays DESC
"""

ACADEMIC_YEAR_TOTALS_SQL = f"""
WITH t AS (SELECT id, slug FROM organisation WHERE istenant AND slug IS NOT NULL),
periods AS (SELECT * FROM (VALUES ('before_2019_06'), ('2019_06_to_2020_05'), ('from_2020_06')) v(period)),
p AS (
  SELECT content_created_for AS id,
    CASE WHEN CAST(make_timestamp(epoch_us(__time)) AS DATE) < DATE '2019-06-01' THEN 'before_2019_06'
         WHEN CAST(make_timestamp(epoch_us(__time)) AS DATE) < DATE '2020-06-01' THEN '2019_06_to_2020_05'
         ELSE 'from_2020_06' END AS period,
    total_count,
    CASE WHEN total_time_spent IS NULL OR isnan(total_time_spent) THEN 0 ELSE total_time_spent END AS tt
  FROM summary_rollup WHERE {PLAY_ROWS_SQL}),
ps AS (SELECT id, period, SUM(total_count) AS plays, SUM(tt) AS tt FROM p GROUP BY 1, 2),
e AS (
  SELECT context.channel AS id, mid,
    CASE WHEN CAST(make_timestamp(ets * 1000) AS DATE) < DATE '2019-06-01' THEN 'before_2019_06'
         WHEN CAST(make_timestamp(ets * 1000) AS DATE) < DATE '2020-06-01' THEN '2019_06_to_2020_05'
         ELSE 'from_2020_06' END AS period,
    (eid = 'SEARCH' AND COALESCE(list_contains(map_keys(edata.filters), 'dialcodes'), false)) AS is_scan,
    (eid = 'SHARE' AND edata.type = 'CONTENT' AND edata.dir = 'In') AS is_download
  FROM telemetry),
es AS (
  SELECT id, period,
    COUNT(DISTINCT CASE WHEN is_scan THEN mid END) AS qr_scans,
    COUNT(DISTINCT CASE WHEN is_download THEN mid END) AS downloads
  FROM e GROUP BY 1, 2)
SELECT t.slug, periods.period,
  CAST(COALESCE(es.qr_scans, 0) AS BIGINT) AS qr_scans,
  CAST(COALESCE(es.downloads, 0) AS BIGINT) AS downloads,
  CAST(COALESCE(ps.plays, 0) AS BIGINT) AS plays,
  round_even(COALESCE(ps.tt, 0) / 3600, 2) AS play_hours
FROM t CROSS JOIN periods
LEFT JOIN ps ON ps.id = t.id AND ps.period = periods.period
LEFT JOIN es ON es.id = t.id AND es.period = periods.period
ORDER BY 1, 2
"""

WEEKLY_CONSUMPTION_REPORT_SQL = f"""
WITH items AS (
  SELECT c.*, o.slug FROM catalogue c JOIN organisation o ON c.channel = o.id
  WHERE c.status = 'Live' AND o.slug IS NOT NULL),
weeks AS (SELECT CAST(w AS INTEGER) AS week FROM range(0, 7) t(w)),
r AS (
  SELECT *, CASE WHEN total_time_spent IS NULL OR isnan(total_time_spent) THEN 0 ELSE total_time_spent END AS t,
    CAST((DATE '2024-02-05' - CAST(make_timestamp(epoch_us(__time)) AS DATE) - 1) // 7 AS INTEGER) AS week
  FROM summary_rollup
  WHERE {PLAY_ROWS_SQL} AND epoch_us(__time) >= 1702857600000000 AND epoch_us(__time) < 1707091200000000),
p AS (
  SELECT object_id, week,
    SUM(CASE WHEN dimensions_pdata_id = 'org.demo.app' THEN total_count ELSE 0 END) AS app_plays,
    SUM(CASE WHEN dimensions_pdata_id = 'org.demo.portal' THEN total_count ELSE 0 END) AS portal_plays,
    SUM(total_count) AS total_plays,
    SUM(CASE WHEN dimensions_pdata_id = 'org.demo.app' THEN t ELSE 0 END) AS app_time,
    SUM(CASE WHEN dimensions_pdata_id = 'org.demo.portal' THEN t ELSE 0 END) AS portal_time,
    SUM(t) AS total_time
  FROM r GROUP BY 1, 2)
SELECT weeks.week, CAST(DATE '2024-02-05' - 7 * weeks.week - 1 AS DATE) AS last_date_of_week,
  COALESCE(slug, 'Unknown') AS slug, COALESCE(identifier, 'Unknown') AS identifier, COALESCE(name, 'Unknown') AS name,
  COALESCE(board, 'Unknown') AS board, COALESCE(medium, 'Unknown') AS medium,
  COALESCE(gradeLevel, 'Unknown') AS gradeLevel, COALESCE(subject, 'Unknown') AS subject,
  CAST(COALESCE(app_plays, 0) AS BIGINT) AS app_plays, CAST(COALESCE(portal_plays, 0) AS BIGINT) AS portal_plays,
  CAST(COALESCE(total_plays, 0) AS BIGINT) AS total_plays,
  CASE WHEN COALESCE(app_plays, 0) > 0 THEN round_even(app_time / (app_plays * 60), 2) ELSE 0 END AS avg_app_minutes,
  CASE WHEN COALESCE(portal_plays, 0) > 0 THEN round_even(portal_time / (portal_plays * 60), 2) ELSE 0 END AS avg_portal_minutes,
  CASE WHEN COALESCE(total_plays, 0) > 0 THEN round_even(total_time / (total_plays * 60), 2) ELSE 0 END AS avg_total_minutes
FROM items CROSS JOIN weeks LEFT JOIN p ON p.object_id = items.identifier AND p.week = weeks.week
"""
