"""Chatbot funnels: main-menu reach, branch steps and event totals.

Chatbot events are INTERACT events from the bot sub-id; ``context.env``
tells the Portal source from the Whatsapp one. Days are UTC dates of
arrival (``syncts``). Every count is computed from one scan: per (day,
device) 0/1 flags are reduced with partial aggregation (a hot device costs
one row per task), then summed per day and reshaped to rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline import config
from chalkline.functions.dates import epoch_ms_of_date, utc_date_of_ms
from chalkline.operators.aggregates import date_grid
from chalkline.operators.windows import first_arrivals
from chalkline.plans.telemetry import load_telemetry

SOURCES = ("Portal", "Whatsapp")

# Main menu options: (column, edata.type, edata.id).
MAIN_MENU = [
    ("option_1", "CHOOSE_DIGITAL_CONTENT", "step1_1"),
    ("option_2", "TRAINING_OPTIONS", "step1_2"),
    ("option_3", "PLAYSTORE", "step1_3"),
    ("option_4", "CONTRIBUTE_CONTENT", "step1_4"),
    ("option_5", "OTHER_OPTIONS", "step1_5"),
    ("option_6", "COMIC_BOOKS", "step1_6"),
]

# Branch steps: branch -> [(edata.type, edata.id)].
BRANCHES = {
    "content": [
        ("CHOOSE_BOARD", "step1_1_1"),
        ("CENTRAL_BOARD_MESSAGE", "step1_1_1_1"),
        ("CHOOSE_STATE_BOARD", "step1_1_1_2"),
        ("WEEKLY_CRITICAL_THINKING", "step1_1_2"),
    ],
    "course": [
        ("TRAINING", "step1_2_1"),
        ("CHOOSE_STATE_TRAINING_BOARD", "step1_2_1_1"),
        ("CIVIL_TRAINING", "step1_2_1_2"),
        ("TEACHER_TRAINING", "step1_2_1_3"),
    ],
    "help": [
        ("SCAN_QRCODE", "step1_5_1"),
        ("REGISTER_ACCOUNT", "step1_5_2"),
        ("UNABLE_LOGIN", "step1_5_3"),
        ("RESET_PASSWORD", "step1_5_4"),
        ("OTHERS", "step1_5_5"),
    ],
}


def _bot_events(spark: SparkSession, root: str, start, end) -> DataFrame:
    lo = epoch_ms_of_date(start)
    hi = epoch_ms_of_date(end) + 86_400_000
    t = load_telemetry(spark, root).filter((F.col("syncts") >= lo) & (F.col("syncts") < hi))
    # no funnel counts anything but chatbot events and portal devices
    t = t.filter((F.col("context.pdata.pid") == config.BOT_PID) | (F.col("context.pdata.id") == config.PORTAL))
    return first_arrivals(t.select(
        utc_date_of_ms("syncts").alias("date"),
        "mid",
        "syncts",
        "eid",
        F.col("context.did").alias("did"),
        F.col("context.env").alias("env"),
        F.col("context.pdata.id").alias("producer"),
        F.col("context.pdata.pid").alias("pid"),
        F.col("edata.type").alias("etype"),
        F.col("edata.id").alias("eid_step"),
        F.col("edata.subtype").alias("subtype"),
    ))


def _is_bot() -> Column:
    return (F.col("eid") == "INTERACT") & (F.col("pid") == config.BOT_PID)


def _step(etype: str, step: str) -> Column:
    return (F.col("etype") == etype) & (F.col("eid_step") == step)


def _flag(c: Column) -> Column:
    return F.max(F.when(c, 1).otherwise(0))


def _daily_device_sums(events: DataFrame, flags: dict[str, Column]) -> DataFrame:
    per_device = events.filter(F.col("did").isNotNull()).groupBy("date", "did").agg(
        *[_flag(c).alias(n) for n, c in flags.items()]
    )
    return per_device.groupBy("date").agg(*[F.sum(n).cast("long").alias(n) for n in flags])


def bot_menu_funnel(spark: SparkSession, root: str, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Per day and source: chatbot reach, opens and devices choosing each main-menu option.

    Portal reach is every portal device of the day; Whatsapp reach equals its
    opens. ``quiz`` is always 0, as the menu has no quiz step.
    """
    e = _bot_events(spark, root, start, end)
    bot = _is_bot()
    opens = bot & _step("START", "step1")
    flags = {"portal_devices": F.col("producer") == config.PORTAL}
    for s in SOURCES:
        src = bot & (F.col("env") == s)
        flags[f"{s}_opens"] = opens & (F.col("env") == s)
        for col, etype, step in MAIN_MENU:
            flags[f"{s}_{col}"] = src & _step(etype, step)
    sums = _daily_device_sums(e, flags)
    grid = date_grid(spark, config.as_date(start), config.as_date(end))
    daily = grid.join(sums, on="date", how="left").fillna(0)
    rows = []
    for s in SOURCES:
        devices = F.col("portal_devices") if s == "Portal" else F.col(f"{s}_opens")
        rows.append(
            F.struct(
                F.lit(s).alias("source"),
                devices.alias("devices"),
                F.col(f"{s}_opens").alias("opens"),
                *[F.col(f"{s}_{c}").alias(c) for c, _, _ in MAIN_MENU[:3]],
                F.lit(0).cast("long").alias("quiz"),
                *[F.col(f"{s}_{c}").alias(c) for c, _, _ in MAIN_MENU[3:]],
            )
        )
    return daily.select("date", F.inline(F.array(*rows))).orderBy("date", "source")


def bot_branch_funnel(spark: SparkSession, root: str, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Per day, source and branch: devices at each step of the content, course
    and help branches, with the source's reach (``devices``) and ``opens``."""
    e = _bot_events(spark, root, start, end)
    bot = _is_bot()
    opens = bot & _step("START", "step1")
    intent = bot & (F.col("subtype") == "intent_detected")
    flags = {"portal_devices": F.col("producer") == config.PORTAL}
    for s in SOURCES:
        flags[f"{s}|opens"] = opens & (F.col("env") == s)
        for branch, steps in BRANCHES.items():
            for etype, step in steps:
                flags[f"{s}|{branch}|{etype}"] = intent & (F.col("env") == s) & _step(etype, step)
    renamed = {n: f"f{i}" for i, n in enumerate(flags)}
    sums = _daily_device_sums(e, {renamed[n]: c for n, c in flags.items()})
    grid = date_grid(spark, config.as_date(start), config.as_date(end))
    daily = grid.join(sums, on="date", how="left").fillna(0)
    rows = []
    for s in SOURCES:
        devices = renamed["portal_devices"] if s == "Portal" else renamed[f"{s}|opens"]
        for branch, steps in BRANCHES.items():
            entries = [("devices", devices), ("opens", renamed[f"{s}|opens"])]
            entries += [(etype, renamed[f"{s}|{branch}|{etype}"]) for etype, _ in steps]
            for step, col in entries:
                rows.append(F.struct(F.lit(s).alias("source"), F.lit(branch).alias("branch"), F.lit(step).alias("step"),
                                     F.col(col).cast("long").alias("device_count")))
    return daily.select("date", F.inline(F.array(*rows))).orderBy("date", "source", "branch", "step")


def bot_event_totals(spark: SparkSession, root: str, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Per day and source: total chatbot events and chatbot opens (events, not devices).

    Portal opens take every bot open whatever its source, so they include
    the Whatsapp opens; copies of a message count once.
    """
    e = _bot_events(spark, root, start, end).filter(_is_bot())
    opens = _step("START", "step1")
    flags = {
        "wa_all": F.col("env") == "Whatsapp",
        "wa_opens": (F.col("env") == "Whatsapp") & opens,
        "portal_all": F.col("env") == "Portal",
        "portal_opens": opens,
    }
    sums = e.groupBy("date").agg(*[F.count_if(c).alias(n) for n, c in flags.items()])
    grid = date_grid(spark, config.as_date(start), config.as_date(end))
    daily = grid.join(sums, on="date", how="left").fillna(0)
    rows = F.array(
        F.struct(F.lit("Portal").alias("source"), F.col("portal_all").alias("all_events"), F.col("portal_opens").alias("opens")),
        F.struct(F.lit("Whatsapp").alias("source"), F.col("wa_all").alias("all_events"), F.col("wa_opens").alias("opens")),
    )
    return daily.select("date", F.inline(rows)).orderBy("date", "source")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named as the tables) stating what the
# funnels above return; the tests compare each funnel with its SQL.

BOT_EVENTS_SQL = """
  SELECT CAST(make_timestamp(syncts * 1000) AS DATE) AS date, mid, eid, context.did AS did, context.env AS env,
         context.pdata.id AS producer, context.pdata.pid AS pid, edata.type AS etype, edata.id AS step,
         edata.subtype AS subtype,
         (eid = 'INTERACT' AND context.pdata.pid = 'learner.bot') AS bot
  FROM telemetry WHERE syncts >= 1704067200000 AND syncts < 1707091200000
"""

BOT_EVENT_TOTALS_SQL = f"""
WITH e AS ({BOT_EVENTS_SQL}),
c AS (
  SELECT date,
    COUNT(DISTINCT mid) FILTER (WHERE bot AND env = 'Portal') AS portal_all,
    COUNT(DISTINCT mid) FILTER (WHERE bot AND etype = 'START' AND step = 'step1') AS portal_opens,
    COUNT(DISTINCT mid) FILTER (WHERE bot AND env = 'Whatsapp') AS wa_all,
    COUNT(DISTINCT mid) FILTER (WHERE bot AND env = 'Whatsapp' AND etype = 'START' AND step = 'step1') AS wa_opens
  FROM e GROUP BY date),
grid AS (SELECT CAST(g AS DATE) AS date FROM generate_series(DATE '2024-01-01', DATE '2024-02-04', INTERVAL 1 DAY) t(g))
SELECT grid.date, 'Portal' AS source, CAST(COALESCE(portal_all, 0) AS BIGINT) AS all_events,
       CAST(COALESCE(portal_opens, 0) AS BIGINT) AS opens
FROM grid LEFT JOIN c USING (date)
UNION ALL
SELECT grid.date, 'Whatsapp', CAST(COALESCE(wa_all, 0) AS BIGINT), CAST(COALESCE(wa_opens, 0) AS BIGINT)
FROM grid LEFT JOIN c USING (date)
ORDER BY 1, 2
"""

BOT_MENU_FUNNEL_SQL = f"""
WITH e AS ({BOT_EVENTS_SQL}),
src AS (SELECT * FROM (VALUES ('Portal'), ('Whatsapp')) v(source)),
grid AS (
  SELECT CAST(g AS DATE) AS date, source
  FROM generate_series(DATE '2024-01-01', DATE '2024-02-04', INTERVAL 1 DAY) t(g), src),
portal AS (SELECT date, COUNT(DISTINCT did) AS n FROM e WHERE producer = 'org.demo.portal' GROUP BY date),
per AS (
  SELECT date, env AS source,
    COUNT(DISTINCT did) FILTER (WHERE etype = 'START' AND step = 'step1') AS opens,
    COUNT(DISTINCT did) FILTER (WHERE etype = 'CHOOSE_DIGITAL_CONTENT' AND step = 'step1_1') AS option_1,
    COUNT(DISTINCT did) FILTER (WHERE etype = 'TRAINING_OPTIONS' AND step = 'step1_2') AS option_2,
    COUNT(DISTINCT did) FILTER (WHERE etype = 'PLAYSTORE' AND step = 'step1_3') AS option_3,
    COUNT(DISTINCT did) FILTER (WHERE etype = 'CONTRIBUTE_CONTENT' AND step = 'step1_4') AS option_4,
    COUNT(DISTINCT did) FILTER (WHERE etype = 'OTHER_OPTIONS' AND step = 'step1_5') AS option_5,
    COUNT(DISTINCT did) FILTER (WHERE etype = 'COMIC_BOOKS' AND step = 'step1_6') AS option_6
  FROM e WHERE bot AND env IN ('Portal', 'Whatsapp') GROUP BY 1, 2)
SELECT grid.date, grid.source,
  CAST(CASE WHEN grid.source = 'Portal' THEN COALESCE(portal.n, 0) ELSE COALESCE(per.opens, 0) END AS BIGINT) AS devices,
  CAST(COALESCE(per.opens, 0) AS BIGINT) AS opens,
  CAST(COALESCE(option_1, 0) AS BIGINT) AS option_1, CAST(COALESCE(option_2, 0) AS BIGINT) AS option_2,
  CAST(COALESCE(option_3, 0) AS BIGINT) AS option_3, CAST(0 AS BIGINT) AS quiz,
  CAST(COALESCE(option_4, 0) AS BIGINT) AS option_4, CAST(COALESCE(option_5, 0) AS BIGINT) AS option_5,
  CAST(COALESCE(option_6, 0) AS BIGINT) AS option_6
FROM grid LEFT JOIN per ON per.date = grid.date AND per.source = grid.source
LEFT JOIN portal ON portal.date = grid.date
ORDER BY 1, 2
"""

BOT_BRANCH_FUNNEL_SQL = f"""
WITH e AS ({BOT_EVENTS_SQL}),
steps AS (SELECT * FROM (VALUES
  ('content', 'CHOOSE_BOARD', 'step1_1_1'), ('content', 'CENTRAL_BOARD_MESSAGE', 'step1_1_1_1'),
  ('content', 'CHOOSE_STATE_BOARD', 'step1_1_1_2'), ('content', 'WEEKLY_CRITICAL_THINKING', 'step1_1_2'),
  ('course', 'TRAINING', 'step1_2_1'), ('course', 'CHOOSE_STATE_TRAINING_BOARD', 'step1_2_1_1'),
  ('course', 'CIVIL_TRAINING', 'step1_2_1_2'), ('course', 'TEACHER_TRAINING', 'step1_2_1_3'),
  ('help', 'SCAN_QRCODE', 'step1_5_1'), ('help', 'REGISTER_ACCOUNT', 'step1_5_2'), ('help', 'UNABLE_LOGIN', 'step1_5_3'),
  ('help', 'RESET_PASSWORD', 'step1_5_4'), ('help', 'OTHERS', 'step1_5_5')) v(branch, etype, step_id)),
labels AS (
  SELECT branch, etype AS step FROM steps
  UNION ALL SELECT DISTINCT branch, 'devices' FROM steps
  UNION ALL SELECT DISTINCT branch, 'opens' FROM steps),
grid AS (
  SELECT CAST(g AS DATE) AS date, s.source, l.branch, l.step
  FROM generate_series(DATE '2024-01-01', DATE '2024-02-04', INTERVAL 1 DAY) t(g),
       (VALUES ('Portal'), ('Whatsapp')) s(source), labels l),
portal AS (SELECT date, COUNT(DISTINCT did) AS n FROM e WHERE producer = 'org.demo.portal' GROUP BY date),
opens AS (
  SELECT date, env AS source, COUNT(DISTINCT did) AS n FROM e
  WHERE bot AND etype = 'START' AND step = 'step1' AND env IN ('Portal', 'Whatsapp') GROUP BY 1, 2),
st AS (
  SELECT e.date, e.env AS source, s.branch, s.etype AS step, COUNT(DISTINCT e.did) AS n
  FROM e JOIN steps s ON e.etype = s.etype AND e.step = s.step_id
  WHERE e.bot AND e.subtype = 'intent_detected' AND e.env IN ('Portal', 'Whatsapp') GROUP BY 1, 2, 3, 4)
SELECT grid.date, grid.source, grid.branch, grid.step,
  CAST(COALESCE(CASE WHEN grid.step = 'devices' THEN CASE WHEN grid.source = 'Portal' THEN portal.n ELSE opens.n END
                     WHEN grid.step = 'opens' THEN opens.n
                     ELSE st.n END, 0) AS BIGINT) AS device_count
FROM grid
LEFT JOIN portal ON portal.date = grid.date
LEFT JOIN opens ON opens.date = grid.date AND opens.source = grid.source
LEFT JOIN st ON st.date = grid.date AND st.source = grid.source AND st.branch = grid.branch AND st.step = grid.step
ORDER BY 1, 2, 3, 4
"""
