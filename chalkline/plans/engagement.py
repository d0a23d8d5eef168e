"""Daily app engagement, portal funnel and first-time-user funnel.

Funnels here are unordered: every step is its own daily count, and no step
checks event time. Metric definitions are data - a name, a predicate over
flat event columns, and whether it counts distinct devices or messages - so
one scan and one aggregation plan compute any set of them
(``operators.aggregates.conditional_counts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline import config
from chalkline.operators.aggregates import Metric, conditional_counts, date_grid, metric_grid
from chalkline.operators.filters import ets_between_sql
from chalkline.operators.windows import first_arrivals
from chalkline.plans.telemetry import Pred, cond, flat_telemetry, sql_literal
from chalkline.sources.sinks import append_history
from chalkline.sources.tables import read_csv_reports


def app():
    return cond(context_pdata_id=config.APP, context_pdata_pid=config.APP_PID)


def app_id():
    return cond(context_pdata_id=config.APP)


def portal():
    return cond(context_pdata_id=config.PORTAL)


TEXTBOOK_TYPES = ("TextBook", "Digital Textbook")


CONTENT_TYPES = (
    "Resource",
    "Explanation Content",
    "Learning Resource",
    "Practice Question Set",
    "eTextbook",
    "Teacher Resource",
    "Course Assessment",
)


def _u(name, pred):
    return Metric(name, pred, distinct=True)


def _t(name, pred):
    return Metric(name, pred, distinct=False)


def new_users():
    return app() & cond(eid="IMPRESSION", edata_type="view", edata_pageid="onboarding-language-setting", context_env="onboarding")


def saw_user_type():
    return app() & cond(eid="IMPRESSION", edata_type="view", edata_pageid="user-type-selection", context_env="onboarding")


def saw_onboarding():
    return app() & cond(eid="IMPRESSION", edata_type="view", edata_pageid="profile-settings", context_env="onboarding")


def onboarding_finished():
    return app() & cond(eid="INTERACT", edata_type="OTHER", edata_subtype="profile-attribute-population")


def landed_on_library():
    return app() & cond(eid="IMPRESSION", edata_type="view", edata_pageid=("library", "resources"), context_env="home")


def tapped_textbook():
    return app() & cond(eid="INTERACT", context_env="home", edata_pageid="library", edata_type="TOUCH",
                                 edata_subtype="content-clicked", object_type=TEXTBOOK_TYPES)


def tapped_content():
    return app() & cond(eid="INTERACT", context_env="home", edata_pageid="collection-detail", edata_type="TOUCH",
                                edata_subtype="content-clicked", object_type=CONTENT_TYPES)


def tapped_qr():
    return app() & cond(eid="INTERACT", edata_type="TOUCH", edata_subtype="tab-clicked", edata_pageid="qr-code-scanner")


def search_clicked():
    return app_id() & cond(eid="INTERACT", edata_type="TOUCH", edata_subtype=("search-button-clicked", "search-buttonclicked"))


def overall_play():
    return app_id() & cond(eid="START", edata_type="content", context_env=("contentplayer", "ContentPlayer"))


def onboarding_metrics():
    """Daily app metrics in report order: onboarding, then taps, scans and plays below."""
    return [
        _u("DAU", app()),
        _u("Launched", app() & cond(eid="INTERACT", edata_type="OTHER", edata_pageid="splash", context_env="home")),
        _u("New_Users", new_users()),
        _u("Saw_User_Type", saw_user_type()),
        _u("Saw_Permission_Screen", app() & cond(eid="IMPRESSION", edata_type="view", edata_pageid="permission")),
        _u("Saw_Onboarding", saw_onboarding()),
        _u("Onboarding_Finished", onboarding_finished()),
        _u("Finished_Manual_Onboarding", onboarding_finished() & cond(edata_pageid="profile-settings", context_env="onboarding")),
        _u("Saw_Location_Ask", app() & cond(eid="IMPRESSION", edata_type="view", edata_pageid="district-mapping")),
        _u("Submitted_Location_Ask", app() & cond(eid="INTERACT", edata_type="location-changed", edata_pageid="district-mapping",
                                               edata_id="submit-clicked")),
        _u("Landed_On_Library", landed_on_library()),
    ]


def session_metrics():
    """Session metrics count the session id, not the device."""
    return [Metric("Unique_Device_Session", app(), True, "context_sid"),
            Metric("Total_Device_Session", app(), False, "context_sid")]


ONBOARDING_ORDER = [
    "DAU", "Launched", "New_Users", "Unique_Device_Session", "Total_Device_Session", "Saw_User_Type",
    "Saw_Permission_Screen", "Saw_Onboarding", "Onboarding_Finished", "Finished_Manual_Onboarding",
    "Saw_Location_Ask", "Submitted_Location_Ask", "Landed_On_Library",
]


def tap_metrics():
    return [
        _u("Unique_Tapped_On_Textbook", tapped_textbook()),
        _t("Total_Tapped_On_Textbook", tapped_textbook()),
        _u("Unique_Tapped_Content", tapped_content()),
        _t("Total_Tapped_Content", tapped_content()),
        _u("Unique_Tapped_Qr", tapped_qr()),
        _t("Total_Tapped_Qr", tapped_qr()),
        _u("search_button_clicked_unique_did", search_clicked()),
        _t("search_button_clicked_total_did", search_clicked()),
    ]


def scan_metrics():
    return [
        _u("Saw_Result", app() & cond(eid="IMPRESSION", edata_type="view", edata_pageid="dial-code-scan-result")),
        _u("Scan_UTM_Info", app() & cond(eid="INTERACT", edata_type="OTHER", edata_subtype="utm-info", edata_pageid="qr-code-scanner")),
        _u("Scan_Initiate", app() & cond(eid="IMPRESSION", edata_type="view", edata_subtype="qr-code-scan-initiate")),
        _u("Scan_Success", app() & cond(eid="INTERACT", edata_type="OTHER", edata_subtype="qr-code-scan-success")),
        _u("Scan_Cancelled", app() & cond(eid="INTERACT", edata_type="OTHER", edata_subtype="qr-code-scan-cancelled")),
        _u("Scan_Comming_Soon", app() & cond(eid="INTERACT", edata_type="OTHER", edata_subtype="qr-code-comingsoon")),
        _u("Scan_Invalid", app() & cond(eid="INTERACT", edata_type="OTHER", edata_subtype="qr-code-invalid")),
    ]


def play_metrics():
    return [
        _u("Tapped_On_Play", app_id() & cond(eid="INTERACT", edata_type="TOUCH", edata_subtype=("play-online", "play-from-device"))),
        _u("Unique_Overall_Play", overall_play()),
        _t("Total_Overall_Play", overall_play()),
        _u("Content_Play_End", app_id() & cond(eid="END", edata_pageid="player-Endpage")
           & Pred("coalesce(array_contains(context_cdata_type, 'PlayerLaunch'), false)")),
        _u("Content_Play_Cancel", app_id() & cond(eid="INTERRUPT", edata_type="OTHER", context_env="contentplayer")
           & Pred("edata_pageid IS NOT NULL")),
        _u("Download_Initiate", app() & cond(eid="INTERACT", edata_type="OTHER", context_env="sdk", edata_subtype="ContentDownload-Initiate")),
        _u("Download_Cancelled", app() & cond(eid="INTERACT", edata_type="OTHER", context_env="sdk", edata_subtype="ContentDownload-Cancel")),
        _u("Download_Success", app() & cond(eid="INTERACT", edata_type="OTHER", context_env="sdk", edata_subtype="ContentDownload-Success")),
    ]


def tap_new():
    return app() & cond(eid="INTERACT", context_env=("home", "search"), edata_type=("TOUCH", "select-content")) & Pred(
        "edata_subtype = 'content-clicked' OR edata_subtype IS NULL"
    )


def revised_tap_metric_defs():
    return [
        _u("Unique_Tapped_On_Textbook_New", tap_new() & cond(edata_pageid=("library", "category-results"), object_type=TEXTBOOK_TYPES)),
        _t("Total_Tapped_On_Textbook_New", tap_new() & cond(edata_pageid=("library", "category-results"), object_type=TEXTBOOK_TYPES)),
        _u("Unique_Tapped_Content_New", tap_new() & cond(edata_pageid=("collection-detail", "category-results"), object_type=CONTENT_TYPES)),
        _t("Total_Tapped_Content_New", tap_new() & cond(edata_pageid=("collection-detail", "category-results"), object_type=CONTENT_TYPES)),
    ]


def portal_play():
    return portal() & cond(eid="START", edata_type="content", edata_mode="play")


def portal_metrics():
    mobile = Pred("arrays_overlap(context_cdata_id, array('Mobile', 'mobile', 'tab', 'Tab'))")
    desktop = Pred("arrays_overlap(context_cdata_id, array('Desktop', 'pc', 'Pc', 'PC'))")
    device = Pred("arrays_overlap(context_cdata_type, array('Device', 'DeviceType'))")
    return [
        _u("Unique_Devices_Portal", portal()),
        _u("Unique_Device_Scan_Web", portal() & cond(eid="IMPRESSION", edata_pageid="get-dial")),
        _u("Unique_Device_Play_Via_Scan", portal_play() & Pred("coalesce(array_contains(context_cdata_type, 'DialCode'), false)")),
        _u("Unique_Device_Play_Content", portal_play()),
        _t("Total_Device_Play_Content", portal_play()),
        _u("Unique_Mobile_Device", portal() & mobile & device),
        _u("Unique_Desktop_Device", portal() & desktop & device),
    ]


def daily_metric_rows(events: DataFrame, spark: SparkSession, metrics: list[Metric], start, end,
                      entity: str = "context_did", order: list[str] | None = None) -> DataFrame:
    """(date, metric, value) for every date in range and metric, 0 where nothing matched."""
    e = events.where(ets_between_sql(start, end))
    wide = conditional_counts(e, ["date"], metrics, entity=entity)
    names = [m.name for m in metrics]
    positions = [order.index(n) for n in names] if order else list(range(len(names)))
    long = wide.unpivot(["date"], names, "metric", "value")
    grid = metric_grid(spark, start, end, names, positions)
    return grid.join(long, on=["date", "metric"], how="left").selectExpr(
        "date", "metric", "CAST(coalesce(value, 0) AS BIGINT) AS value", "metric_order"
    )


def _finish(df: DataFrame) -> DataFrame:
    return df.orderBy("date", "metric_order").drop("metric_order")


def onboarding_rows(spark: SparkSession, events: DataFrame, start, end) -> DataFrame:
    return daily_metric_rows(events, spark, onboarding_metrics() + session_metrics(), start, end, order=ONBOARDING_ORDER)


def engagement_onboarding_metrics(spark: SparkSession, root: str, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Daily app-activity and onboarding counts: one row per UTC date and metric."""
    return _finish(onboarding_rows(spark, flat_telemetry(spark, root), start, end))


def engagement_tap_metrics(spark: SparkSession, root: str, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Daily app tap metrics for textbooks, content, the QR tab and the search button."""
    return _finish(daily_metric_rows(flat_telemetry(spark, root), spark, tap_metrics(), start, end))


def engagement_scan_metrics(spark: SparkSession, root: str, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Daily counts of app devices at each QR-scan outcome."""
    return _finish(daily_metric_rows(flat_telemetry(spark, root), spark, scan_metrics(), start, end))


def engagement_play_metrics(spark: SparkSession, root: str, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Daily app play, play-end, cancel and download counts."""
    return _finish(daily_metric_rows(flat_telemetry(spark, root), spark, play_metrics(), start, end))


TAP_ORDER = [
    "Unique_Tapped_On_Textbook", "Total_Tapped_On_Textbook", "Unique_Tapped_Content", "Total_Tapped_Content",
    "Unique_Tapped_Qr", "Total_Tapped_Qr", "search_button_clicked_unique_did", "search_button_clicked_total_did",
]


SCAN_ORDER = ["Saw_Result", "Scan_UTM_Info", "Scan_Initiate", "Scan_Success", "Scan_Cancelled", "Scan_Comming_Soon",
              "Scan_Invalid"]


PLAY_ORDER = ["Tapped_On_Play", "Unique_Overall_Play", "Total_Overall_Play", "Content_Play_End", "Content_Play_Cancel",
              "Download_Initiate", "Download_Cancelled", "Download_Success"]


DAILY_ORDER = ONBOARDING_ORDER + TAP_ORDER + SCAN_ORDER + PLAY_ORDER


def daily_report(spark: SparkSession, events: DataFrame, start, end) -> DataFrame:
    """All 36 daily app metrics from one scan: device metrics and session metrics in one aggregate chain."""
    metrics = onboarding_metrics() + session_metrics() + tap_metrics() + scan_metrics() + play_metrics()
    return daily_metric_rows(events, spark, metrics, start, end, order=DAILY_ORDER)


def engagement_daily_report(spark: SparkSession, root: str, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """The daily engagement job: all 36 app metrics for a date range."""
    return _finish(daily_report(spark, flat_telemetry(spark, root), start, end))


def run_engagement_daily_report(spark: SparkSession, root: str, history_path: str,
                                start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Compute the daily report and write it into the metric history.

    The history is partitioned by date with dynamic overwrite, so a rerun
    replaces its dates and leaves the others untouched.
    """
    rows = engagement_daily_report(spark, root, start, end)
    append_history(rows, history_path, "date")
    return spark.read.parquet(history_path)


CONSOLIDATED_ORDER = [n for n in DAILY_ORDER if n != "Saw_Permission_Screen"]


def engagement_consolidated(spark: SparkSession, root: str, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Wide daily engagement table: one row per date, 35 metric columns in report order, gaps zero."""
    rows = daily_report(spark, flat_telemetry(spark, root), start, end).drop("metric_order")
    return consolidate_metrics(rows, CONSOLIDATED_ORDER).orderBy("date")


def consolidate_metric_files(spark: SparkSession, glob: str, names: list[str] = CONSOLIDATED_ORDER) -> DataFrame:
    """One row per date from per-metric CSV files (``date,count`` each, the file stem naming the metric)."""
    rows = read_csv_reports(spark, glob, "date date, count long").selectExpr(
        "date", "report AS metric", "count AS value"
    )
    return consolidate_metrics(rows, names).orderBy("date")


def consolidate_metrics(metric_rows: DataFrame, names: list[str]) -> DataFrame:
    """Per-metric (date, metric, value) rows as one row per date with one column per name, in order; gaps 0.

    The pivot takes the explicit name list, so a metric with no rows still
    gets its column and Spark skips the pass that would collect the values.
    """
    wide = metric_rows.groupBy("date").pivot("metric", names).agg(F.sum("value"))
    return wide.selectExpr("date", *[f"CAST(coalesce(`{n}`, 0) AS BIGINT) AS `{n}`" for n in names])


def content_tap_metrics(spark: SparkSession, root: str, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Revised daily tap metrics that also count the search pages and a missing subtype."""
    return _finish(daily_metric_rows(flat_telemetry(spark, root), spark, revised_tap_metric_defs(), start, end))


def portal_funnel(spark: SparkSession, root: str, start=config.DEFAULT_START, end=config.DEFAULT_END) -> DataFrame:
    """Daily portal funnel: devices by kind, QR landing, plays via QR, and plays."""
    return _finish(daily_metric_rows(flat_telemetry(spark, root), spark, portal_metrics(), start, end))


def funnel_eligible():
    return app_id() & cond(eid=("INTERACT", "START", "END", "IMPRESSION"))


FUNNEL_STEP_NAMES = ["New_Users", "Saw_User_Type", "Saw_Onboarding", "Onboarding_Complete", "Landed_On_Library",
                     "Tapped_QR_Icon", "Tapped_Textbook", "Overall_Play_new"]


def funnel_steps():
    return {
        "New_Users": new_users(),
        "Saw_User_Type": saw_user_type(),
        "Saw_Onboarding": saw_onboarding(),
        "Onboarding_Complete": onboarding_finished(),
        "Landed_On_Library": landed_on_library(),
        "Tapped_QR_Icon": tapped_qr(),
        "Tapped_Textbook": tapped_textbook() & cond(object_type="Digital Textbook"),
        "Overall_Play_new": overall_play(),
    }


def first_time_user_funnel_rows(spark: SparkSession, events: DataFrame, start, end, version: str) -> DataFrame:
    eligible = funnel_eligible() & Pred(f"context_pdata_ver = {sql_literal(version)} AND context_did IS NOT NULL")
    e = events.where(ets_between_sql(start, end)).where(str(eligible)).selectExpr(
        "mid", "syncts", "date", "context_did", *[f"coalesce({p}, false) AS {n}" for n, p in funnel_steps().items()])
    per_device = first_arrivals(e).groupBy("date", "context_did").agg(*[F.max(n).alias(n) for n in FUNNEL_STEP_NAMES])
    daily = per_device.filter("New_Users").groupBy("date").agg(*[F.count_if(n).alias(n) for n in FUNNEL_STEP_NAMES])
    grid = date_grid(spark, config.as_date(start), config.as_date(end))
    return grid.join(daily, on="date", how="left").fillna(0, subset=FUNNEL_STEP_NAMES).orderBy("date")


def first_time_user_funnel(spark: SparkSession, root: str, start=config.DEFAULT_START, end=config.DEFAULT_END,
                           version: str = "4.2.1") -> DataFrame:
    """Per day, the cohort of devices that saw the language screen on one app
    version, and how many of them reached each onboarding and usage step that day."""
    return first_time_user_funnel_rows(spark, flat_telemetry(spark, root), start, end, version)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named as the tables) stating what the
# daily reports above return; the tests compare each report with its SQL.
# Predicates are written out again in SQL, independently of the Spark ones.

EVENT_COLUMNS_SQL = """
  SELECT CAST(make_timestamp(ets * 1000) AS DATE) AS date, mid, eid,
         context.did AS did, context.sid AS sid, context.env AS env,
         context.pdata.id AS pdata_id, context.pdata.pid AS pid, context.pdata.ver AS ver,
         edata.type AS etype, edata.subtype AS subtype, edata.pageid AS pageid, edata.id AS edata_id,
         edata.mode AS mode, object.type AS otype,
         list_transform(COALESCE(context.cdata, []), lambda x: x.id) AS cdata_ids,
         list_transform(COALESCE(context.cdata, []), lambda x: x.type) AS cdata_types
  FROM telemetry
  WHERE ets >= 1704067200000 AND ets < 1707091200000
"""

APP_SQL = "pdata_id = 'org.demo.app' AND pid = 'learner.app'"
APP_ID_SQL = "pdata_id = 'org.demo.app'"
TEXTBOOK_SQL = "otype IN ('TextBook', 'Digital Textbook')"
CONTENT_SQL = ("otype IN ('Resource', 'Explanation Content', 'Learning Resource', 'Practice Question Set', "
               "'eTextbook', 'Teacher Resource', 'Course Assessment')")


def _daily_metric_sql(metrics: list[tuple[str, str, str]]) -> str:
    """SQL for (date, metric, value) rows; each metric is (name, count, predicate) where count is
    'did' (distinct devices), 'mid' (distinct messages with a device), 'sid' or 'sid_mid' (sessions)."""
    counts = []
    for name, kind, pred in metrics:
        entity = "sid" if kind.startswith("sid") else "did"
        counted = "mid" if kind.endswith("mid") else entity
        counts.append(f'COUNT(DISTINCT {counted}) FILTER (WHERE {entity} IS NOT NULL AND {pred}) AS "{name}"')
    names = ", ".join(f"('{n}', {i})" for i, (n, _, _) in enumerate(metrics))
    return f"""
WITH e AS ({EVENT_COLUMNS_SQL}),
m AS (SELECT date, {", ".join(counts)} FROM e GROUP BY date),
l AS (UNPIVOT m ON COLUMNS(* EXCLUDE (date)) INTO NAME metric VALUE value),
grid AS (
  SELECT CAST(d AS DATE) AS date, metric, pos
  FROM generate_series(DATE '2024-01-01', DATE '2024-02-04', INTERVAL 1 DAY) g(d), (VALUES {names}) v(metric, pos))
SELECT grid.date, grid.metric, CAST(COALESCE(l.value, 0) AS BIGINT) AS value
FROM grid LEFT JOIN l ON l.date = grid.date AND l.metric = grid.metric
ORDER BY grid.date, grid.pos
"""


ENGAGEMENT_ONBOARDING_METRICS_SQL = _daily_metric_sql([
    ("DAU", "did", APP_SQL),
    ("Launched", "did", f"{APP_SQL} AND eid = 'INTERACT' AND etype = 'OTHER' AND pageid = 'splash' AND env = 'home'"),
    ("New_Users", "did", f"{APP_SQL} AND eid = 'IMPRESSION' AND etype = 'view' AND pageid = 'onboarding-language-setting' AND env = 'onboarding'"),
    ("Unique_Device_Session", "sid", APP_SQL),
    ("Total_Device_Session", "sid_mid", APP_SQL),
    ("Saw_User_Type", "did", f"{APP_SQL} AND eid = 'IMPRESSION' AND etype = 'view' AND pageid = 'user-type-selection' AND env = 'onboarding'"),
    ("Saw_Permission_Screen", "did", f"{APP_SQL} AND eid = 'IMPRESSION' AND etype = 'view' AND pageid = 'permission'"),
    ("Saw_Onboarding", "did", f"{APP_SQL} AND eid = 'IMPRESSION' AND etype = 'view' AND pageid = 'profile-settings' AND env = 'onboarding'"),
    ("Onboarding_Finished", "did", f"{APP_SQL} AND eid = 'INTERACT' AND etype = 'OTHER' AND subtype = 'profile-attribute-population'"),
    ("Finished_Manual_Onboarding", "did", f"{APP_SQL} AND eid = 'INTERACT' AND etype = 'OTHER' AND subtype = 'profile-attribute-population' AND pageid = 'profile-settings' AND env = 'onboarding'"),
    ("Saw_Location_Ask", "did", f"{APP_SQL} AND eid = 'IMPRESSION' AND etype = 'view' AND pageid = 'district-mapping'"),
    ("Submitted_Location_Ask", "did", f"{APP_SQL} AND eid = 'INTERACT' AND etype = 'location-changed' AND pageid = 'district-mapping' AND edata_id = 'submit-clicked'"),
    ("Landed_On_Library", "did", f"{APP_SQL} AND eid = 'IMPRESSION' AND etype = 'view' AND pageid IN ('library', 'resources') AND env = 'home'"),
])

_TEXTBOOK_TAP_SQL = f"{APP_SQL} AND eid = 'INTERACT' AND env = 'home' AND pageid = 'library' AND etype = 'TOUCH' AND subtype = 'content-clicked' AND {TEXTBOOK_SQL}"
_CONTENT_TAP_SQL = f"{APP_SQL} AND eid = 'INTERACT' AND env = 'home' AND pageid = 'collection-detail' AND etype = 'TOUCH' AND subtype = 'content-clicked' AND {CONTENT_SQL}"
_QR_TAP_SQL = f"{APP_SQL} AND eid = 'INTERACT' AND etype = 'TOUCH' AND subtype = 'tab-clicked' AND pageid = 'qr-code-scanner'"
_SEARCH_SQL = f"{APP_ID_SQL} AND eid = 'INTERACT' AND etype = 'TOUCH' AND subtype IN ('search-button-clicked', 'search-buttonclicked')"

ENGAGEMENT_TAP_METRICS_SQL = _daily_metric_sql([
    ("Unique_Tapped_On_Textbook", "did", _TEXTBOOK_TAP_SQL),
    ("Total_Tapped_On_Textbook", "mid", _TEXTBOOK_TAP_SQL),
    ("Unique_Tapped_Content", "did", _CONTENT_TAP_SQL),
    ("Total_Tapped_Content", "mid", _CONTENT_TAP_SQL),
    ("Unique_Tapped_Qr", "did", _QR_TAP_SQL),
    ("Total_Tapped_Qr", "mid", _QR_TAP_SQL),
    ("search_button_clicked_unique_did", "did", _SEARCH_SQL),
    ("search_button_clicked_total_did", "mid", _SEARCH_SQL),
])

ENGAGEMENT_SCAN_METRICS_SQL = _daily_metric_sql([
    ("Saw_Result", "did", f"{APP_SQL} AND eid = 'IMPRESSION' AND etype = 'view' AND pageid = 'dial-code-scan-result'"),
    ("Scan_UTM_Info", "did", f"{APP_SQL} AND eid = 'INTERACT' AND etype = 'OTHER' AND subtype = 'utm-info' AND pageid = 'qr-code-scanner'"),
    ("Scan_Initiate", "did", f"{APP_SQL} AND eid = 'IMPRESSION' AND etype = 'view' AND subtype = 'qr-code-scan-initiate'"),
    ("Scan_Success", "did", f"{APP_SQL} AND eid = 'INTERACT' AND etype = 'OTHER' AND subtype = 'qr-code-scan-success'"),
    ("Scan_Cancelled", "did", f"{APP_SQL} AND eid = 'INTERACT' AND etype = 'OTHER' AND subtype = 'qr-code-scan-cancelled'"),
    ("Scan_Comming_Soon", "did", f"{APP_SQL} AND eid = 'INTERACT' AND etype = 'OTHER' AND subtype = 'qr-code-comingsoon'"),
    ("Scan_Invalid", "did", f"{APP_SQL} AND eid = 'INTERACT' AND etype = 'OTHER' AND subtype = 'qr-code-invalid'"),
])

_PLAY_SQL = f"{APP_ID_SQL} AND eid = 'START' AND etype = 'content' AND env IN ('contentplayer', 'ContentPlayer')"
_DOWNLOAD_SQL = f"{APP_SQL} AND eid = 'INTERACT' AND etype = 'OTHER' AND env = 'sdk'"

ENGAGEMENT_PLAY_METRICS_SQL = _daily_metric_sql([
    ("Tapped_On_Play", "did", f"{APP_ID_SQL} AND eid = 'INTERACT' AND etype = 'TOUCH' AND subtype IN ('play-online', 'play-from-device')"),
    ("Unique_Overall_Play", "did", _PLAY_SQL),
    ("Total_Overall_Play", "mid", _PLAY_SQL),
    ("Content_Play_End", "did", f"{APP_ID_SQL} AND eid = 'END' AND pageid = 'player-Endpage' AND list_contains(cdata_types, 'PlayerLaunch')"),
    ("Content_Play_Cancel", "did", f"{APP_ID_SQL} AND eid = 'INTERRUPT' AND etype = 'OTHER' AND env = 'contentplayer' AND pageid IS NOT NULL"),
    ("Download_Initiate", "did", f"{_DOWNLOAD_SQL} AND subtype = 'ContentDownload-Initiate'"),
    ("Download_Cancelled", "did", f"{_DOWNLOAD_SQL} AND subtype = 'ContentDownload-Cancel'"),
    ("Download_Success", "did", f"{_DOWNLOAD_SQL} AND subtype = 'ContentDownload-Success'"),
])

_TAP_NEW_SQL = (f"{APP_SQL} AND eid = 'INTERACT' AND env IN ('home', 'search') AND etype IN ('TOUCH', 'select-content') "
                "AND (subtype = 'content-clicked' OR subtype IS NULL)")

CONTENT_TAP_METRICS_SQL = _daily_metric_sql([
    ("Unique_Tapped_On_Textbook_New", "did", f"{_TAP_NEW_SQL} AND pageid IN ('library', 'category-results') AND {TEXTBOOK_SQL}"),
    ("Total_Tapped_On_Textbook_New", "mid", f"{_TAP_NEW_SQL} AND pageid IN ('library', 'category-results') AND {TEXTBOOK_SQL}"),
    ("Unique_Tapped_Content_New", "did", f"{_TAP_NEW_SQL} AND pageid IN ('collection-detail', 'category-results') AND {CONTENT_SQL}"),
    ("Total_Tapped_Content_New", "mid", f"{_TAP_NEW_SQL} AND pageid IN ('collection-detail', 'category-results') AND {CONTENT_SQL}"),
])

_PORTAL_SQL = "pdata_id = 'org.demo.portal'"
_PORTAL_PLAY_SQL = f"{_PORTAL_SQL} AND eid = 'START' AND etype = 'content' AND mode = 'play'"

PORTAL_FUNNEL_SQL = _daily_metric_sql([
    ("Unique_Devices_Portal", "did", _PORTAL_SQL),
    ("Unique_Device_Scan_Web", "did", f"{_PORTAL_SQL} AND eid = 'IMPRESSION' AND pageid = 'get-dial'"),
    ("Unique_Device_Play_Via_Scan", "did", f"{_PORTAL_PLAY_SQL} AND list_contains(cdata_types, 'DialCode')"),
    ("Unique_Device_Play_Content", "did", _PORTAL_PLAY_SQL),
    ("Total_Device_Play_Content", "mid", _PORTAL_PLAY_SQL),
    ("Unique_Mobile_Device", "did", f"{_PORTAL_SQL} AND list_has_any(cdata_ids, ['Mobile', 'mobile', 'tab', 'Tab']) "
                                    "AND list_has_any(cdata_types, ['Device', 'DeviceType'])"),
    ("Unique_Desktop_Device", "did", f"{_PORTAL_SQL} AND list_has_any(cdata_ids, ['Desktop', 'pc', 'Pc', 'PC']) "
                                     "AND list_has_any(cdata_types, ['Device', 'DeviceType'])"),
])

FIRST_TIME_USER_FUNNEL_SQL = f"""
WITH e AS ({EVENT_COLUMNS_SQL}),
x AS (SELECT * FROM e WHERE {APP_ID_SQL} AND ver = '4.2.1' AND eid IN ('INTERACT', 'START', 'END', 'IMPRESSION')
      AND did IS NOT NULL),
d AS (
  SELECT date, did,
    bool_or({APP_SQL} AND eid = 'IMPRESSION' AND etype = 'view' AND pageid = 'onboarding-language-setting' AND env = 'onboarding') AS nu,
    bool_or({APP_SQL} AND eid = 'IMPRESSION' AND etype = 'view' AND pageid = 'user-type-selection' AND env = 'onboarding') AS s1,
    bool_or({APP_SQL} AND eid = 'IMPRESSION' AND etype = 'view' AND pageid = 'profile-settings' AND env = 'onboarding') AS s2,
    bool_or({APP_SQL} AND eid = 'INTERACT' AND etype = 'OTHER' AND subtype = 'profile-attribute-population') AS s3,
    bool_or({APP_SQL} AND eid = 'IMPRESSION' AND etype = 'view' AND pageid IN ('library', 'resources') AND env = 'home') AS s4,
    bool_or({_QR_TAP_SQL}) AS s5,
    bool_or({APP_SQL} AND eid = 'INTERACT' AND env = 'home' AND pageid = 'library' AND etype = 'TOUCH'
            AND subtype = 'content-clicked' AND otype = 'Digital Textbook') AS s6,
    bool_or({_PLAY_SQL}) AS s7
  FROM x GROUP BY date, did),
c AS (
  SELECT date, COUNT(*) FILTER (WHERE nu) AS New_Users,
    COUNT(*) FILTER (WHERE nu AND s1) AS Saw_User_Type, COUNT(*) FILTER (WHERE nu AND s2) AS Saw_Onboarding,
    COUNT(*) FILTER (WHERE nu AND s3) AS Onboarding_Complete, COUNT(*) FILTER (WHERE nu AND s4) AS Landed_On_Library,
    COUNT(*) FILTER (WHERE nu AND s5) AS Tapped_QR_Icon, COUNT(*) FILTER (WHERE nu AND s6) AS Tapped_Textbook,
    COUNT(*) FILTER (WHERE nu AND s7) AS Overall_Play_new
  FROM d GROUP BY date),
grid AS (SELECT CAST(g AS DATE) AS date FROM generate_series(DATE '2024-01-01', DATE '2024-02-04', INTERVAL 1 DAY) t(g))
SELECT grid.date,
  CAST(COALESCE(New_Users, 0) AS BIGINT) AS New_Users, CAST(COALESCE(Saw_User_Type, 0) AS BIGINT) AS Saw_User_Type,
  CAST(COALESCE(Saw_Onboarding, 0) AS BIGINT) AS Saw_Onboarding,
  CAST(COALESCE(Onboarding_Complete, 0) AS BIGINT) AS Onboarding_Complete,
  CAST(COALESCE(Landed_On_Library, 0) AS BIGINT) AS Landed_On_Library,
  CAST(COALESCE(Tapped_QR_Icon, 0) AS BIGINT) AS Tapped_QR_Icon, CAST(COALESCE(Tapped_Textbook, 0) AS BIGINT) AS Tapped_Textbook,
  CAST(COALESCE(Overall_Play_new, 0) AS BIGINT) AS Overall_Play_new
FROM grid LEFT JOIN c USING (date) ORDER BY grid.date
"""
