"""Telemetry basics: loading, flat projection, first-arrival de-duplication,
per-device flags, per-channel device counts and the one-day load counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline import config
from chalkline.functions.dates import epoch_ms_of_date
from chalkline.operators.aggregates import entity_flags, message_and_entity_counts
from chalkline.operators.filters import flatten_events
from chalkline.operators.windows import first_arrivals
from chalkline.schemas import TELEMETRY_EVENT
from chalkline.sources.tables import read_declared, read_table

QR_OBJECT_TYPES = ("DialCode", "dialcode", "qr", "Qr")


def load_telemetry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "telemetry")


def flat_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry with flat column names, its arrival time ``syncts`` and a UTC ``date`` of ``ets``.

    The table must have the declared event fields; a missing or changed one is named in the error.
    """
    flat = flatten_events(read_declared(spark, root, "telemetry", TELEMETRY_EVENT), "syncts")
    return flat.selectExpr("*", "date_from_unix_date(CAST(floor(ets / 86400000) AS INT)) AS date")


class Pred(str):
    """A predicate written as Spark SQL text over flat event columns.

    ``&``, ``|`` and ``~`` compose predicates as text, so a metric catalogue
    of many tests costs one parse per projection instead of one JVM call per
    column operator; ``column()`` gives the ``Column``.
    """

    def __and__(self, other):
        return Pred(f"({self}) AND ({other})")

    def __or__(self, other):
        return Pred(f"({self}) OR ({other})")

    def __invert__(self):
        return Pred(f"NOT ({self})")

    def column(self) -> Column:
        return F.expr(str(self))


def sql_literal(value) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def cond(**fields) -> Pred:
    """Conjunction of exact, case-sensitive tests on flat event columns.

    ``cond(eid="IMPRESSION", edata_pageid=("library", "resources"))`` - a
    tuple means "one of"; ``None`` means "is null".
    """
    parts = []
    for name, value in fields.items():
        if value is None:
            parts.append(f"`{name}` IS NULL")
        elif isinstance(value, (tuple, list, set, frozenset)):
            parts.append(f"`{name}` IN ({', '.join(sql_literal(v) for v in value)})")
        else:
            parts.append(f"`{name}` = {sql_literal(value)}")
    return Pred(" AND ".join(parts) if parts else "true")


def flat_events(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry projected to flat, underscore-joined names, one row per stored row."""
    return flatten_events(load_telemetry(spark, root))


def dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    """Keep one telemetry row per message id: the first to arrive (smallest ``syncts``)."""
    t = load_telemetry(spark, root).select("mid", "syncts", "eid", "ets", F.col("context.did").alias("did"))
    return first_arrivals(t)


def device_flag_predicates() -> dict[str, Pred]:
    """The "did this ever happen" tests of the device flags."""
    return {
        "saw_language_screen": cond(eid="IMPRESSION", edata_pageid="onboarding-language-setting"),
        "saw_location_prompt": cond(eid="IMPRESSION", edata_pageid="district-mapping"),
        "submitted_location": cond(eid="INTERACT", edata_pageid="district-mapping", edata_subtype="submit-clicked"),
        "played": cond(eid="START", edata_type="content", edata_mode="play"),
        "scanned": cond(eid="SEARCH", object_type=QR_OBJECT_TYPES),
    }


def device_flags(spark: SparkSession, root: str) -> DataFrame:
    """One row per device with 0/1 flags for key onboarding and usage actions."""
    flat = flat_events(spark, root).withColumnRenamed("context_did", "did")
    return entity_flags(flat, "did", {n: p.column() for n, p in device_flag_predicates().items()})


def distinct_devices_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Per channel (null is a group): exact distinct devices, events with a device, and all events.

    A message counts once, in the channel of its first copy to arrive.
    """
    t = load_telemetry(spark, root).select(
        F.col("context.channel").alias("channel"), F.col("context.did").alias("did"), "mid", "syncts"
    )
    counts = message_and_entity_counts(first_arrivals(t), ["channel"])
    return counts.select(
        "channel", F.col("entities").alias("devices"), F.col("messages_with_entity").alias("device_events"),
        F.col("messages").alias("events"),
    )


def platform_load(events: DataFrame, day, excluded_channel: str = config.DEFAULT_ORG_ID) -> DataFrame:
    """Ten one-day platform counters over flat events of that UTC day (LOG left out).

    One pass: rows are reduced per message id (copies count once), then a
    single aggregate computes every counter.
    """
    lo = epoch_ms_of_date(day)
    e = events.filter((F.col("ets") >= lo) & (F.col("ets") < lo + 86_400_000))
    e = e.filter(~F.col("eid").eqNullSafe("LOG"))
    app = cond(context_pdata_id=config.APP)
    portal = cond(context_pdata_id=config.PORTAL)
    scans = cond(eid="SEARCH") & Pred("coalesce(map_contains_key(edata_filters, 'dialcodes'), false)")
    flags = {
        "downloads": app & cond(eid="SHARE", edata_type="CONTENT", edata_dir="In"),
        "in_app_scans": app & cond(eid="START", edata_type="qr"),
        "content_created": cond(eid="AUDIT", edata_state="Draft")
        & Pred(f"NOT (context_channel <=> {sql_literal(excluded_channel)})"),
        "scans": scans,
        "successful_scans": scans & Pred("edata_size > 0"),
        "codes_linked": cond(eid="AUDIT") & Pred("coalesce(array_contains(edata_props, 'dialcodes'), false)"),
    }
    # one row per message; a message counts if any copy matches
    per_msg = e.groupBy("mid").agg(
        *[F.expr(f"max(coalesce({c}, false)) AS {n}") for n, c in flags.items()],
        F.expr(f"max(CASE WHEN {app} THEN actor_id END) AS app_user"),
        F.expr(f"max(CASE WHEN {portal} THEN actor_id END) AS portal_user"),
        F.expr(f"max(CASE WHEN {app} THEN context_did END) AS app_device"),
        F.expr(f"max(CASE WHEN {portal} THEN coalesce(context_did, 'unknown') END) AS portal_device"),
    )
    return per_msg.agg(
        F.lit(day).cast("date").alias("day"),
        F.count("*").alias("total_events"),
        F.count_if("downloads").alias("downloads"),
        F.count_distinct("app_user").alias("app_users"),
        F.count_distinct("portal_user").alias("portal_users"),
        F.count_distinct("app_device").alias("app_devices"),
        F.count_distinct("portal_device").alias("portal_devices"),
        F.count_if("in_app_scans").alias("in_app_scans"),
        F.count_if("content_created").alias("content_created"),
        F.count_if("scans").alias("scans"),
        F.count_if("successful_scans").alias("successful_scans"),
        F.count_if("codes_linked").alias("codes_linked"),
    )


def platform_load_report(spark: SparkSession, root: str, day=config.DEFAULT_END,
                         excluded_channel: str = config.DEFAULT_ORG_ID) -> DataFrame:
    """Ten one-day platform load counters: events, downloads, users, devices, content creation and QR use."""
    t = load_telemetry(spark, root)
    events = t.select(
        "mid", "eid", "ets",
        F.col("actor.id").alias("actor_id"),
        F.col("context.did").alias("context_did"),
        F.col("context.channel").alias("context_channel"),
        F.col("context.pdata.id").alias("context_pdata_id"),
        F.col("edata.type").alias("edata_type"),
        F.col("edata.dir").alias("edata_dir"),
        F.col("edata.state").alias("edata_state"),
        F.col("edata.size").alias("edata_size"),
        F.col("edata.props").alias("edata_props"),
        F.col("edata.filters").alias("edata_filters"),
    )
    return platform_load(events, config.as_date(day), excluded_channel)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named as the tables) stating what the
# reports above return; the tests compare each report with its SQL.

DEVICE_FLAGS_SQL = """
SELECT context.did AS did,
  CAST(COALESCE(bool_or(eid = 'IMPRESSION' AND edata.pageid = 'onboarding-language-setting'), false) AS INTEGER) AS saw_language_screen,
  CAST(COALESCE(bool_or(eid = 'IMPRESSION' AND edata.pageid = 'district-mapping'), false) AS INTEGER) AS saw_location_prompt,
  CAST(COALESCE(bool_or(eid = 'INTERACT' AND edata.pageid = 'district-mapping' AND edata.subtype = 'submit-clicked'), false)
       AS INTEGER) AS submitted_location,
  CAST(COALESCE(bool_or(eid = 'START' AND edata.type = 'content' AND edata.mode = 'play'), false) AS INTEGER) AS played,
  CAST(COALESCE(bool_or(eid = 'SEARCH' AND object.type IN ('DialCode', 'dialcode', 'qr', 'Qr')), false) AS INTEGER) AS scanned
FROM telemetry WHERE context.did IS NOT NULL GROUP BY 1
"""

DISTINCT_DEVICES_BY_CHANNEL_SQL = """
SELECT context.channel AS channel,
  COUNT(DISTINCT context.did) AS devices,
  COUNT(DISTINCT CASE WHEN context.did IS NOT NULL THEN mid END) AS device_events,
  COUNT(DISTINCT mid) AS events
FROM telemetry GROUP BY 1
"""

DEDUPE_EVENTS_SQL = """
WITH k AS (
  SELECT mid, MIN(syncts) AS syncts, arg_min(struct_pack(eid := eid, ets := ets, did := context.did), syncts) AS r
  FROM telemetry GROUP BY mid)
SELECT mid, syncts, r.eid AS eid, r.ets AS ets, r.did AS did FROM k
"""

PLATFORM_LOAD_REPORT_SQL = """
WITH e AS (
  SELECT * FROM telemetry
  WHERE ets >= 1707004800000 AND ets < 1707091200000 AND eid IS DISTINCT FROM 'LOG')
SELECT DATE '2024-02-04' AS day,
  COUNT(DISTINCT mid) AS total_events,
  COUNT(DISTINCT mid) FILTER (WHERE context.pdata.id = 'org.demo.app' AND eid = 'SHARE' AND edata.type = 'CONTENT'
                              AND edata.dir = 'In') AS downloads,
  COUNT(DISTINCT actor.id) FILTER (WHERE context.pdata.id = 'org.demo.app') AS app_users,
  COUNT(DISTINCT actor.id) FILTER (WHERE context.pdata.id = 'org.demo.portal') AS portal_users,
  COUNT(DISTINCT context.did) FILTER (WHERE context.pdata.id = 'org.demo.app') AS app_devices,
  COUNT(DISTINCT COALESCE(context.did, 'unknown')) FILTER (WHERE context.pdata.id = 'org.demo.portal') AS portal_devices,
  COUNT(DISTINCT mid) FILTER (WHERE context.pdata.id = 'org.demo.app' AND eid = 'START' AND edata.type = 'qr') AS in_app_scans,
  COUNT(DISTINCT mid) FILTER (WHERE eid = 'AUDIT' AND edata.state = 'Draft'
                              AND context.channel IS DISTINCT FROM '01269878389000000000000') AS content_created,
  COUNT(DISTINCT mid) FILTER (WHERE eid = 'SEARCH' AND list_contains(map_keys(edata.filters), 'dialcodes')) AS scans,
  COUNT(DISTINCT mid) FILTER (WHERE eid = 'SEARCH' AND list_contains(map_keys(edata.filters), 'dialcodes')
                              AND edata.size > 0) AS successful_scans,
  COUNT(DISTINCT mid) FILTER (WHERE eid = 'AUDIT' AND list_contains(edata.props, 'dialcodes')) AS codes_linked
FROM e
"""

FLAT_EVENTS_SQL = """
SELECT mid, eid, ets, make_timestamp(ets * 1000) AS __time, actor.id AS actor_id, actor.type AS actor_type,
  context.channel AS context_channel, context.env AS context_env, context.sid AS context_sid, context.did AS context_did,
  context.pdata.id AS context_pdata_id, context.pdata.pid AS context_pdata_pid, context.pdata.ver AS context_pdata_ver,
  COALESCE(list_transform(context.cdata, lambda x: x.id), []) AS context_cdata_id,
  COALESCE(list_transform(context.cdata, lambda x: x.type), []) AS context_cdata_type,
  object.id AS object_id, object.type AS object_type, object."rollup".l1 AS object_rollup_l1,
  edata.type AS edata_type, edata.subtype AS edata_subtype, edata.id AS edata_id, edata.pageid AS edata_pageid,
  edata.mode AS edata_mode
FROM telemetry
"""
