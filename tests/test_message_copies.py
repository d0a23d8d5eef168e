"""Copies of a message that differ in day, device and channel: the message counts once in every report.

The events are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from chalkline.plans import chatbot, engagement, series, telemetry
from chalkline.schemas import TELEMETRY_EVENT

DAY = 86_400_000
JAN_10 = 1704844800000


def _event(mid, day, did, channel, pdata, eid="START", **edata):
    at = JAN_10 + day * DAY
    return {"mid": mid, "eid": eid, "ets": at, "syncts": at + 1000, "actor": {"id": "u", "type": "User"}, "edata": edata,
            "context": {"did": did, "sid": did + "-s", "channel": channel, "env": "Portal", "pdata": pdata}}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Two messages, each with a second copy of another day, device and channel that arrives later."""
    app, bot = {"id": "org.demo.app", "pid": "learner.app"}, {"id": "org.demo.bot", "pid": "learner.bot"}
    events = [_event("a", 2, "d2", "c2", app, type="enrol"), _event("a", 0, "d1", "c1", app, type="enrol"),
              _event("b", 1, "d3", "c1", bot, "INTERACT", type="START", id="step1"), _event("b", 3, "d4", "c3", bot, "INTERACT", type="START", id="step1")]
    path = str(tmp_path_factory.mktemp("copies"))
    spark.createDataFrame([(json.dumps(e),) for e in events], "line string") \
        .select(F.from_json("line", TELEMETRY_EVENT).alias("e")).select("e.*").write.parquet(f"{path}/telemetry.parquet")
    return path


def test_channels(spark, root):
    rows = telemetry.distinct_devices_by_channel(spark, root).collect()
    assert [(r.channel, r.devices, r.device_events, r.events) for r in rows] == [("c1", 2, 2, 2)]


def test_daily_metrics(spark, root):
    rows = engagement.engagement_onboarding_metrics(spark, root).filter("value > 0").collect()
    assert {(str(r.date), r.metric): r.value for r in rows} == {
        ("2024-01-10", "DAU"): 1, ("2024-01-10", "Unique_Device_Session"): 1, ("2024-01-10", "Total_Device_Session"): 1}


def test_range_is_applied_before_a_copy_is_chosen(spark, root):
    rows = engagement.engagement_onboarding_metrics(spark, root, "2024-01-11", "2024-01-14").filter("metric = 'DAU' and value > 0").collect()
    assert [(str(r.date), r.value) for r in rows] == [("2024-01-12", 1)]


def test_series_and_rollup(spark, root):
    assert [(str(r.bucket_start), r.enrolments) for r in series.enrolment_series(spark, root, "day").filter("enrolments > 0").collect()] == [("2024-01-10 00:00:00", 1)]
    assert series.event_series_2h(spark, root).agg(F.sum("events"), F.sum("devices")).first()[:] == (2, 2)
    assert series.build_rollup(spark, root).agg(F.sum("total_count")).first()[0] == 2


def test_chatbot(spark, root):
    opens = chatbot.bot_event_totals(spark, root).filter("opens > 0").collect()
    assert [(str(r.date), r.source, r.all_events, r.opens) for r in opens] == [("2024-01-11", "Portal", 1, 1)]
    menu = chatbot.bot_menu_funnel(spark, root).filter("opens > 0").collect()
    assert [(str(r.date), r.source, r.opens) for r in menu] == [("2024-01-11", "Portal", 1)]
