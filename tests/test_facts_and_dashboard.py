"""Totals of the usage facts and buckets of the training dashboard, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from chalkline.plans import facts, training
from chalkline.schemas import TELEMETRY_EVENT

JAN_31 = 1706659200000


def _event(mid, day, channel, content, eid="START", did="d", **edata):
    return {"mid": mid, "eid": eid, "ets": JAN_31 + day * 86_400_000, "actor": {"id": "u"}, "object": {"id": content}, "edata": edata,
            "context": {"did": did, "sid": f"s{day}", "channel": channel, "pdata": {"id": "app"}}}


def test_totals_count_an_id_once(spark):
    events = [_event("a", 0, "c1", "x", "END", type="content", duration=60.0), _event("a", 0, "c2", "x", "END", type="content", duration=90.0),
              _event("b", 1, "c1", "gone", "INTERACT"), _event("b", 1, "c1", "gone", "INTERACT"), _event("c", 1, None, "x", "IMPRESSION", did=None)]
    rows = spark.createDataFrame([(json.dumps(e),) for e in events], "line string").select(F.from_json("line", TELEMETRY_EVENT).alias("e")).select("e.*")
    got = {tuple(r[:4]): r for r in facts.usage_facts(rows, spark.createDataFrame([("x",), ("x",), (None,)], "identifier string")).collect()}
    total = got[0, None, None, None]
    # the two copies of message a add the longer time once to the total, and their own to each channel
    assert (total.m_total_ts, got[0, "c1", None, None].m_total_ts, got[0, "c2", None, None].m_total_ts) == (90.0, 60.0, 90.0)
    assert (total.m_total_sessions, total.m_total_users_count, total.m_total_devices_count) == (2, 1, 1)
    assert (total.m_total_interactions, total.m_total_pageviews_count, total.m_avg_ts_session) == (1, 1, 45.0)
    assert total.m_avg_interactions_min == 1 / 1.5
    # January and February, an event without a channel, and an object that isn't in the catalogue
    assert {k[0] for k in got} == {20240131, 20240201, 202401, 202402, 0}
    assert got[202402, None, None, "x"].m_total_pageviews_count == 1 and (202402, "c1", None, "x") not in got
    assert got[20240201, "c1", "app", None].m_avg_interactions_min is None
    assert len(got) == spark.createDataFrame([tuple(k) for k in got], "p int, c string, a string, t string").distinct().count()


def _rows_made(plan) -> int:
    """The most rows that a step of an executed plan made by repeating its input."""
    children = plan.children()
    made = plan.metrics().apply("numOutputRows").value() if plan.nodeName() == "Generate" else 0
    return max([made, *(_rows_made(children.apply(i)) for i in range(children.size()))])


def test_ids_are_not_repeated_for_every_total(spark):
    events = [_event(f"m{n}", 0, "c1", "x", "INTERACT", did=f"d{n}") for n in range(300)]
    rows = spark.createDataFrame([(json.dumps(e),) for e in events], "line string").select(F.from_json("line", TELEMETRY_EVENT).alias("e")).select("e.*")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = facts.usage_facts(rows, spark.createDataFrame([("x",)], "identifier string"))
        assert {(r.m_total_devices_count, r.m_total_interactions, r.m_total_sessions) for r in got.collect()} == {(300, 300, 1)}
        assert _rows_made(got._jdf.queryExecution().executedPlan()) <= len(facts.COUNTED) * len(events)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_dashboard_buckets(spark):
    def hour(day, at, user, signin, **more):
        row = {"__time": dt.datetime(2024, 1, day, at, tzinfo=dt.timezone.utc), "user_id": user, "user_signin_type": signin, "total_count": 2}
        return row | more

    play = {"eid": "START", "edata_type": "content", "edata_mode": "play", "collection_type": "Course"}
    joined = {"eid": "IMPRESSION", "edata_type": "page-loaded", "edata_pageid": "splash", "context_env": "onboarding"}
    rows = [
        hour(1, 18, "u1", "Validated", **play), hour(1, 19, "u1", "Validated", **play),       # 23:30 and 00:30 of the next day, local time
        hour(1, 20, "u1", "Validated", **play), hour(1, 19, "u2", None, edata_pageid="otp", edata_id="submit"),
        hour(1, 19, None, "Anonymous", edata_pageid="OTP"), hour(1, 19, "u3", "Validated", total_count=0),
        hour(1, 19, "u1", "Validated", first_time_user=True, **joined), hour(1, 19, "u1", "Validated", first_time_user=None, **joined),
    ]
    schema = ("__time timestamp, user_id string, user_signin_type string, total_count long, eid string, edata_type string, edata_mode string, "
              "collection_type string, edata_pageid string, edata_id string, context_env string, first_time_user boolean")
    names = [c.split()[0] for c in schema.split(", ")]
    rollup = spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schema)
    got = training.dashboard_metrics(rollup, "2024-01-02", "2024-01-02").collect()
    assert {(str(r.bucket_start)[11:16], r.metric): r.value for r in got if r.value} == {
        ("00:00", "Course_Play"): 4, ("00:00", "Registration_Count"): 2, ("00:00", "OTP_submit"): 2,
        ("00:00", "Users_Validated"): 1, ("00:00", "Users_Not_Available_Signin_Type"): 1}
    assert len(got) == 24 + 3  # both fixed metrics in all twelve buckets
