"""Jobs that publish, upsert or replay: their outputs are read back and compared by value."""

from __future__ import annotations

import json
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from chalkline.plans import assessments, courses, health, locations
from chalkline.streaming import jobs


def _new_path(name):
    return os.path.join(tempfile.mkdtemp(prefix="write-test-"), name)


def test_published_lines_are_those_of_the_job(spark, sf0001):
    for run in (health.run_timestamp_backfill, health.run_batch_replay):
        path = _new_path("lines")
        rows = run(spark, sf0001, path)
        assert sorted(r.value for r in spark.read.text(path).collect()) == sorted(r.value for r in rows.collect())


def test_cleared_locations_are_written(spark, sf0001):
    bad = {r.device_id for r in locations.mismatched_devices(spark, sf0001).collect()}
    before = spark.read.parquet(os.path.join(sf0001, "device_profile.parquet"))
    after = locations.run_location_clearing(spark, sf0001, _new_path("devices"))
    assert bad and after.count() == before.count()
    for r in after.filter(F.col("device_id").isin(list(bad))).collect():
        assert r.user_declared_state is None and r.user_declared_district is None


def test_activity_merge_keeps_details_and_is_stable(spark, sf0001):
    stored = {tuple(r[k] for k in assessments.ACTIVITY_KEY): r for r in spark.read.parquet(os.path.join(sf0001, "user_activity_agg.parquet")).collect()}
    merged = assessments.user_activity_merge(spark, sf0001).collect()
    assert merged
    for r in merged:
        old = stored[tuple(r[k] for k in assessments.ACTIVITY_KEY)]
        assert r.agg_details[: len(old.agg_details or [])] == (old.agg_details or [])
        assert all(r.agg_last_updated[k] == v for k, v in (old.agg_last_updated or {}).items())
    table = assessments.run_activity_merge(spark, sf0001, _new_path("activities"))
    assert table.count() == len(stored)


def test_grace_day_is_24_hours_when_clocks_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT 1 AS status, '2024-03-01' AS startdate, '2024-03-10' AS enddate, CAST(NULL AS timestamp) AS start_date, CAST(NULL AS timestamp) AS end_date")
        r = courses.normalise_batch_dates(df).select(F.unix_seconds("end_grace") - F.unix_seconds("end_at")).first()
        assert r[0] == 86_400
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_replayed_batch_makes_the_same_series(spark, sf0001):
    work = tempfile.mkdtemp(prefix="replay-")
    first = sorted(map(tuple, jobs.request_rate_stream(spark, sf0001, work_dir=work, max_files=1).collect()))
    last = max((f for f in os.listdir(os.path.join(work, "checkpoint", "commits")) if f.isdigit()), key=int)
    # the state of a run that ended after the last batch was written and before it was committed
    stopped = os.path.join(tempfile.mkdtemp(prefix="replay-"), "stopped")
    shutil.copytree(work, stopped, ignore=lambda folder, names: {last, f".{last}.crc"} if folder.endswith("commits") else set())
    assert sorted(map(tuple, jobs.request_rate_stream(spark, sf0001, work_dir=stopped, max_files=1).collect())) == first
