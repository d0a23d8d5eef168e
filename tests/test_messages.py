"""Values of replay messages, certificate requests and daily log-in counts, on events made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import functions as F

from chalkline.plans import assessments, enrolments, series
from chalkline.schemas import TELEMETRY_EVENT


def _telemetry(spark, events):
    return spark.createDataFrame([(json.dumps(e),) for e in events], "line string").select(F.from_json("line", TELEMETRY_EVENT).alias("e")).select("e.*")


def test_message_at_the_size_limit_is_published(spark):
    groups = spark.createDataFrame([("b", "c", "u", "a", "q", [("é",)])], "batchId string, courseId string, userId string, attemptId string, "
                                   "contentId string, event_structs array<struct<mid: string>>")
    text = '{"assessmentTs":5,"batchId":"b","courseId":"c","userId":"u","attemptId":"a","contentId":"q","events":[{"mid":"é"}]}'
    size = len(text.encode())
    fits, large = assessments.split_oversized(groups, size, 5)
    assert [r.value for r in fits.collect()] == [text] and large.isEmpty()
    fits, large = assessments.split_oversized(groups, size - 1, 5)
    assert fits.isEmpty() and [r["size"] for r in large.collect()] == [size]


def test_attempts_are_rebuilt_for_every_active_batch(spark):
    def event(mid, attempt):
        return {"mid": mid, "eid": "ASSESS", "ets": 1, "syncts": 2, "actor": {"id": "u", "type": "User"}, "object": {"id": "quiz", "rollup": {"l1": "course"}},
                "context": {"cdata": [{"id": attempt, "type": "AttemptId"}] if attempt else []}}

    events = _telemetry(spark, [event("m1", "a1"), event("m1", "a1"), event("m2", "a1"), event("m3", None)])
    catalogue = spark.createDataFrame([("quiz", "SelfAssess")], "identifier string, contentType string")
    enrolled = spark.createDataFrame([("u", "course", b, b != "b3", dt.datetime(2024, 1, 1), None) for b in ("b1", "b2", "b3")],
                                     "userid string, courseid string, batchid string, active boolean, enrolled_date timestamp, enrolleddate string")
    rows = assessments.rebuilt_attempts(assessments.attempt_groups(events, catalogue, enrolled)).collect()
    want = {(b, "a1"): ["m1", "m2"] for b in ("b1", "b2")}
    want |= {(b, hashlib.md5(f"quizcourseu{b}".encode()).hexdigest()): ["m3"] for b in ("b1", "b2")}
    assert {(r.batchId, r.attemptId): sorted(json.loads(e)["mid"] for e in r.events) for r in rows} == want
    assert all(r.event_count == len(r.events) for r in rows)


def test_certificate_request_message(spark):
    done = dt.datetime(2024, 1, 1)
    enrolled = spark.createDataFrame([("u", "c", "b", done, None, []), ("v", "c", "b", None, None, None), ("w", "c", "b", done, None, [{"id": "1"}]), ("x", "c", "plain", done, None, None)],
                                     "userid string, courseid string, batchid string, completedon timestamp, certificates array<map<string,string>>, issued_certificates array<map<string,string>>")
    batches = spark.createDataFrame([("b", {"t": {"url": "a.SVG"}}), ("plain", {"t": {"url": "a.pdf"}})], "batchid string, cert_templates map<string,map<string,string>>")
    row, = enrolments.certificate_requests(enrolled, batches, "2024-02-05").collect()
    assert json.loads(row.message) == {
        "eid": "BE_JOB_REQUEST", "ets": 1707091200000, "mid": hashlib.md5(b"u|c|b|2024-02-05").hexdigest(),
        "object": {"id": "b_c", "type": "CourseCertificateGeneration"},
        "edata": {"userIds": ["u"], "action": "issue-certificate", "iteration": 1, "batchId": "b", "reIssue": False, "courseId": "c"}}


def test_daily_login_devices(spark, tmp_path):
    noon = 1704888000000
    seen = [("org.demo.app", "d1", 0), ("org.demo.app", "d1", 2), ("org.demo.app", "d2", 2), ("org.demo.portal", "d1", 1), ("org.demo.bot", "d9", 1), ("org.demo.portal", "d3", 24)]
    _telemetry(spark, [{"mid": str(k), "ets": noon + hours * 3_600_000, "context": {"did": did, "pdata": {"id": producer}}} for k, (producer, did, hours) in enumerate(seen)]) \
        .write.parquet(f"{tmp_path}/telemetry.parquet")
    rows = series.daily_login_devices(spark, str(tmp_path)).collect()
    assert [(str(r.day), round(r.app_devices), round(r.portal_devices)) for r in rows] == [("2024-01-10", 2, 1), ("2024-01-11", 0, 1)]
