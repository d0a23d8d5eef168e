"""Assessment, score-migration and event-repair jobs on small hand-built rows.

All identifiers, scores, certificates and event lines below are made up for
the tests, including the deliberately broken lines.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from chalkline.plans import assessments as asm
from chalkline.plans import health

UTC = dt.timezone.utc
AGG_SCHEMA = ("user_id string, course_id string, batch_id string, content_id string, attempt_id string, "
              "last_attempted_on timestamp, total_score double, total_max_score double, "
              "question array<struct<id:string,type:string,score:double,max_score:double,assess_ts:timestamp>>")


def _q(*ids):
    return [(i, "mcq", 1.0, 1.0, None) for i in ids]


def test_four_question_assessment_with_two_bad_attempts(spark):
    t = dt.datetime(2024, 1, 10, tzinfo=UTC)
    agg = spark.createDataFrame([
        ("u1", "course", "batch", "quiz", "a1", t, 2.0, 4.0, _q("q1", "q2", "q3")),        # 3 of 4 answered
        ("u1", "course", "batch", "quiz", "a2", t, 5.0, 4.0, _q("q1", "q2", "q3", "q4", "q4")),  # a repeat counts
        ("u2", "course", "batch", "quiz", "a3", t, 4.0, 4.0, _q("q1", "q2", "q3", "q4")),  # valid
        ("u2", "course", "batch", "quiz", "a4", t, 4.0, 4.0, _q("q1", "q2", None, "q3", "q4")),  # null id ignored
    ], AGG_SCHEMA)
    cat = spark.createDataFrame([("quiz", "SelfAssess", 4)], "identifier string, contentType string, totalQuestions int")
    enrol = spark.createDataFrame(
        [("u1", "course", "batch", [{"identifier": "cert-1"}, {"identifier": ""}]), ("u2", "course", "batch", None)],
        "userid string, courseid string, batchid string, issued_certificates array<map<string,string>>",
    )
    invalid = asm.find_invalid(agg, cat)
    assert sorted(r.attempt_id for r in invalid.collect()) == ["a1", "a2"]
    summary = asm.correction_summary(agg, cat, invalid).collect()
    assert [(r.invalidRecords, r.totalAffectedUsers, r.contentTotalQuestions) for r in summary] == [(2, 1, 4)]
    assert [r.userId for r in asm.rescores(invalid).collect()] == ["u1"]
    assert [r.certificate_id for r in asm.revocations(invalid, enrol).collect()] == ["cert-1"]


def test_unknown_content_fails_the_job(spark):
    agg = spark.createDataFrame([("u", "c", "b", "missing", "a", None, 1.0, 1.0, None)], AGG_SCHEMA)
    cat = spark.createDataFrame([("quiz", "SelfAssess", 4)], "identifier string, contentType string, totalQuestions int")
    try:
        asm.find_invalid(agg, cat).collect()
    except Exception as err:
        assert "content not in catalogue" in str(err)
    else:
        raise AssertionError("an unknown content id must fail")


def _activity(spark, details):
    return spark.createDataFrame(
        [("Course", "course", "u1", "cb:batch", {"completedCount": 3}, None, None, details)],
        "activity_type string, activity_id string, user_id string, context_id string, agg map<string,int>, "
        "aggregates map<string,double>, agg_last_updated map<string,timestamp>, agg_details array<string>",
    )


def test_best_scores_and_migration(spark):
    t1, t2 = dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 2, tzinfo=UTC)
    agg = spark.createDataFrame([
        ("u1", "course", "batch", "quiz", "a1", t1, 5.0, 10.0, None),
        ("u1", "course", "batch", "quiz", "a2", t2, 7.5, 10.0, None),
        ("u1", "course", "other", "quiz", "a3", t2, 9.0, 9.0, None),
    ], AGG_SCHEMA)
    best = {r.context_id: r for r in asm.best_score_rows(agg).collect()}
    b = best["cb:batch"]
    assert (b.best_score, b.total_max_score, b.attempts_count, len(b.agg_details)) == (7.5, 10.0, 2, 2)
    assert {json.loads(d)["attempt_id"] for d in b.agg_details} == {"a1", "a2"}
    assert json.loads(b.agg_details[0])["type"] == "attempt_metrics"

    old_detail = json.dumps({"attempt_id": "old", "content_id": "other-quiz", "score": 1})
    merged = asm.merge_scores(_activity(spark, [old_detail]), asm.best_score_rows(agg, batch_ids=["batch"]),
                              force_merge=False).collect()
    assert len(merged) == 1
    m = merged[0]
    assert m.aggregates["completedCount"] == 3.0
    assert (m.aggregates["score:quiz"], m.aggregates["max_score:quiz"], m.aggregates["attempts_count:quiz"]) == (7.5, 10.0, 2.0)
    assert len(m.agg_details) == 3 and old_detail in m.agg_details
    forced = asm.merge_scores(_activity(spark, [old_detail]), asm.best_score_rows(agg, batch_ids=["batch"]),
                              force_merge=True).first()
    assert old_detail not in forced.agg_details and len(forced.agg_details) == 2


def _lines(spark, folder, values):
    rows = [(folder, "2024-01-05-000-0.json.gz", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "folder string, file_name string, line_no int, value string")


def test_duration_repair_round_trip(spark):
    base = {"eid": "END", "mid": "m", "extra": {"keep": [1, 2]}, "metadata": {"src": "TelemetryValidator"}}

    def line(duration, flags=None, src="TelemetryValidator"):
        ev = json.loads(json.dumps(base))
        ev["metadata"]["src"] = src
        ev["edata"] = {"type": "x"} if duration is None else {"type": "x", "duration": duration}
        if flags is not None:
            ev["flags"] = flags
        return json.dumps(ev)

    values = [line("5", {"other": True}), line("12.5"), line("abc"), line(5), line(None), line("7", src="Other"),
              '{"eid": "END", "edata": {"duration": "5"']
    out = {r.line_no: r for r in health.duration_repairs(_lines(spark, "failed", values)).collect()}
    assert sorted(out) == [1, 2, 3]
    first = json.loads(out[1].value)
    assert out[1].status == "repaired" and first["edata"]["duration"] == 5 and first["metadata"] is None
    assert first["flags"] == {"other": True, "duration_corrected": True} and first["extra"] == {"keep": [1, 2]}
    assert json.loads(out[2].value)["edata"]["duration"] == 12.5
    assert out[3].status == "rejected" and out[3].value == values[2]


def test_timestamp_backfill_and_unflagged_batches(spark):
    lp = _lines(spark, "lp", [json.dumps({"eid": "X", "ets": 1704067200123}), json.dumps({"eid": "X"}),
                              json.dumps({"ets": 1, "@timestamp": "kept"}), "not json"])
    rows = health.timestamp_backfill(lp).collect()
    assert len(rows) == 1 and json.loads(rows[0].value)["@timestamp"] == "2024-01-01T00:00:00.123Z"
    raw = ['{"params": {"msgid": "b1"},  "events": []}', '{"params": {"msgid": "b2"}, "flags": {"x": 1}}',
           '{"flags": null, "events": []}', "{broken"]
    picked = health.unflagged_batches(_lines(spark, "extractor_failed", raw)).orderBy("line_no").collect()
    assert [r.value for r in picked] == [raw[0], raw[2]]


def test_raw_ingest_quarantines_invalid_lines(spark):
    good = json.dumps({"mid": "m1", "eid": "START", "ets": 1704067200000, "context": {"did": "d"}, "unknown": 1})
    values = [good, json.dumps({"mid": 5, "eid": "START", "ets": 1}), json.dumps({"mid": "m2", "eid": "X", "ets": "1"}), "oops"]
    events, quarantine = health.ingest_raw(_lines(spark, "raw", values), "raw", "2024-01-01", "2024-01-31")
    ev = events.collect()
    assert [(r.mid, r.did, r.event_time) for r in ev] == [("m1", "d", dt.datetime(2024, 1, 1))]
    assert sorted(r.line_no for r in quarantine.collect()) == [2, 3, 4]
    assert events.filter(F.col("file_day") != F.lit(dt.date(2024, 1, 5))).count() == 0


def test_event_replay_publishes_repairs_and_quarantines_the_rest(spark, tmp_path):
    """Lines made up for the test, one of each outcome and folder, with a repeated one."""
    validator = '{"metadata": {"src": "TelemetryValidator"}, "edata": {"duration": "%s"}}'
    rows = [("failed", validator % "5"), ("failed", validator % "5"), ("failed", validator % "soon"), ("failed", "{broken"), ("failed", "{}"),
            ("lp", '{"ets": 0}'), ("lp", '{"ets": 0, "@timestamp": "x"}'), ("lp", "["), ("raw", "{broken")]
    lines = [("2024-01-01.json", folder, n, value) for n, (folder, value) in enumerate(rows)]
    spark.createDataFrame(lines, "file_name string, folder string, line_no int, value string").write.parquet(f"{tmp_path}/in/backup_lines.parquet")
    counts = health.run_event_replay(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    assert {(r.folder, r.outcome): r.lines for r in counts} == {
        ("failed", "published"): 2, ("failed", "rejected"): 2, ("failed", "skipped"): 1,
        ("lp", "published"): 1, ("lp", "rejected"): 1, ("lp", "skipped"): 1,
        ("extractor_failed", "published"): 0, ("extractor_failed", "rejected"): 0, ("extractor_failed", "skipped"): 0}
    assert [json.loads(r.value) for r in spark.read.text(f"{tmp_path}/out/published/lp").collect()] == [{"@timestamp": "1970-01-01T00:00:00.000Z", "ets": 0}]
    assert sorted(r.line_no for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()) == [2, 3, 7]


def test_every_line_has_one_outcome(spark):
    """Lines made up for the test: repeated keys, text after the event, cut-off and other odd lines."""
    lines = {
        '{"flags": {"a": 1}, "flags": null}': "published",  # the last of repeated keys counts
        '{"flags": null, "flags": {"a": 1}}': "skipped",
        '{"a": {"b": 1, "b": 2}}': "published",
        ' {"a": 1} ': "published",
        '{"a": 1} x': "unreadable",
        '{"a": 1} {"a": 2}': "unreadable",
        '{"a": 1}, 11': "unreadable",
        '{"a": 1}] }': "unreadable",
        '{"a": 1': "unreadable",
        "{'a': 1}": "unreadable",
        "": "unreadable",
        "[1]": "skipped",
        "null": "skipped",
        '"text"': "skipped",
    }
    rows = health.replay_lines(_lines(spark, "extractor_failed", list(lines))).collect()
    assert {r.value: r.outcome for r in rows} == lines and len(rows) == len(lines)
    counts = {r.outcome: r.lines for r in health.replay_counts(health.replay_lines(_lines(spark, "extractor_failed", list(lines)))).collect()
              if r.folder == "extractor_failed"}
    assert counts == {"published": 3, "rejected": 7, "skipped": 4}


def test_repaired_event_keeps_the_last_of_repeated_keys(spark):
    text = '{"metadata": {"src": "x"}, "metadata": {"src": "TelemetryValidator"}, "edata": {"duration": 1, "duration": "2"}, "n": 1, "n": 3}'
    row = health.duration_repairs(_lines(spark, "failed", [text])).first()
    assert json.loads(row.value) == {"metadata": None, "edata": {"duration": 2}, "n": 3, "flags": {"duration_corrected": True}}
