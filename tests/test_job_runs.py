"""The jobs' write steps on the smallest tables: each writes into a fresh folder."""

from __future__ import annotations

import os
import tempfile

from chalkline.plans import assessments, consumption, engagement, enrolments, health


def _out() -> str:
    return tempfile.mkdtemp(prefix="chalkline-run-")


def _folders(path: str) -> set[str]:
    return {f for f in os.listdir(path) if not f.startswith((".", "_"))}


def test_report_writers(spark, sf0001):
    out = _out()
    consumption.write_content_consumption_report(spark, sf0001, os.path.join(out, "cc"))
    assert all(f.startswith("slug=") for f in _folders(os.path.join(out, "cc")))
    consumption.write_weekly_consumption_report(spark, sf0001, os.path.join(out, "weekly"))
    assert _folders(os.path.join(out, "weekly")) == {"latest", "earlier"}
    consumption.write_trailing_plays_dashboard(spark, sf0001, os.path.join(out, "dash"))
    assert "slug=overall" in _folders(os.path.join(out, "dash"))


def test_history_rerun_replaces_its_dates(spark, sf0001):
    out = os.path.join(_out(), "history")
    first = engagement.run_engagement_daily_report(spark, sf0001, out, "2024-01-01", "2024-01-03").count()
    again = engagement.run_engagement_daily_report(spark, sf0001, out, "2024-01-02", "2024-01-03").count()
    assert first == again == 3 * 36
    health.run_stage_audit(spark, sf0001, os.path.join(out, "..", "audit"))
    health.run_stage_audit(spark, sf0001, os.path.join(out, "..", "audit"))
    assert spark.read.parquet(os.path.join(out, "..", "audit")).count() == health.stage_audit(spark, sf0001).count()


def test_repair_jobs_write_copies_and_messages(spark, sf0001):
    out = _out()
    metrics = enrolments.run_enrolment_reconciliation(spark, sf0001, out, dry_run=True)
    assert metrics.count() == 14
    patched = spark.read.parquet(os.path.join(out, "user_enrolments"))
    assert patched.count() == spark.read.parquet(os.path.join(sf0001, "user_enrolments.parquet")).count()
    assert "certificate_requests" in _folders(out)

    summary = assessments.run_score_correction(spark, sf0001, os.path.join(out, "scores"), dry_run=True)
    assert summary.count() > 0
    assert {"removed_keys", "rescore_requests", "certificates_to_revoke"} <= _folders(os.path.join(out, "scores"))
    assert "assessment_aggregator" not in _folders(os.path.join(out, "scores"))

    assessments.run_attempt_replay(spark, sf0001, os.path.join(out, "replay"))
    assert {"oversized", "messages"} <= _folders(os.path.join(out, "replay"))

    counts = health.run_repair_durations(spark, sf0001, os.path.join(out, "durations")).first()
    assert counts.failed_lines >= counts.parsed >= counts.validator_failures >= counts.text_durations
    assert {"rejects", "repaired"} <= _folders(os.path.join(out, "durations"))

    health.run_raw_event_ingest(spark, sf0001, os.path.join(out, "ingest"))
    assert {"events", "quarantine"} <= _folders(os.path.join(out, "ingest"))
