"""Each report against the SQL that states its result, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from chalkline.plans import consumption as c
from chalkline.plans import assessments as asm
from chalkline.plans import catalogue as ct
from chalkline.plans import chatbot as cb
from chalkline.plans import courses as cs
from chalkline.plans import backups as bk
from chalkline.plans import engagement as eg
from chalkline.plans import enrolments as en
from chalkline.plans import facts as fc
from chalkline.plans import health as hl
from chalkline.plans import history as hy
from chalkline.plans import items as it
from chalkline.plans import learners as ln
from chalkline.plans import locations as lc
from chalkline.plans import scans as sc
from chalkline.plans import series as se
from chalkline.plans import telemetry as tm
from chalkline.plans import training as tr
from chalkline.plans import usage as us
from chalkline.streaming import jobs as st
from tests.compare import assert_same_rows

CASES = [
    (c.daily_plays_by_type, c.DAILY_PLAYS_BY_TYPE_SQL),
    (c.plays_by_org_segment, c.PLAYS_BY_ORG_SEGMENT_SQL),
    (c.top_contents_by_period, c.TOP_CONTENTS_BY_PERIOD_SQL),
    (c.top_content_by_dims, c.TOP_CONTENT_BY_DIMS_SQL),
    (c.trailing_plays_dashboard, c.TRAILING_PLAYS_DASHBOARD_SQL),
    (c.course_plays_by_tenant, c.COURSE_PLAYS_BY_TENANT_SQL),
    (c.content_consumption_report, c.CONTENT_CONSUMPTION_REPORT_SQL),
    (c.academic_year_totals, c.ACADEMIC_YEAR_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_sf001, sql)


ENGAGEMENT_CASES = [
    (eg.engagement_onboarding_metrics, eg.ENGAGEMENT_ONBOARDING_METRICS_SQL),
    (eg.engagement_tap_metrics, eg.ENGAGEMENT_TAP_METRICS_SQL),
    (eg.engagement_scan_metrics, eg.ENGAGEMENT_SCAN_METRICS_SQL),
    (eg.engagement_play_metrics, eg.ENGAGEMENT_PLAY_METRICS_SQL),
    (eg.content_tap_metrics, eg.CONTENT_TAP_METRICS_SQL),
    (eg.portal_funnel, eg.PORTAL_FUNNEL_SQL),
    (eg.first_time_user_funnel, eg.FIRST_TIME_USER_FUNNEL_SQL),
]


@pytest.mark.parametrize("job,sql", ENGAGEMENT_CASES, ids=[j.__name__ for j, _ in ENGAGEMENT_CASES])
def test_engagement_matches_reference_sql(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_sf001, sql)


MORE_CASES = [
    (tm.device_flags, tm.DEVICE_FLAGS_SQL),
    (tm.distinct_devices_by_channel, tm.DISTINCT_DEVICES_BY_CHANNEL_SQL),
    (tm.dedupe_events, tm.DEDUPE_EVENTS_SQL),
    (tm.platform_load_report, tm.PLATFORM_LOAD_REPORT_SQL),
    (cb.bot_event_totals, cb.BOT_EVENT_TOTALS_SQL),
    (cb.bot_menu_funnel, cb.BOT_MENU_FUNNEL_SQL),
    (se.enrolment_series, se.ENROLMENT_SERIES_SQL),
    (se.event_series_2h, se.EVENT_SERIES_2H_SQL),
    (se.request_rate_series, se.REQUEST_RATE_SERIES_SQL),
]


@pytest.mark.parametrize("job,sql", MORE_CASES, ids=[j.__name__ for j, _ in MORE_CASES])
def test_telemetry_jobs_match_reference_sql(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_sf001, sql)


QUALITY_CASES = [
    (lc.location_master, lc.LOCATION_MASTER_SQL),
    (lc.mismatched_devices, lc.MISMATCHED_DEVICES_SQL),
    (lc.clear_bad_locations, lc.CLEAR_BAD_LOCATIONS_SQL),
    (lc.unknown_location_counts, lc.UNKNOWN_LOCATION_COUNTS_SQL),
    (lc.keep_known_districts, lc.KEEP_KNOWN_DISTRICTS_SQL),
    (lc.location_prompt_report, lc.LOCATION_PROMPT_REPORT_SQL),
    (hl.failure_summary, hl.FAILURE_SUMMARY_SQL),
    (hl.top_failure_groups, hl.TOP_FAILURE_GROUPS_SQL),
    (hl.select_unflagged_batches, hl.SELECT_UNFLAGGED_BATCHES_SQL),
    (hl.store_audit, hl.STORE_AUDIT_SQL),
    (hl.stage_audit, hl.STAGE_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", QUALITY_CASES, ids=[j.__name__ for j, _ in QUALITY_CASES])
def test_quality_jobs_match_reference_sql(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_sf001, sql)


COURSE_CASES = [
    (cs.batch_dates_normalised, cs.BATCH_DATES_NORMALISED_SQL),
    (cs.course_batch_report, cs.COURSE_BATCH_REPORT_SQL),
    (cs.course_tenant_report, cs.COURSE_TENANT_REPORT_SQL),
    (cs.training_courses_by_batch, cs.TRAINING_COURSES_BY_BATCH_SQL),
    (cs.training_overall, cs.TRAINING_OVERALL_SQL),
    (ct.content_progress_report, ct.CONTENT_PROGRESS_REPORT_SQL),
    (ct.live_content_report, ct.LIVE_CONTENT_REPORT_SQL),
    (ct.pending_content_report, ct.PENDING_CONTENT_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", COURSE_CASES, ids=[j.__name__ for j, _ in COURSE_CASES])
def test_course_and_catalogue_jobs_match_reference_sql(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_sf001, sql)


REPAIR_CASES = [
    (asm.invalid_attempts, asm.INVALID_ATTEMPTS_SQL),
    (asm.rescore_requests, asm.RESCORE_REQUESTS_SQL),
    (asm.purge_invalid_attempts, asm.PURGE_INVALID_ATTEMPTS_SQL),
    (asm.certificates_to_revoke, asm.CERTIFICATES_TO_REVOKE_SQL),
    (asm.assessment_correction_summary, asm.ASSESSMENT_CORRECTION_SUMMARY_SQL),
    (en.enrolments_missing_dates, en.ENROLMENTS_MISSING_DATES_SQL),
    (en.course_leaf_nodes, en.COURSE_LEAF_NODES_SQL),
    (en.enrolment_audit, en.ENROLMENT_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", REPAIR_CASES, ids=[j.__name__ for j, _ in REPAIR_CASES])
def test_repair_jobs_match_reference_sql(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_sf001, sql)


MORE_SQL_CASES = [
    (cb.bot_branch_funnel, cb.BOT_BRANCH_FUNNEL_SQL),
    (c.weekly_consumption_report, c.WEEKLY_CONSUMPTION_REPORT_SQL),
    (en.reconcile_progress, en.RECONCILE_PROGRESS_SQL),
    (en.backfill_completions, en.BACKFILL_COMPLETIONS_SQL),
    (en.backfill_enrol_dates, en.BACKFILL_ENROL_DATES_SQL),
    (tm.flat_events, tm.FLAT_EVENTS_SQL),
    (hl.failure_samples, hl.FAILURE_SAMPLES_SQL),
    (st.enrolment_series_stream, st.ENROLMENT_SERIES_STREAM_SQL),
    (en.enrolment_reconciliation, en.ENROLMENT_RECONCILIATION_SQL),
    (st.request_rate_stream, se.REQUEST_RATE_SERIES_SQL),
    (ct.catalogue_clean, ct.CATALOGUE_CLEAN_SQL),
]


@pytest.mark.parametrize("job,sql", MORE_SQL_CASES, ids=[j.__name__ for j, _ in MORE_SQL_CASES])
def test_more_jobs_match_reference_sql(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_sf001, sql)


USAGE_CASES = [
    (us.textbook_usage_report, us.TEXTBOOK_USAGE_REPORT_SQL),
    (us.district_qr_scans, us.DISTRICT_QR_SCANS_SQL),
    (us.device_usage_summary, us.DEVICE_USAGE_SUMMARY_SQL),
    (us.device_retention, us.DEVICE_RETENTION_SQL),
    (us.course_dropoff_report, us.COURSE_DROPOFF_REPORT_SQL),
    (bk.backup_republish, bk.BACKUP_REPUBLISH_SQL),
    (hy.daily_usage_history, hy.DAILY_USAGE_HISTORY_SQL),
    (ln.learner_progress_export, ln.LEARNER_PROGRESS_EXPORT_SQL),
    (it.question_item_analysis, it.QUESTION_ITEM_ANALYSIS_SQL),
    (sc.qr_scan_conversion, sc.QR_SCAN_CONVERSION_SQL),
    (fc.usage_summary_facts, fc.USAGE_SUMMARY_FACTS_SQL),
    (tr.training_dashboard, tr.TRAINING_DASHBOARD_SQL),
]


@pytest.mark.parametrize("job,sql", USAGE_CASES, ids=[j.__name__ for j, _ in USAGE_CASES])
def test_usage_reports_match_reference_sql(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_sf001, sql)
