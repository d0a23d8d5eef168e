"""Results do not depend on the session time zone: every date and local bucket
is computed from epoch values."""

from __future__ import annotations

import pytest

from chalkline.plans import consumption, courses, engagement, enrolments, series

JOBS = [consumption.daily_plays_by_type, series.enrolment_series, series.event_series_2h,
        courses.batch_dates_normalised, enrolments.backfill_completions, engagement.portal_funnel]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_in_another_session_zone(spark, sf0001, job):
    utc = sorted(tuple(r) for r in job(spark, sf0001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = sorted(tuple(r) for r in job(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
