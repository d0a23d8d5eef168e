"""Plan shape: no Python evaluation, no Cartesian products, one telemetry scan
for the daily metrics, and filters that reach the Parquet scan."""

from __future__ import annotations

import re

import pytest

from chalkline.plans import (
     engagement, enrolments,
    telemetry,
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_metrics_scan_telemetry_once_with_pushed_range(spark, sf0001):
    plan = _plan(engagement.engagement_daily_report(spark, sf0001))
    scans = re.findall(r"FileScan parquet [^\n]*telemetry\.parquet[^\n]*", plan)
    assert len(scans) == 1
    assert "GreaterThanOrEqual(ets," in scans[0] and "LessThan(ets," in scans[0]
