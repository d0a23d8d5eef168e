"""Streaming jobs: the final output after a stop and restart equals the batch result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from chalkline.plans import health, series
from chalkline.streaming import jobs


def _arrive_in_two_parts(spark, table, order_col, folder):
    """Write a table as files in two arrival waves (split at the median of ``order_col``)."""
    df = spark.read.parquet(table)
    cut = df.approxQuantile(order_col, [0.5], 0.0)[0]
    first = df.filter(F.col(order_col) <= cut)
    second = df.filter(F.col(order_col) > cut)
    return first, second, folder


def test_enrolment_stream_resumes_without_double_counting(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-test-")
    inbox = os.path.join(work, "inbox")
    first, second, _ = _arrive_in_two_parts(spark, os.path.join(sf001, "telemetry.parquet"), "syncts", inbox)
    schema = first.schema
    first.repartition(3).write.mode("append").parquet(inbox)
    jobs.run_enrolment_series_stream(spark, jobs.stream_source(spark, inbox + "/", schema, max_files=1), work)
    second.repartition(2).write.mode("append").parquet(inbox)
    # a second run on the same checkpoint picks up only the new files
    final = jobs.run_enrolment_series_stream(spark, jobs.stream_source(spark, inbox + "/", schema, max_files=1), work)
    got = {(r.bucket_start, r.enrolments) for r in final.collect()}
    want = {(r.bucket_start, r.enrolments) for r in series.enrolment_series(spark, sf001, "hour", "2023-12-01", "2024-03-01").collect()
            if r.enrolments > 0}
    assert got == want


def test_replay_stream_outputs_each_repaired_line_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="replay-test-")
    inbox = os.path.join(work, "inbox")
    first, second, _ = _arrive_in_two_parts(spark, os.path.join(sf001, "backup_lines.parquet"), "line_no", inbox)
    schema = first.schema
    first.write.mode("append").parquet(inbox)
    jobs.run_replay_failed_stream(spark, jobs.stream_source(spark, inbox + "/", schema, max_files=1), work)
    second.write.mode("append").parquet(inbox)
    repaired, rejected = jobs.run_replay_failed_stream(
        spark, jobs.stream_source(spark, inbox + "/", schema, max_files=1), work
    )
    batch = health.repair_durations(spark, sf001)
    want_ok = sorted((r.file_name, r.line_no, r.value) for r in batch.filter("status = 'repaired'").collect())
    want_bad = sorted((r.file_name, r.line_no, r.value) for r in batch.filter("status = 'rejected'").collect())
    assert sorted(tuple(r) for r in repaired.collect()) == want_ok
    assert sorted(tuple(r) for r in rejected.collect()) == want_bad


def test_rate_stream_equals_batch_series(spark, sf001):
    work = tempfile.mkdtemp(prefix="rate-test-")
    got = jobs.request_rate_stream(spark, sf001, work_dir=work)
    want = series.request_rate_series(spark, sf001)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_sketch_estimates_within_tolerance(spark, sf001):
    est = {(r.day, r.producer): r.devices_estimate for r in series.approx_unique_devices(spark, sf001).collect()}
    t = spark.read.parquet(os.path.join(sf001, "telemetry.parquet"))
    exact = t.groupBy(
        F.date_from_unix_date(F.floor(F.col("ets") / 86_400_000).cast("int")).alias("day"),
        F.col("context.pdata.id").alias("producer"),
    ).agg(F.count_distinct("context.did").alias("n")).collect()
    assert len(exact) == len(est)
    for r in exact:
        e = est[(r.day, r.producer)]
        assert (r.n == 0 and e == 0) or abs(e - r.n) <= 0.05 * r.n
