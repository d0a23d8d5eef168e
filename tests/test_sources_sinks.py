"""Readers and writers on small files written by the tests into fresh folders.

The event lines, reports and API responses below are made up for the tests.
"""

from __future__ import annotations

import gzip
import json
import os
import tempfile

from pyspark.sql import functions as F

from chalkline.schemas import TELEMETRY_EVENT
from chalkline.sources import sinks, tables


def _folder() -> str:
    return tempfile.mkdtemp(prefix="chalkline-io-")


def test_read_events_plain_and_gzip_with_declared_schema(spark):
    d = _folder()
    ev = {"mid": "m1", "eid": "START", "ets": 1704067200000, "context": {"did": "d1", "pdata": {"id": "org.demo.app"}},
          "unknown_field": 1}
    with open(os.path.join(d, "a.json"), "w") as f:
        f.write(json.dumps(ev) + "\n")
    with gzip.open(os.path.join(d, "b.json.gz"), "wt") as f:
        f.write(json.dumps({**ev, "mid": "m2"}) + "\n")
    df = tables.read_events(spark, os.path.join(d, "*"), TELEMETRY_EVENT)
    assert df.schema == TELEMETRY_EVENT
    assert sorted(r.mid for r in df.select("mid").collect()) == ["m1", "m2"]


def test_read_dated_takes_whole_days_and_file_day(spark):
    d = _folder()
    for day in ("2024-01-01", "2024-01-02", "2024-01-03"):
        with open(os.path.join(d, f"{day}-000-0.json"), "w") as f:
            f.write(json.dumps({"mid": day, "eid": "X", "ets": 1}) + "\n")
    df = tables.read_dated(spark, f"{d}/", "2024-01-02", "2024-01-09", TELEMETRY_EVENT)
    rows = sorted((r.mid, str(r.file_day)) for r in df.select("mid", "file_day").collect())
    assert rows == [("2024-01-02", "2024-01-02"), ("2024-01-03", "2024-01-03")]


def test_raw_lines_csv_reports_and_response_rows(spark):
    d = _folder()
    with open(os.path.join(d, "lines.json"), "w") as f:
        f.write('{"a": 1}\n{"broken"\n')
    raw = tables.read_raw_events(spark, os.path.join(d, "lines.json"))
    assert [r.value for r in raw.select("value").collect()] == ['{"a": 1}', '{"broken"']
    os.makedirs(os.path.join(d, "csv"))
    for name, n in (("DAU", 5), ("Launched", 2)):
        with open(os.path.join(d, "csv", f"{name}.csv"), "w") as f:
            f.write(f"date,count\n2024-01-01,{n}\n")
    rep = tables.read_csv_reports(spark, os.path.join(d, "csv", "*.csv"))
    assert sorted((r.report, r["count"]) for r in rep.collect()) == [("DAU", "5"), ("Launched", "2")]
    with open(os.path.join(d, "resp.json"), "w") as f:
        json.dump({"result": {"response": {"content": [{"id": "t1", "slug": "one"}, {"id": "t2", "slug": None}]}}}, f, indent=2)
    rows, total = tables.read_response_rows(spark, os.path.join(d, "resp.json"), "result.response.content", "id string, slug string")
    assert sorted((r.id, r.slug) for r in rows.collect()) == [("t1", "one"), ("t2", None)] and total is None


def test_write_report_labels_fills_and_partitions(spark):
    d = _folder()
    df = spark.createDataFrame([("s1", "2024-01-01", None, 1), ("s2", "2024-01-02", "x", 2)],
                               "slug string, date string, name string, Status int")
    sinks.write_report(df, os.path.join(d, "r"), partition_by=["slug"])
    back = spark.read.option("header", True).csv(os.path.join(d, "r"))
    rows = {r.slug: r for r in back.collect()}
    assert set(back.columns) == {"Date", "name", "Status", "slug"}
    assert rows["s1"].name == "unknown" and rows["s1"].Status == "Ongoing" and rows["s2"].Status == "Expired"
    assert {f for f in os.listdir(os.path.join(d, "r")) if f.startswith("slug=")} == {"slug=s1", "slug=s2"}


def test_single_file_and_history_rerun(spark):
    d = _folder()
    df = spark.range(5).withColumn("v", F.col("id") * 2)
    sinks.write_single_file(df, os.path.join(d, "one"), order_by=["id"])
    assert len([f for f in os.listdir(os.path.join(d, "one")) if f.endswith(".csv")]) == 1
    hist = os.path.join(d, "hist")
    day1 = spark.createDataFrame([("2024-01-01", "DAU", 1), ("2024-01-02", "DAU", 2)], "date string, metric string, value long")
    sinks.append_history(day1, hist)
    rerun = spark.createDataFrame([("2024-01-02", "DAU", 5)], "date string, metric string, value long")
    sinks.append_history(rerun, hist)
    sinks.append_history(rerun, hist)
    got = sorted((str(r.date), r.value) for r in spark.read.parquet(hist).collect())
    assert got == [("2024-01-01", 1), ("2024-01-02", 5)]


def test_publish_to_files_on_a_dry_run(spark):
    d = _folder()
    df = spark.createDataFrame([("a", 1)], "k string, n int")
    sinks.publish_events(df, path=os.path.join(d, "out"))
    lines = spark.read.text(os.path.join(d, "out")).collect()
    assert [json.loads(r.value) for r in lines] == [{"k": "a", "n": 1}]


def test_consolidate_metric_files_fills_gaps_in_order(spark):
    from chalkline.plans.engagement import consolidate_metric_files

    d = _folder()
    for name, rows in (("DAU", [("2024-01-01", 5), ("2024-01-02", 6)]), ("New_Users", [("2024-01-02", 1)])):
        with open(os.path.join(d, f"{name}.csv"), "w") as f:
            f.write("date,count\n" + "".join(f"{a},{b}\n" for a, b in rows))
    wide = consolidate_metric_files(spark, os.path.join(d, "*.csv"), ["DAU", "New_Users", "Launched"])
    assert wide.columns == ["date", "DAU", "New_Users", "Launched"]
    assert [tuple(r)[1:] for r in wide.collect()] == [(5, 0, 0), (6, 1, 0)]


def test_daily_rollup_with_chosen_dimensions(spark, sf0001):
    from chalkline.plans.series import rollup

    t = spark.read.parquet(os.path.join(sf0001, "telemetry.parquet"))
    r = rollup(t, 86400, ["producer"])
    assert r.columns[:2] == ["hour", "producer"]
    total = r.agg(F.sum("total_count")).first()[0]
    # a message counts once per (day, producer); copies in one group never add
    per_group = t.select(F.floor(F.col("ets") / 86_400_000).alias("d"), F.col("context.pdata.id").alias("p"), "mid")
    assert total == per_group.distinct().count()
