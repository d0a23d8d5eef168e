"""Files that jobs exchange with the platform: backups, event files, API responses and exports."""

from __future__ import annotations

import csv
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from chalkline.operators.joins import align_metrics
from chalkline.plans import backups, engagement, history, learners, master_data, scans, usage
from chalkline.schemas import TELEMETRY_EVENT
from chalkline.sources.tables import schema_differences


def test_backup_lines_come_back_unchanged(spark, tmp_path):
    """Lines made up for the test, with characters that text files would lose."""
    values = ["", " ", "{broken", "a\nb\r\nc\td", 'say "é" \\u00e9 \\n', " \U0001f600", '{"b": 1,  "a": 1.0}', "null"] * 2
    names = ["2024-01-01-000.json.gz", "2024-01-02 late%20 file.json.gz", "2024-01-05.json.gz", "notes.json.gz"]
    rows = [(folder, name, n, v) for folder in ("denorm", "raw") for name in names for n, v in enumerate(values)]
    path = str(tmp_path / "kept")
    backups.store_backups(spark.createDataFrame(rows, "folder string, file_name string, line_no int, value string"), path)

    def read(start, end, folder="denorm"):
        return sorted((r.file_name, r.line_no, r.value) for r in backups.read_backups(spark, path, folder, start, end).collect())

    every = sorted(r[1:] for r in rows if r[0] == "denorm" and r[1] != "notes.json.gz")
    assert read("2023-12-01", "2024-02-01") == every
    assert read("2024-01-01", "2024-01-01") + read("2024-01-02", "2024-01-05") == every
    assert read("2024-01-03", "2024-01-04") == read("2024-01-01", "2024-01-05", "unknown") == []
    opened = backups.read_backups(spark, path, "denorm", "2024-01-02", "2024-01-04").inputFiles()
    assert opened and all("2024-01-02" in f and "folder=denorm" in f for f in opened)
    backups.run_backup_republish(spark, path, str(tmp_path / "sent"), start="2024-01-01", end="2024-01-05")
    assert sorted(r.value for r in spark.read.parquet(str(tmp_path / "sent")).collect()) == sorted(v for _, _, v in every)


def test_broken_event_lines_reach_the_quarantine_from_the_scan(spark, tmp_path):
    lines = {"2024-01-01-0.json.gz": ['{"mid":"m1","eid":"START","ets":1,"context":{"did":"d"}}', '{"mid":"m2","eid', "not json"],
             "2024-01-02-0.json.gz": ['{"mid":"m3","eid":"END","ets":2}', '{"mid":"m4","ets":2}'], "2024-01-04-0.json.gz": ['{"mid":"m5","eid":"END","ets":3}']}
    for name, own in lines.items():
        with gzip.open(tmp_path / name, "wt") as f:
            f.write("\n".join(own) + "\n")
    backups.run_event_file_ingest(spark, f"{tmp_path}/", str(tmp_path / "out"), "2024-01-01", "2024-01-03")
    events = spark.read.parquet(str(tmp_path / "out" / "events"))
    assert sorted((r.mid, str(r.file_day), r.context and r.context.did) for r in events.collect()) == [("m1", "2024-01-01", "d"), ("m3", "2024-01-02", None)]
    rejected = [r.value for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()]
    assert sorted(rejected) == sorted(['{"mid":"m2","eid', "not json", '{"mid":"m4","ets":2}'])


def save_page(path, kind, number, count, objects):
    os.makedirs(path / kind, exist_ok=True)
    with open(path / kind / f"{number}.json", "w") as f:
        json.dump({"result": {"response": {"count": count, "content": objects}}}, f, indent=1)


def test_master_table_is_replaced_only_by_a_complete_one(spark, tmp_path):
    """Responses made up for the test."""
    table = str(tmp_path / "master")
    save_page(tmp_path / "one", "organisations", 0, 3, [{"id": "01", "orgName": " A \"b\" ", "slug": "", "isTenant": True}, {"id": "02", "isTenant": False}])
    save_page(tmp_path / "one", "locations", 0, 1, [{"id": "007", "name": "É", "type": "State"}])
    assert master_data.refresh_master(spark, str(tmp_path / "one"), table).collect() == []
    save_page(tmp_path / "one", "organisations", 1, 3, [{"id": "03", "orgName": "C", "isTenant": True}])
    want = [("location", "007", "É", None, None, "State"), ("tenant", "01", ' A "b" ', "", None, None), ("tenant", "03", "C", None, None, None)]
    assert sorted(map(tuple, master_data.refresh_master(spark, str(tmp_path / "one"), table).collect())) == want
    save_page(tmp_path / "two", "organisations", 0, 0, [])
    assert sorted(map(tuple, master_data.refresh_master(spark, str(tmp_path / "two"), table).collect())) == want
    save_page(tmp_path / "two", "locations", 0, 0, [])
    assert master_data.refresh_master(spark, str(tmp_path / "two"), table).collect() == []


def test_export_has_one_file_with_header_per_batch(spark, sf0001, tmp_path):
    learners.run_learner_progress_export(spark, sf0001, str(tmp_path / "out"))
    rows = learners.learner_progress_export(spark, sf0001).collect()
    wanted = {}
    for r in rows:
        wanted.setdefault((r.courseid, r.batchid), []).append(r.userid)
    found = {}
    for folder, _, files in os.walk(tmp_path / "out"):
        for name in (f for f in files if f.endswith(".csv")):
            key = tuple(part.split("=")[1] for part in folder.split(os.sep)[-2:])
            assert key not in found
            with open(os.path.join(folder, name), newline="") as f:
                found[key] = [r["userid"] for r in csv.DictReader(f)]
    assert found == {k: sorted(v) for k, v in wanted.items()}


def events(spark, rows):
    """Telemetry of (mid, content, device, event time, arrival in days), all of them plays."""
    made = [json.dumps({"mid": m, "eid": "START", "ets": ets * 86_400_000, "syncts": at * 86_400_000, "object": {"id": content},
                        "context": {"did": did, "pdata": {"id": "x.y.app"}}, "edata": {"type": "content", "mode": "play"}}) for m, content, did, ets, at in rows]
    return spark.createDataFrame([(e,) for e in made], "line string").select(F.from_json("line", TELEMETRY_EVENT).alias("e")).select("e.*")


def test_usage_history_is_the_same_however_arrivals_are_cut(spark, tmp_path):
    """Late events and copies made up for the test."""
    rows = [("a", "c", "d1", 1, 1), ("b", "c", "d1", 1, 2), ("a", "c", "d1", 1, 9), ("c", "c", "d2", 9, 9), ("d", "c", "d3", 1, 12), ("e", "c", None, 20, 20)]
    want = [(1, 3, 3, 2, 12), (9, 1, 1, 1, 9), (20, 1, 1, 0, 20)]

    def days(df):
        def day(d):
            return d.toordinal() - 719163
        return sorted((day(r.event_date), r.events, r.plays, r.devices, day(r.updated_on)) for r in df.collect())

    def files():
        return {f: os.stat(f).st_mtime_ns for f in map(str, (tmp_path / "daily" / "usage").rglob("*.parquet"))}

    telemetry = events(spark, rows)
    assert days(history.update_usage_history(spark, telemetry, str(tmp_path / "once"), run_days=100)) == want
    history.update_usage_history(spark, telemetry.filter("syncts < 10 * 86400000L"), str(tmp_path / "daily"), run_days=1)
    before = files()
    assert days(history.update_usage_history(spark, telemetry, str(tmp_path / "daily"), run_days=1)) == want
    assert {f for f in before if "1970-01-10" in f} <= files().keys() and not {f for f in before if "1970-01-02" in f} & files().keys()
    history.take_in(spark, telemetry.filter("syncts = 9 * 86400000L"), str(tmp_path / "daily"), history.dt.date(1970, 1, 10))
    assert days(history.update_usage_history(spark, telemetry, str(tmp_path / "daily"))) == want
    assert history.update_usage_history(spark, telemetry.limit(0), str(tmp_path / "none")).collect() == []


def test_play_whose_copies_name_different_books_counts_in_each(spark):
    plays = events(spark, [("m", "c1", "d1", 1, 1), ("m", "c2", "d1", 1, 2), ("m", "c1", "d2", 1, 3)])
    book = ("TextBook", "ch", "n", "b", "m", "g", "s")
    catalogue = spark.createDataFrame([("c1", "b1", "Resource", *[None] * 6), ("c2", "b2", "Resource", *[None] * 6), ("b1", None, *book), ("b2", None, *book)],
                                      "identifier string, tb_id string, contentType string, channel string, name string, board string, medium string, gradeLevel string, subject string")
    rows = usage.textbook_usage(plays, catalogue, spark.createDataFrame([("ch", "slug")], "id string, slug string")).collect()
    assert sorted((r.identifier, r.plays, r.devices) for r in rows) == [("b1", 1, 2), ("b2", 1, 1)]


def test_plays_belong_to_the_latest_scan_within_the_time(spark):
    """Scans and plays made up for the test, in minutes; two codes are scanned at once."""
    rows = [("d1", "A", 10), ("d1", None, 39), ("d1", None, 40), ("d1", "B", 41), ("d1", "C", 41), ("d1", None, 41), ("d1", None, 72), ("d2", "A", 5), ("d2", None, 4)]
    made = [json.dumps({"mid": str(k), "ets": at * 60_000, "context": {"did": did}, "eid": "SEARCH" if code else "START",
                        "object": {"id": code or "c", "type": "qr"}, "edata": {"type": "content", "mode": "play"}}) for k, (did, code, at) in enumerate(rows * 2)]
    events = spark.createDataFrame([(e,) for e in made], "line string").select(F.from_json("line", TELEMETRY_EVENT).alias("e")).select("e.*")
    got = sorted(map(tuple, scans.scan_conversion(events).collect()))
    assert got == [("A", 2, 2, 1, 0.5, 1740.0), ("B", 1, 1, 1, 1.0, 0.0), ("C", 1, 1, 1, 1.0, 0.0)]


def test_series_with_different_gaps_align(spark):
    one, two, three = (spark.createDataFrame(rows, f"day int, {name} int") for name, rows in
                       (("a", [(1, 1), (2, 2)]), ("b", [(2, 20), (4, None)]), ("c", [(1, 100), (3, 300)])))
    aligned = align_metrics([one, two, three], ["day"])
    assert sorted(map(tuple, aligned.collect())) == [(1, 1, None, 100), (2, 2, 20, None), (3, None, None, 300), (4, None, None, None)]
    assert sorted(map(tuple, align_metrics([one, two, three], ["day"], fill=0).collect()))[3] == (4, 0, 0, 0)


def test_changed_telemetry_table_fails_with_the_names_of_its_fields(spark, tmp_path):
    table = events(spark, [("m", "c", "d", 1, 1)])
    assert schema_differences(table.schema, TELEMETRY_EVENT) == []
    edata = F.col("edata").dropFields("mode").withField("size", F.lit("5"))
    table.withColumn("edata", edata).drop("mid").withColumn("extra", F.lit(1)).write.parquet(str(tmp_path / "telemetry.parquet"))
    with pytest.raises(ValueError, match="telemetry: mid is missing; edata.mode is missing; edata.size is string instead of int"):
        engagement.engagement_daily_report(spark, str(tmp_path))
