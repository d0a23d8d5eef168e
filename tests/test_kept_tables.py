"""Tables that jobs keep between runs: what a run replaces, and what it leaves alone."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from chalkline.plans import enrolments, series
from chalkline.sources import sinks, versions
from chalkline.streaming import jobs


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="kept-")


def files(path):
    """Every data file with the time of its last change."""
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(os.path.join(path, "*", "*.parquet"))}


def test_merge_rewrites_only_partitions_with_patched_keys(spark, folder):
    schema = "id long, batch string, name string, n int"
    rows = [(i, f"{i % 5:03d}", f"name {i}", i) for i in range(50)]
    table = os.path.join(folder, "table")
    sinks.append_history(spark.createDataFrame(rows, schema), table, "batch")
    before = files(table)
    patch = spark.createDataFrame([(7, "002", None), (12, "002", "new name"), (99, "007", "added")], "id long, batch string, name string")
    assert sorted(sinks.merge_partitions(spark, table, patch, ["id", "batch"], "batch")) == ["002", "007"]
    after = files(table)
    same = {f for f in before if "batch=002" not in f}
    assert len({os.path.dirname(f) for f in same}) == 4 and all(after.get(f) == before[f] for f in same)
    assert not any(f in after for f in before if "batch=002" in f)
    want = {i: (b, {7: None, 12: "new name"}.get(i, name), n) for i, b, name, n in rows} | {99: ("007", "added", None)}
    got = spark.read.schema(schema).parquet(table).collect()
    assert {r.id: (r.batch, r.name, r.n) for r in got} == want and len(got) == 51
    assert sinks.merge_partitions(spark, table, patch.limit(0), ["id", "batch"], "batch") == []
    assert files(table) == after


def test_patches_in_one_join_equal_patches_one_by_one(spark):
    target = spark.createDataFrame([(i, f"a{i}", f"b{i}", {"x": i}) for i in range(6)], "id int, a string, b string, m map<string,int>")
    patches = [spark.createDataFrame([(1, "A", None), (2, None, "B")], "id int, a string, b string"),
               spark.createDataFrame([(2, "late"), (3, None)], "id int, a string"),
               spark.createDataFrame([(3, {"y": 1}), (4, None)], "id int, m map<string,int>")]
    one_by_one = target
    for p in patches:
        one_by_one = sinks.upsert(one_by_one, p, ["id"])
    folded = sinks.patch_rows(target, patches, ["id"])
    assert sorted(folded.collect()) == sorted(one_by_one.collect())
    assert folded._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    unknown = spark.createDataFrame([(77, "A")], "id int, a string")
    assert sinks.patch_rows(target, [unknown], ["id"]).count() == 6


def test_reconciliation_repairs_the_kept_table_in_place(spark, sf0001, folder):
    for _ in range(2):
        enrolments.run_enrolment_reconciliation(spark, sf0001, folder, dry_run=False)
    source = spark.read.parquet(os.path.join(sf0001, "user_enrolments.parquet"))
    want = {tuple(r[k] for k in enrolments.KEY): r for r in enrolments.enrolment_reconciliation_patched_table(spark, sf0001).collect()}
    got = spark.read.schema(source.schema).parquet(os.path.join(folder, "user_enrolments")).select(*source.columns).collect()
    assert {tuple(r[k] for k in enrolments.KEY): r for r in got} == want and len(got) == len(want)


def test_rate_history_keeps_newest_samples_and_drops_old_days(spark, folder):
    """Telemetry made up for the test: only arrival times matter."""
    day = 86_400_000
    start = int(dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)

    def run(name, arrivals, as_of):
        root = os.path.join(folder, name)
        spark.createDataFrame([(a, i) for a, n in arrivals.items() for i in range(n)], "syncts long, i int") \
            .write.parquet(os.path.join(root, "telemetry.parquet"))
        return {str(r.time_local): r.tps for r in series.run_request_rate_series(spark, root, history, as_of, days=3).collect()}

    history = os.path.join(folder, "history")
    assert run("one", {start: 5, start + day: 5, start + 2 * day: 901}, "2024-02-04") == {
        "2024-02-01 05:30:00": 1, "2024-02-02 05:30:00": 1, "2024-02-03 05:30:00": 2}
    # the next run sees more requests of the third day, none of the second any more, and a fifth day
    assert run("two", {start + 2 * day: 1801, start + 4 * day: 1}, "2024-02-06") == {"2024-02-03 05:30:00": 3, "2024-02-05 05:30:00": 1}
    shutil.copytree(versions.version_path(history, 1), versions.version_path(history, 2), ignore=shutil.ignore_patterns("*SUCCESS*", "part*"))
    assert versions.newest_number(spark, history) == 1
    assert versions.newest_version(spark, history, below=1).count() == 3
    assert versions.newest_version(spark, os.path.join(folder, "none")) is None


def test_repeated_stream_batch_is_published_once(spark, sf0001, folder, monkeypatch):
    sent = []

    def publish(df, value, fmt, options, key):
        sent.extend(r.key for r in df.select(key.alias("key")).collect())

    monkeypatch.setattr(jobs, "publish_events", publish)
    source = jobs.stream_source(spark, os.path.join(sf0001, "backup_lines.parquet"), spark.read.parquet(os.path.join(sf0001, "backup_lines.parquet")).schema)
    repaired, _ = jobs.run_replay_failed_stream(spark, source, folder, publish_options={"topic": "replay"})
    want = sorted(f"{r.file_name}:{r.line_no}" for r in repaired.collect())
    assert want and sorted(sent) == want
    # a run that stopped after the last batch was sent and before the stream noted its end
    stopped = os.path.join(tempfile.mkdtemp(prefix="kept-"), "stopped")
    last = max((f for f in os.listdir(os.path.join(folder, "checkpoint", "commits")) if f.isdigit()), key=int)
    shutil.copytree(folder, stopped, ignore=lambda path, names: {last, f".{last}.crc"} if path.endswith("commits") else set())
    again, _ = jobs.run_replay_failed_stream(spark, source, stopped, publish_options={"topic": "replay"})
    assert sorted(sent) == want and again.count() == len(want)
