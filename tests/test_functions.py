"""Column functions and operators on small hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F
from pyspark.sql import types as T

from chalkline.functions import dates, maps, text
from chalkline.operators.aggregates import Metric, conditional_counts, distinct_count
from chalkline.operators.windows import first_arrivals
from chalkline.sources.sinks import delete_keys, upsert


def test_dates_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        # 2024-01-01T20:00:00Z is already 2 January in UTC+05:30
        ms = 1704139200000
        row = spark.range(1).select(
            dates.utc_date_of_ms(F.lit(ms)).alias("d"),
            dates.utc_date_of_ts(F.timestamp_millis(F.lit(ms))).alias("d2"),
            dates.iso_utc_text_of_ms(F.lit(ms + 123)).alias("iso"),
            dates.ntz_from_epoch_seconds(F.lit(ms // 1000 + 19800)).alias("local"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.d == dt.date(2024, 1, 1)
    assert row.d2 == dt.date(2024, 1, 1)
    assert row.iso == "2024-01-01T20:00:00.123Z"
    assert row.local == dt.datetime(2024, 1, 2, 1, 30)


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [("Hindi, Hindi,,English", '["a","b"]', "Class 10, Class 2"), (None, "plain", "Other"), ("", None, None)],
        "m string, raw string, g string",
    )
    rows = df.select(
        text.dedupe_list("m").alias("l"), text.list_or_text("raw").alias("t"), text.first_grade_number("g").alias("n")
    ).collect()
    assert rows[0].l == ["Hindi", "English"] and rows[0].t == "a,b" and rows[0].n == 10
    assert rows[1].l == [] and rows[1].t == "plain" and rows[1].n is None
    assert rows[2].l == [] and rows[2].t == "" and rows[2].n is None


def test_map_functions(spark):
    schema = "cs map<string,int>, leaves array<string>, n int"
    df = spark.createDataFrame(
        [({"a": 2, "b": 2, "stale": 1}, ["a", "b"], 2), ({"a": 1}, ["a", "b"], 2), (None, ["a"], 1), ({}, [], 0)], schema
    )
    pruned = maps.prune_status_map("cs", "leaves")
    rows = df.select(
        pruned.alias("p"), maps.status_map_changed("cs", pruned).alias("changed"), maps.flag_completed(pruned, "n").alias("done")
    ).collect()
    assert rows[0].p == {"a": 2, "b": 2} and rows[0].changed and rows[0].done
    assert rows[1].p == {"a": 1} and not rows[1].changed and not rows[1].done
    assert rows[2].p is None and not rows[2].changed and not rows[2].done
    assert rows[3].p == {} and not rows[3].done


def test_merge_maps_later_wins_and_append_by_id(spark):
    df = spark.createDataFrame(
        [({"x": 1.0, "y": 2.0}, {"y": 3.0, "z": 4.0}, ['{"attempt_id":"a1"}'], ['{"attempt_id":"a1"}', '{"attempt_id":"a2"}'])],
        "m1 map<string,double>, m2 map<string,double>, old array<string>, new array<string>",
    )
    row = df.select(maps.merge_maps("m1", "m2").alias("m"), maps.append_new_by_id("old", "new").alias("d")).first()
    assert row.m == {"x": 1.0, "y": 3.0, "z": 4.0}
    assert row.d == ['{"attempt_id":"a1"}', '{"attempt_id":"a2"}']


def test_merging_many_entries_takes_time_in_proportion(spark):
    """20,000 entries of one row, each replaced once, merge in seconds and in the order of the kept entries."""
    n = 20_000
    row = spark.range(1).select(
        F.expr(f"transform(sequence(0, {2 * n - 1}), i -> struct(concat('k', i % {n}) AS key, i AS value))").alias("entries"),
        F.expr(f"transform(sequence(0, {n - 1}), i -> concat('{{\"attempt_id\":\"', i, '\"}}'))").alias("old"),
        F.expr(f"transform(sequence({n // 2}, {n + 9}), i -> concat('{{\"attempt_id\":\"', i, '\"}}'))").alias("new"))
    started = time.time()
    merged, details = row.select(maps.merge_entries("entries"), maps.append_new_by_id("old", "new")).first()
    assert time.time() - started < 30
    assert merged == {f"k{i}": n + i for i in range(n)}
    assert details == [f'{{"attempt_id":"{i}"}}' for i in range(n + 10)]


def test_merging_odd_entries(spark):
    items = ['{"attempt_id":"a"}', '{"x":1}', "broken"]
    df = spark.createDataFrame([(None, {}, None, items), ({"x": None}, {"x": 1.0}, items, items[::-1]), ({"x": 1.0}, {"x": None}, [], [])],
                               "m1 map<string,double>, m2 map<string,double>, old array<string>, new array<string>")
    rows = df.select(maps.merge_maps("m1", "m2").alias("m"), maps.append_new_by_id("old", "new").alias("d")).collect()
    assert [r.m for r in rows] == [{}, {"x": 1.0}, {"x": None}]
    assert [r.d for r in rows] == [items, items + ["broken", '{"x":1}'], []]


def test_conditional_counts_against_brute_force(spark):
    rows = [
        ("d1", "m1", "a", 1), ("d1", "m1", "a", 1),  # a re-delivered copy
        ("d1", "m2", "a", 1), ("d1", "m3", "b", 0), (None, "m4", "a", 1), ("d2", "m5", "a", 1), ("d2", "m6", "b", 1),
    ]
    df = spark.createDataFrame([(*r, at) for at, r in enumerate(rows)], "did string, mid string, kind string, day int, syncts int")
    metrics = [Metric("uniq_a", "kind = 'a'"), Metric("total_a", "kind = 'a'", distinct=False),
               Metric("uniq_b", "kind = 'b'")]
    got = {r.day: r.asDict() for r in conditional_counts(df, ["day"], metrics).collect()}
    for day in (0, 1):
        sel = [r for r in rows if r[3] == day and r[0] is not None]
        want = {
            "uniq_a": len({r[0] for r in sel if r[2] == "a"}),
            "total_a": len({r[1] for r in sel if r[2] == "a"}),
            "uniq_b": len({r[0] for r in sel if r[2] == "b"}),
        }
        assert {k: got[day][k] for k in want} == want


def test_distinct_count_and_first_arrivals(spark):
    df = spark.createDataFrame(
        [("k", "v1", 3), ("k", "v1", 1), ("k", "v2", 2), ("j", None, 5)], "key string, v string, ts int"
    )
    counts = {r.key: r.n for r in distinct_count(df, ["key"], "v", "n").collect()}
    assert counts == {"k": 2}
    firsts = {r.v: r.ts for r in first_arrivals(df.select("v", "ts", "key"), key="v", order="ts").collect()}
    assert firsts["v1"] == 1 and firsts["v2"] == 2


def test_upsert_sets_only_patched_columns_and_clears_with_null(spark):
    target = spark.createDataFrame([("d1", "S", "D", 1), ("d2", "S2", "D2", 2)], "id string, s string, d string, n int")
    patch = spark.createDataFrame([("d1", None, None), ("d3", "S3", None)], "id string, s string, d string")
    out = {r.id: r for r in upsert(target, patch, ["id"]).collect()}
    assert out["d1"].s is None and out["d1"].d is None and out["d1"].n == 1
    assert out["d2"].s == "S2" and out["d2"].n == 2
    assert out["d3"].s == "S3" and out["d3"].n is None
    twice = upsert(upsert(target, patch, ["id"]), patch, ["id"])
    assert sorted(twice.collect()) == sorted(upsert(target, patch, ["id"]).collect())


def test_delete_keys_keeps_other_rows_and_removed_copy(spark):
    target = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "k string, v int")
    keys = spark.createDataFrame([("a",), ("z",)], T.StructType([T.StructField("k", T.StringType())]))
    kept, removed = delete_keys(target, keys, ["k"])
    assert [r.k for r in kept.collect()] == ["b"]
    assert [r.k for r in removed.collect()] == ["a"]


def test_collect_merged_folds_in_order(spark):
    df = spark.createDataFrame(
        [("u", 2, {"a": 2.0, "b": 1.0}, ["x"]), ("u", 1, {"a": 1.0}, ["w"]), ("v", 1, None, None)],
        "k string, t int, m map<string,double>, l array<string>",
    )
    rows = {r.k: r for r in maps.collect_merged(df, ["k"], ["m"], ["l"], order="t").collect()}
    assert rows["u"].m == {"a": 2.0, "b": 1.0} and rows["u"].l == ["w", "x"]
    assert rows["v"].l == []


def test_conditional_counts_two_entities_random_rows(spark):
    import random

    rng = random.Random(7)
    rows = []
    for i in range(400):
        mid = f"m{rng.randrange(150)}"  # repeated ids stand for re-delivered copies, which may differ
        rows.append((rng.choice([0, 1]), mid, rng.choice(["d1", "d2", "d3", None]), rng.choice(["s1", "s2", None]),
                     rng.choice(["a", "b"])))
    df = spark.createDataFrame([(*r, at) for at, r in enumerate(rows)], "day int, mid string, did string, sid string, kind string, syncts int")
    metrics = [Metric("ua", "kind = 'a'"), Metric("ta", "kind = 'a'", distinct=False),
               Metric("us", "kind = 'b'", entity="sid"), Metric("ts", "kind = 'b'", distinct=False, entity="sid")]
    got = {r.day: r.asDict() for r in conditional_counts(df, ["day"], metrics).collect()}
    first = {}  # of the copies that match a metric, the first to arrive counts, in its own day only
    for r in rows:
        if r[2 if r[4] == "a" else 3] is not None:
            first.setdefault(r[1], r)
    for day in (0, 1):
        sel = [r for r in first.values() if r[0] == day]
        want = {
            "ua": len({r[2] for r in sel if r[4] == "a" and r[2] is not None}),
            "ta": len({r[1] for r in sel if r[4] == "a" and r[2] is not None}),
            "us": len({r[3] for r in sel if r[4] == "b" and r[3] is not None}),
            "ts": len({r[1] for r in sel if r[4] == "b" and r[3] is not None}),
        }
        assert {k: got.get(day, {}).get(k, 0) for k in want} == want


def test_daily_report_is_the_four_metric_groups(spark, sf001):
    from chalkline.plans import engagement as eg

    report = {(r.date, r.metric): r.value for r in eg.engagement_daily_report(spark, sf001).collect()}
    parts = {}
    for job in (eg.engagement_onboarding_metrics, eg.engagement_tap_metrics, eg.engagement_scan_metrics,
                eg.engagement_play_metrics):
        parts.update({(r.date, r.metric): r.value for r in job(spark, sf001).collect()})
    assert report == parts and len({m for _, m in report}) == 36
    wide = eg.engagement_consolidated(spark, sf001).collect()
    assert len(wide[0]) == 36
    assert all(row[m] == report[(row.date, m)] for row in wide for m in eg.CONSOLIDATED_ORDER)
