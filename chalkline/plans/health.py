"""Pipeline health and event repair over backed-up pipeline lines.

Lines are kept as text and parsed once per job, by one strict test that all
jobs share (``parsed``). Events are ``VARIANT`` values. Repairs edit them as a
``map<string, variant>`` and serialise them back, so fields that the job does
not know about survive unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline import config
from chalkline.functions.dates import iso_utc_text_of_ms, utc_date_of_ts
from chalkline.operators.windows import top_k
from chalkline.session import checkpoint_dir
from chalkline.sources.sinks import append_history, publish_events
from chalkline.sources.tables import read_table

NULL_LABEL = "Null"
FAILURE_KEYS = ["pid", "eid", "ver", "validation_error"]
NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def backup_lines(spark: SparkSession, root: str, folders: list[str] | None = None) -> DataFrame:
    lines = read_table(spark, root, "backup_lines")
    if folders:
        lines = lines.filter(F.col("folder").isin(folders))
    return lines


def file_day(col: str = "file_name") -> Column:
    """The day a backup file was written: the date in the first 10 characters of its name."""
    return F.try_to_date(F.substring(F.col(col), 1, 10), "yyyy-MM-dd")


def parsed(lines: DataFrame) -> DataFrame:
    """The lines with ``readable``, whether the whole line is one valid JSON value, and that value as ``event``.

    Spark's parser stops after the first value and overlooks what follows. The line
    is therefore read as a list that ends with the line's length: only if nothing
    follows the value, the length comes second. Of repeated keys the last one counts.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_parse_json(F.concat(F.lit("["), "value", F.lit(","), F.length("value").cast("string"), F.lit("]")))
    # later filters can't be pushed below a generator, where they would parse the line again
    rows = lines.select("*", F.inline(F.array(F.struct(listed.alias("__listed")))))
    alone = (F.try_variant_get("__listed", "$[1]", "int") == F.length("value")) & F.try_variant_get("__listed", "$[2]", "variant").isNull()
    rows = rows.withColumn("readable", F.coalesce(alone, F.lit(False)))
    return rows.withColumn("event", F.when(F.col("readable"), F.try_variant_get("__listed", "$[0]", "variant"))).drop("__listed")


def text_at(path: str) -> Column:
    """The event's field at ``path`` as text, null when absent."""
    return F.try_variant_get("event", path, "string")


def variant_type(v: Column, path: str) -> Column:
    """Type name of the value at ``path`` (e.g. STRING, BIGINT, OBJECT<...>), null when absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_number_type(t: Column) -> Column:
    return t.isin(list(NUMBER_TYPES)) | t.startswith("DECIMAL")


# ------------------------------------------------------------ failures ----

def preprocessor_failures(lines: DataFrame) -> DataFrame:
    """Failed lines from the preprocessor with their group keys as text."""
    failed = parsed(lines.filter(F.col("folder") == "failed")).filter(text_at("$.metadata.src") == "PipelinePreprocessor")
    return failed.select(
        "file_name", "line_no", "value",
        text_at("$.context.pdata.pid").alias("pid"),
        text_at("$.eid").alias("eid"),
        text_at("$.context.pdata.ver").alias("ver"),
        text_at("$.metadata.validation_error").alias("validation_error"),
    )


def failure_groups(lines: DataFrame) -> DataFrame:
    """Failures per (pid, eid, ver, validation_error) with one sample line each (smallest file and line)."""
    f = preprocessor_failures(lines)
    return f.groupBy(*FAILURE_KEYS).agg(
        F.count("*").alias("failures"),
        F.min_by("value", F.struct("file_name", "line_no")).alias("sample"),
    )


def failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Preprocessor failures by producer pid, event kind, producer version and validation error, largest first."""
    g = failure_groups(backup_lines(spark, root, ["failed"]))
    return g.select(*FAILURE_KEYS, "failures").orderBy(F.col("failures").desc(), *[F.col(k).asc_nulls_first() for k in FAILURE_KEYS])


def _ranked_order() -> list[Column]:
    return [F.col("failures").desc(), *[F.col(k).asc_nulls_first() for k in FAILURE_KEYS]]


def failure_samples(spark: SparkSession, root: str, top: int | None = None) -> DataFrame:
    """One whole example failed event per failure group; null keys shown as 'Null'. ``top`` keeps the largest groups."""
    g = failure_groups(backup_lines(spark, root, ["failed"]))
    if top is not None:
        g = g.orderBy(*_ranked_order()).limit(top)
    return g.select(*[F.coalesce(F.col(k), F.lit(NULL_LABEL)).alias(k) for k in FAILURE_KEYS], "failures", "sample")


def write_failure_samples(spark: SparkSession, root: str, path: str, top: int | None = None) -> None:
    """Write the samples partitioned by pid."""
    failure_samples(spark, root, top).write.mode("overwrite").partitionBy("pid").json(path)


def top_failure_groups(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` largest preprocessor failure groups, ranked."""
    g = failure_groups(backup_lines(spark, root, ["failed"])).select(*FAILURE_KEYS, "failures")
    return top_k(g, _ranked_order(), k).select("rank", *FAILURE_KEYS, "failures")


# -------------------------------------------------------------- repairs ----

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


REPLAY_FOLDERS = ["failed", "lp", "extractor_failed"]


def has_text_duration() -> Column:
    """Whether the event failed in the validator and carries its duration as text."""
    return (text_at("$.metadata.src") == "TelemetryValidator") & (variant_type(F.col("event"), "$.edata.duration") == "STRING")


def _entries(path: str) -> Column:
    return F.try_variant_get("event", path, "map<string,variant>")


def _with_entry(entries: Column, key: str, value: Column) -> Column:
    return F.map_concat(F.map_filter(entries, lambda k, v: k != key), F.create_map(F.lit(key), value))


def _with_number_duration() -> Column:
    """The event as text, with its duration as a number, no metadata and a flag that names the correction."""
    edata = _with_entry(_entries("$.edata"), "duration", text_at("$.edata.duration").cast("double").cast("variant"))
    flags = _with_entry(F.coalesce(_entries("$.flags"), F.create_map().cast("map<string,variant>")), "duration_corrected", F.lit(True).cast("variant"))
    event = _with_entry(_entries("$"), "edata", F.to_variant_object(edata))
    event = _with_entry(event, "metadata", F.parse_json(F.lit("null")))
    return F.to_json(_with_entry(event, "flags", F.to_variant_object(flags)))


def replay_lines(lines: DataFrame) -> DataFrame:
    """Every line of the failed folders with one outcome: `folder, file_name, line_no, outcome, value`.

    * ``published``: sent again. Validator failures get their text duration as a
      number, platform events a missing ``@timestamp`` from ``ets``, and ingest
      batches without flags go out as they are.
    * ``rejected``: a validator failure whose duration isn't a number.
    * ``unreadable``: not valid JSON, cut off or followed by other text.
    * ``skipped``: needs no replay.

    ``value`` is the message of a published line and else the line itself.
    """
    rows = parsed(lines.filter(F.col("folder").isin(REPLAY_FOLDERS)))
    folder, keys = F.col("folder"), F.map_keys(_entries("$"))
    is_number = F.coalesce(text_at("$.edata.duration").rlike(DECIMAL_TEXT), F.lit(False))
    unstamped = is_number_type(variant_type(F.col("event"), "$.ets")) & ~F.array_contains(keys, "@timestamp")
    outcome = (
        F.when(~F.col("readable"), "unreadable")
        .when((folder == "failed") & has_text_duration(), F.when(is_number, "published").otherwise("rejected"))
        .when((folder == "lp") & unstamped, "published")
        .when((folder == "extractor_failed") & keys.isNotNull() & text_at("$.flags").isNull(), "published")
        .otherwise("skipped")
    )
    stamp = iso_utc_text_of_ms(F.try_variant_get("event", "$.ets", "bigint")).cast("variant")
    published = F.col("outcome") == "published"
    message = (
        F.when(published & (folder == "failed"), _with_number_duration())
        .when(published & (folder == "lp"), F.to_json(_with_entry(_entries("$"), "@timestamp", stamp)))
        .otherwise(F.col("value"))
    )
    return rows.select("*", F.inline(F.array(F.struct(outcome.alias("outcome"))))).select("folder", "file_name", "line_no", "outcome", message.alias("value"))


def duration_repairs(lines: DataFrame) -> DataFrame:
    """Validator failures whose ``edata.duration`` is a JSON string, repaired or rejected.

    A decimal-number string becomes a number; ``metadata`` becomes null and
    ``flags.duration_corrected`` true (other flags kept). Any other string
    rejects the line unchanged instead of failing the job.
    """
    status = F.when(F.col("outcome") == "published", "repaired").otherwise("rejected")
    return replay_lines(lines.filter(F.col("folder") == "failed")).filter(F.col("outcome").isin("published", "rejected")) \
        .select("file_name", "line_no", status.alias("status"), "value")


def repair_durations(spark: SparkSession, root: str) -> DataFrame:
    """Repair validator failures whose duration is text; send non-numbers to rejects."""
    return duration_repairs(backup_lines(spark, root, ["failed"]))


def duration_stage_counts(lines: DataFrame) -> DataFrame:
    """Lines remaining after each filter stage of the duration repair (one row)."""
    is_object = _entries("$").isNotNull()
    return parsed(lines.filter(F.col("folder") == "failed")).agg(
        F.count("*").alias("failed_lines"),
        F.count_if(is_object).alias("parsed"),
        F.count_if(is_object & (text_at("$.metadata.src") == "TelemetryValidator")).alias("validator_failures"),
        F.count_if(is_object & has_text_duration()).alias("text_durations"),
    )


def run_repair_durations(spark: SparkSession, root: str, out_path: str, dry_run: bool = True,
                         publish_options: dict | None = None) -> DataFrame:
    """Write rejects apart, publish repaired events (files on a dry run) and return the stage counts."""
    lines = backup_lines(spark, root, ["failed"])
    rows = duration_repairs(lines)
    rows.filter(F.col("status") == "rejected").write.mode("overwrite").parquet(f"{out_path}/rejects")
    repaired = rows.filter(F.col("status") == "repaired")
    if dry_run or not publish_options:
        publish_events(repaired, F.col("value"), fmt="text", path=f"{out_path}/repaired")
    else:
        publish_events(repaired, F.col("value"), fmt="kafka", options=publish_options)
    return duration_stage_counts(lines)


def published_lines(lines: DataFrame, folder: str) -> DataFrame:
    """The messages that a replay sends for the lines of one folder."""
    return replay_lines(lines.filter(F.col("folder") == folder)).filter(F.col("outcome") == "published").select("file_name", "line_no", "value")


def timestamp_backfill(lines: DataFrame) -> DataFrame:
    """Platform events with a numeric ``ets`` and no ``@timestamp``: add it from ``ets`` (UTC ISO text)."""
    return published_lines(lines, "lp")


def backfill_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Add the missing @timestamp to platform events that have ets, from ets."""
    return timestamp_backfill(backup_lines(spark, root, ["lp"]))


def unflagged_batches(lines: DataFrame) -> DataFrame:
    """Failed ingest batches whose ``flags`` are absent or null, as they were stored."""
    return published_lines(lines, "extractor_failed")


def select_unflagged_batches(spark: SparkSession, root: str) -> DataFrame:
    """Failed ingest batches that carry no flags, with their original lines unchanged for replay."""
    return unflagged_batches(backup_lines(spark, root, ["extractor_failed"]))


def _publish(rows: DataFrame, out_path: str, publish_options: dict | None) -> DataFrame:
    """Send the lines to Kafka, or write them to files when no topic is given; returns the lines."""
    if publish_options:
        publish_events(rows, F.col("value"), fmt="kafka", options=publish_options)
    else:
        publish_events(rows, F.col("value"), fmt="text", path=out_path)
    return rows


def run_timestamp_backfill(spark: SparkSession, root: str, out_path: str, publish_options: dict | None = None) -> DataFrame:
    """Publish the repaired platform events, or write them to files (a dry run)."""
    return _publish(backfill_timestamps(spark, root), out_path, publish_options)


def run_batch_replay(spark: SparkSession, root: str, out_path: str, publish_options: dict | None = None) -> DataFrame:
    """Publish the unflagged failed batches again, or write them to files (a dry run)."""
    return _publish(select_unflagged_batches(spark, root), out_path, publish_options)


def replay_counts(replayed: DataFrame) -> DataFrame:
    """Lines per folder and outcome, 0 where there are none; unreadable lines count as rejected."""
    outcome = F.when(F.col("outcome") == "unreadable", "rejected").otherwise(F.col("outcome"))
    counts = replayed.groupBy("folder", outcome.alias("outcome")).agg(F.count("*").alias("lines"))
    every = replayed.sparkSession.createDataFrame([(f, o) for f in REPLAY_FOLDERS for o in ("published", "rejected", "skipped")],
                                                  "folder string, outcome string")
    return every.join(counts, ["folder", "outcome"], "left").fillna(0, "lines").orderBy("folder", "outcome")


def event_replay_job(spark: SparkSession, root: str) -> DataFrame:
    """What a replay run does with each line of the failed folders: lines per folder and outcome."""
    return replay_counts(replay_lines(backup_lines(spark, root, REPLAY_FOLDERS)))


def run_event_replay(spark: SparkSession, root: str, out_path: str, publish_options: dict | None = None) -> DataFrame:
    """Publish every repaired event and unflagged batch, quarantine the rejected lines and return the counts.

    Without `publish_options` the messages are written to one folder of files per source folder (a dry run).
    """
    checkpoint_dir(spark)
    replayed = replay_lines(backup_lines(spark, root, REPLAY_FOLDERS)).checkpoint(eager=True)
    for folder in REPLAY_FOLDERS:
        _publish(replayed.filter((F.col("folder") == folder) & (F.col("outcome") == "published")), f"{out_path}/published/{folder}", publish_options)
    replayed.filter(F.col("outcome").isin("rejected", "unreadable")).drop("outcome").write.mode("overwrite").parquet(f"{out_path}/quarantine")
    return replay_counts(replayed)


# -------------------------------------------------------------- ingest ----

#: The declared event fields: column, place in the event, type.
RAW_EVENT_FIELDS = [
    ("mid", "$.mid", "string"),
    ("eid", "$.eid", "string"),
    ("ets", "$.ets", "bigint"),
    ("did", "$.context.did", "string"),
    ("pdata_id", "$.context.pdata.id", "string"),
    ("pid", "$.context.pdata.pid", "string"),
    ("channel", "$.context.channel", "string"),
]


def in_file_days(start, end) -> Column:
    """Whether a line's file was written in a range of days, both included.

    The range on the name itself reaches the scan; the day is tested too because
    other names can sort between two dates.
    """
    first, last = config.as_date(start), config.as_date(end)
    name = F.col("file_name")
    return (name >= first.isoformat()) & (name < (last + dt.timedelta(days=1)).isoformat()) & file_day().between(F.lit(first), F.lit(last))


def ingest_raw(lines: DataFrame, folder: str, start, end) -> tuple[DataFrame, DataFrame]:
    """(valid events, quarantined lines) of a folder and a file-day range, with the declared fields.

    Valid: a JSON object with non-null string ``mid`` and ``eid`` and a
    numeric ``ets``. The day range prunes on the file name before parsing.
    """
    rows = parsed(lines.filter((F.col("folder") == folder) & in_file_days(start, end)))
    valid = F.coalesce((variant_type(F.col("event"), "$.mid") == "STRING") & (variant_type(F.col("event"), "$.eid") == "STRING")
                       & is_number_type(variant_type(F.col("event"), "$.ets")), F.lit(False))
    fields = {name: F.try_variant_get("event", path, kind).alias(name) for name, path, kind in RAW_EVENT_FIELDS}
    events = rows.filter(valid).select(
        file_day().alias("file_day"), "file_name", "line_no", fields["mid"], fields["eid"], fields["ets"],
        F.timestamp_millis(fields["ets"]).alias("event_time"), *[fields[c] for c in ("did", "pdata_id", "pid", "channel")])
    return events, rows.filter(~valid).select("file_name", "line_no", "value")


def raw_event_ingest(spark: SparkSession, root: str, folder: str = "raw", start=config.DEFAULT_START,
                     end=config.DEFAULT_END) -> DataFrame:
    """Read a day range of raw event backup lines with a declared schema; keep the valid events."""
    events, _ = ingest_raw(backup_lines(spark, root, [folder]), folder, start, end)
    return events


def run_raw_event_ingest(spark: SparkSession, root: str, out_path: str, folder: str = "raw",
                         start=config.DEFAULT_START, end=config.DEFAULT_END) -> None:
    """Write valid events partitioned by file day, and invalid lines to a quarantine."""
    events, quarantine = ingest_raw(backup_lines(spark, root, [folder]), folder, start, end)
    events.write.mode("overwrite").partitionBy("file_day").parquet(f"{out_path}/events")
    quarantine.write.mode("overwrite").parquet(f"{out_path}/quarantine")


# --------------------------------------------------------------- audits ----

STAGE_FOLDERS = ["ingest", "raw", "unique", "denorm", "summary", "summary_denorm"]


def _excluding(*eids: str) -> Column:
    return F.col("eid").isNotNull() & ~F.col("eid").isin(list(eids))


def stage_counts(lines: DataFrame) -> DataFrame:
    """Daily input and output counts of the four pipeline stages."""
    base = lines.filter(F.col("folder").isin(STAGE_FOLDERS)).withColumn("day", file_day())
    days = base.filter(F.col("day").isNotNull()).select("day").distinct()
    single = parsed(base.filter(F.col("folder") != "ingest")).select(
        "day", "folder", text_at("$.mid").alias("mid"), text_at("$.eid").alias("eid")).filter(F.col("mid").isNotNull())
    folder = F.col("folder")
    metrics = {
        "extractor_out": (folder == "raw") & _excluding("LOG", "SEARCH", "METRICS"),
        "preprocessor_in": (folder == "raw") & _excluding("LOG", "ERROR"),
        "preprocessor_out": (folder == "unique") & _excluding("SHARE_ITEM"),
        "denorm_in": (folder == "unique") & _excluding("INTERRUPT"),
        "denorm_out": folder == "denorm",
        "summary_in": folder == "summary",
        "summary_out": folder == "summary_denorm",
    }
    per_mid = single.groupBy("day", "mid").agg(*[F.max(F.coalesce(c, F.lit(False)).cast("int")).alias(n) for n, c in metrics.items()])
    distinct_counts = per_mid.groupBy("day").agg(*[F.sum(n).alias(n) for n in metrics])
    batches = parsed(base.filter(F.col("folder") == "ingest")).select(
        "day", text_at("$.params.msgid").alias("msgid"), F.try_variant_get("event", "$.events", "array<variant>").alias("events"))

    def counts(e: Column) -> Column:
        eid = F.try_variant_get(e, "$.eid", "string")
        return F.try_variant_get(e, "$.mid", "string").isNotNull() & eid.isNotNull() & (eid != "LOG")

    once = batches.filter(F.col("msgid").isNotNull()).select("day", "msgid", F.size(F.filter("events", counts)).alias("n")).dropDuplicates(["day", "msgid"])
    ingested = once.groupBy("day").agg(F.sum(F.greatest("n", F.lit(0))).alias("extractor_in"))
    out = days.join(ingested, on="day", how="left").join(distinct_counts, on="day", how="left")
    order = ["extractor_in", "extractor_out", "preprocessor_in", "preprocessor_out", "denorm_in", "denorm_out",
             "summary_in", "summary_out"]
    return out.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in order]).orderBy("day")


def stage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Daily input and output event counts for the extractor, preprocessor, raw denormaliser and summary denormaliser."""
    return stage_counts(backup_lines(spark, root, STAGE_FOLDERS))


def run_stage_audit(spark: SparkSession, root: str, history_path: str) -> None:
    """Append the days to the audit history, replacing days that are rerun."""
    append_history(stage_audit(spark, root), history_path, "day")


def store_counts(lines: DataFrame, telemetry: DataFrame, rollup: DataFrame) -> DataFrame:
    """Daily distinct denormalised / summary mids against stored telemetry rows / rollup totals."""
    base = lines.filter(F.col("folder").isin("denorm", "summary_denorm")).withColumn("day", file_day())
    days = base.filter(F.col("day").isNotNull()).select("day").distinct()
    mids = parsed(base).select("day", "folder", text_at("$.mid").alias("mid")).filter(F.col("mid").isNotNull()).distinct()
    per_day = mids.groupBy("day").agg(
        F.count_if(F.col("folder") == "denorm").alias("denorm_mids"),
        F.count_if(F.col("folder") == "summary_denorm").alias("summary_mids"),
    )
    stored = telemetry.groupBy(F.date_from_unix_date(F.floor(F.col("syncts") / 86_400_000).cast("int")).alias("day")).agg(
        F.count("*").alias("stored_rows")
    )
    rolled = rollup.groupBy(utc_date_of_ts("__time").alias("day")).agg(F.sum("total_count").alias("rollup_total"))
    j = days.join(per_day, "day", "left").join(stored, "day", "left").join(rolled, "day", "left")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("denorm_mids", "stored_rows", "summary_mids", "rollup_total")}
    return j.select(
        "day", z["denorm_mids"].alias("denorm_mids"), z["stored_rows"].alias("stored_rows"),
        (z["denorm_mids"] - z["stored_rows"]).alias("raw_gap"),
        z["summary_mids"].alias("summary_mids"), z["rollup_total"].alias("rollup_total"),
        (z["summary_mids"] - z["rollup_total"]).alias("summary_gap"),
    ).orderBy("day")


def store_audit(spark: SparkSession, root: str) -> DataFrame:
    """Daily comparison of denormalised events with the event store and of summary events with the summary rollup."""
    return store_counts(
        backup_lines(spark, root, ["denorm", "summary_denorm"]),
        read_table(spark, root, "telemetry").select("syncts"),
        read_table(spark, root, "summary_rollup").select("__time", "total_count"),
    )



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named as the tables) stating what the
# jobs above return; the tests compare each job with its SQL.

JSON_OBJECT_SQL = "json_valid(value) AND json_type(value) = 'OBJECT'"

FAILURE_SUMMARY_SQL = f"""
SELECT json_extract_string(value, '$.context.pdata.pid') AS pid, json_extract_string(value, '$.eid') AS eid,
  json_extract_string(value, '$.context.pdata.ver') AS ver,
  json_extract_string(value, '$.metadata.validation_error') AS validation_error, COUNT(*) AS failures
FROM backup_lines
WHERE folder = 'failed' AND {JSON_OBJECT_SQL}
  AND json_extract_string(value, '$.metadata.src') = 'PipelinePreprocessor'
GROUP BY 1, 2, 3, 4
ORDER BY failures DESC, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST
"""

TOP_FAILURE_GROUPS_SQL = f"""
WITH g AS ({FAILURE_SUMMARY_SQL}),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY failures DESC, pid NULLS FIRST, eid NULLS FIRST, ver NULLS FIRST,
                                 validation_error NULLS FIRST) AS INTEGER) AS rank, *
  FROM g)
SELECT * FROM r WHERE rank <= 20 ORDER BY rank
"""

SELECT_UNFLAGGED_BATCHES_SQL = f"""
SELECT file_name, line_no, value FROM backup_lines
WHERE folder = 'extractor_failed' AND {JSON_OBJECT_SQL} AND json_extract_string(value, '$.flags') IS NULL
"""

STORE_AUDIT_SQL = f"""
WITH b AS (
  SELECT CAST(try_strptime(substr(file_name, 1, 10), '%Y-%m-%d') AS DATE) AS day, folder, value
  FROM backup_lines WHERE folder IN ('denorm', 'summary_denorm')),
days AS (SELECT DISTINCT day FROM b WHERE day IS NOT NULL),
m AS (
  SELECT day,
    COUNT(DISTINCT json_extract_string(value, '$.mid')) FILTER (WHERE folder = 'denorm') AS denorm_mids,
    COUNT(DISTINCT json_extract_string(value, '$.mid')) FILTER (WHERE folder = 'summary_denorm') AS summary_mids
  FROM b WHERE {JSON_OBJECT_SQL} GROUP BY day),
s AS (SELECT CAST(make_timestamp(syncts * 1000) AS DATE) AS day, COUNT(*) AS stored_rows FROM telemetry GROUP BY 1),
r AS (SELECT CAST(make_timestamp(epoch_us(__time)) AS DATE) AS day, SUM(total_count) AS rollup_total FROM summary_rollup GROUP BY 1),
z AS (
  SELECT days.day, COALESCE(denorm_mids, 0) AS denorm_mids, COALESCE(stored_rows, 0) AS stored_rows,
    COALESCE(summary_mids, 0) AS summary_mids, COALESCE(rollup_total, 0) AS rollup_total
  FROM days LEFT JOIN m USING (day) LEFT JOIN s USING (day) LEFT JOIN r USING (day))
SELECT day, CAST(denorm_mids AS BIGINT) AS denorm_mids, CAST(stored_rows AS BIGINT) AS stored_rows,
  CAST(denorm_mids - stored_rows AS BIGINT) AS raw_gap, CAST(summary_mids AS BIGINT) AS summary_mids,
  CAST(rollup_total AS BIGINT) AS rollup_total, CAST(summary_mids - rollup_total AS BIGINT) AS summary_gap
FROM z ORDER BY day
"""

STAGE_AUDIT_SQL = f"""
WITH b AS (
  SELECT CAST(try_strptime(substr(file_name, 1, 10), '%Y-%m-%d') AS DATE) AS day, folder, value,
    ({JSON_OBJECT_SQL}) AS ok
  FROM backup_lines WHERE folder IN ('ingest', 'raw', 'unique', 'denorm', 'summary', 'summary_denorm')),
days AS (SELECT DISTINCT day FROM b WHERE day IS NOT NULL),
s AS (
  SELECT day, folder, json_extract_string(value, '$.mid') AS mid, json_extract_string(value, '$.eid') AS eid
  FROM b WHERE ok AND folder <> 'ingest'),
c AS (
  SELECT day,
    COUNT(DISTINCT mid) FILTER (WHERE folder = 'raw' AND eid NOT IN ('LOG', 'SEARCH', 'METRICS')) AS extractor_out,
    COUNT(DISTINCT mid) FILTER (WHERE folder = 'raw' AND eid NOT IN ('LOG', 'ERROR')) AS preprocessor_in,
    COUNT(DISTINCT mid) FILTER (WHERE folder = 'unique' AND eid NOT IN ('SHARE_ITEM')) AS preprocessor_out,
    COUNT(DISTINCT mid) FILTER (WHERE folder = 'unique' AND eid NOT IN ('INTERRUPT')) AS denorm_in,
    COUNT(DISTINCT mid) FILTER (WHERE folder = 'denorm') AS denorm_out,
    COUNT(DISTINCT mid) FILTER (WHERE folder = 'summary') AS summary_in,
    COUNT(DISTINCT mid) FILTER (WHERE folder = 'summary_denorm') AS summary_out
  FROM s WHERE mid IS NOT NULL GROUP BY day),
ing AS (
  SELECT DISTINCT ON (day, msgid) day, msgid, events FROM (
    SELECT day, json_extract_string(value, '$.params.msgid') AS msgid, json_extract(value, '$.events') AS events
    FROM b WHERE ok AND folder = 'ingest') WHERE msgid IS NOT NULL),
ie AS (
  SELECT day, COUNT(*) AS extractor_in FROM (
    SELECT day, unnest(from_json(events, '[{{"mid": "VARCHAR", "eid": "VARCHAR"}}]')) AS e FROM ing)
  WHERE e.mid IS NOT NULL AND e.eid IS NOT NULL AND e.eid <> 'LOG' GROUP BY day)
SELECT days.day,
  CAST(COALESCE(extractor_in, 0) AS BIGINT) AS extractor_in, CAST(COALESCE(extractor_out, 0) AS BIGINT) AS extractor_out,
  CAST(COALESCE(preprocessor_in, 0) AS BIGINT) AS preprocessor_in,
  CAST(COALESCE(preprocessor_out, 0) AS BIGINT) AS preprocessor_out,
  CAST(COALESCE(denorm_in, 0) AS BIGINT) AS denorm_in, CAST(COALESCE(denorm_out, 0) AS BIGINT) AS denorm_out,
  CAST(COALESCE(summary_in, 0) AS BIGINT) AS summary_in, CAST(COALESCE(summary_out, 0) AS BIGINT) AS summary_out
FROM days LEFT JOIN c USING (day) LEFT JOIN ie USING (day) ORDER BY 1
"""

FAILURE_SAMPLES_SQL = f"""
SELECT COALESCE(json_extract_string(value, '$.context.pdata.pid'), 'Null') AS pid,
  COALESCE(json_extract_string(value, '$.eid'), 'Null') AS eid,
  COALESCE(json_extract_string(value, '$.context.pdata.ver'), 'Null') AS ver,
  COALESCE(json_extract_string(value, '$.metadata.validation_error'), 'Null') AS validation_error,
  COUNT(*) AS failures, arg_min(value, struct_pack(f := file_name, l := line_no)) AS sample
FROM backup_lines
WHERE folder = 'failed' AND {JSON_OBJECT_SQL}
  AND json_extract_string(value, '$.metadata.src') = 'PipelinePreprocessor'
GROUP BY json_extract_string(value, '$.context.pdata.pid'), json_extract_string(value, '$.eid'),
  json_extract_string(value, '$.context.pdata.ver'), json_extract_string(value, '$.metadata.validation_error')
"""
