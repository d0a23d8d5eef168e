"""Location data quality: the (state, district) master from the location
tree, devices whose declared location is not a known pair, the patch that
clears them, unknown-name counts, the location prompt report and the
known-district filter of per-district play reports.

The master has one row per district, so it grows with the location tree,
not with events; joins against it are left to adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline import config
from chalkline.functions.dates import epoch_ms_of_date
from chalkline.operators.joins import not_in_master, restrict_to
from chalkline.operators.windows import first_arrivals
from chalkline.sources.sinks import upsert
from chalkline.sources.tables import read_table


def master_pairs(locations: DataFrame) -> DataFrame:
    """Distinct (state, district) name pairs: districts whose parent is a state (types ignore case)."""
    states = locations.filter(F.lower("type") == "state").select(F.col("id").alias("parentid"), F.col("name").alias("state"))
    districts = locations.filter(F.lower("type") == "district").select("parentid", F.col("name").alias("district"))
    return districts.join(states, on="parentid", how="inner").select("state", "district").distinct()


def location_master(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (state, district) name pairs from the location tree."""
    return master_pairs(read_table(spark, root, "locations"))


def find_mismatched(devices: DataFrame, master: DataFrame) -> DataFrame:
    """Devices with a declared state whose (state, district) pair, ignoring case, is not in the master."""
    d = devices.filter(F.col("user_declared_state").isNotNull()).select(
        "device_id", "user_declared_state", "user_declared_district"
    )
    return not_in_master(d, master, [("user_declared_state", "state"), ("user_declared_district", "district")])


def mismatched_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices whose declared (state, district) pair is not a known pair, ignoring case."""
    return find_mismatched(read_table(spark, root, "device_profile"), location_master(spark, root))


def clearing_patch(mismatched: DataFrame) -> DataFrame:
    return mismatched.select(
        "device_id",
        F.lit(None).cast("string").alias("user_declared_state"),
        F.lit(None).cast("string").alias("user_declared_district"),
    )


def clear_bad_locations(spark: SparkSession, root: str) -> DataFrame:
    """Patch that clears both declared location fields on mismatched devices."""
    return clearing_patch(mismatched_devices(spark, root))


def apply_clear_bad_locations(devices: DataFrame, master: DataFrame) -> DataFrame:
    """The device table with the clearing patch applied as an upsert (explicit nulls clear)."""
    return upsert(devices, clearing_patch(find_mismatched(devices, master)), ["device_id"])


def run_location_clearing(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Write the device table with the bad locations cleared as a new copy, and return it."""
    cleared = apply_clear_bad_locations(read_table(spark, root, "device_profile"), location_master(spark, root))
    cleared.write.parquet(out_path)
    return spark.read.parquet(out_path)


def unknown_locations(devices: DataFrame, master: DataFrame) -> DataFrame:
    """Devices with a non-blank declared state where the state, or else the district, is unknown (checked separately)."""
    states = master.select(F.lower("state").alias("ks")).distinct().withColumn("state_known", F.lit(True))
    districts = master.select(F.lower("district").alias("kd")).distinct().withColumn("district_known", F.lit(True))
    d = devices.filter(F.col("user_declared_state").isNotNull() & (F.trim("user_declared_state") != ""))
    d = d.join(states, F.lower(d["user_declared_state"]) == states["ks"], "left")
    d = d.join(districts, F.lower(d["user_declared_district"]) == districts["kd"], "left")
    state_known = F.coalesce(F.col("state_known"), F.lit(False))
    district_known = F.when(F.col("user_declared_district").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("district_known"), F.lit(False))
    )
    counted = ~(state_known & district_known)
    return d.agg(F.count_if(F.coalesce(counted, F.lit(False))).cast("long").alias("devices"))


def unknown_location_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count devices whose declared state or district name is unknown, each checked against the master separately."""
    return unknown_locations(read_table(spark, root, "device_profile"), location_master(spark, root))


def prompt_report(events: DataFrame, devices: DataFrame, day) -> DataFrame:
    lo = epoch_ms_of_date(day)
    e = events.filter((F.col("ets") >= lo) & (F.col("ets") < lo + 86_400_000)
                      & (F.col("context.pdata.pid") == config.APP_PID) & F.col("context.did").isNotNull())
    pageid = F.col("edata.pageid")
    flags = e.groupBy(F.col("context.did").alias("device_id")).agg(
        F.max((F.col("eid") == "IMPRESSION") & (pageid == "onboarding-language-setting")).alias("new"),
        F.max((F.col("eid") == "IMPRESSION") & (pageid == "district-mapping")).alias("shown"),
        F.max((F.col("eid") == "INTERACT") & (pageid == "district-mapping")
              & (F.col("edata.subtype") == "submit-clicked")).alias("submitted"),
    )
    prof = devices.select(
        "device_id", "user_declared_state", "user_declared_district", "state_custom", "district_custom",
        F.lit(True).alias("has_profile"),
    )
    j = flags.join(prof, on="device_id", how="left")
    declared = F.coalesce(F.col("has_profile"), F.lit(False)) & F.col("user_declared_state").isNotNull()

    def differs(a: str, b: str):
        return F.lower(F.coalesce(F.col(a), F.lit(""))) != F.lower(F.coalesce(F.col(b), F.lit("")))

    ch_state = declared & differs("user_declared_state", "state_custom")
    ch_district = declared & differs("user_declared_district", "district_custom")
    j = j.withColumn("type", F.when(F.coalesce(F.col("new"), F.lit(False)), "New").otherwise("Updated"))
    counts = j.groupBy("type").agg(
        F.count("*").alias("devices"),
        F.count_if("shown").alias("shown"),
        F.count_if("submitted").alias("submitted"),
        F.count_if(declared).alias("declared"),
        F.count_if(ch_state | ch_district).alias("changed"),
        F.count_if(ch_state).alias("changed_state"),
        F.count_if(ch_district).alias("changed_district"),
    )
    types = events.sparkSession.range(1).select(F.explode(F.array(F.lit("New"), F.lit("Updated"))).alias("type"))
    c = types.join(counts, on="type", how="left").fillna(0)

    def pct(num, den):
        return F.when(F.col(den) > 0, F.bround(F.col(num) * 100.0 / F.col(den), 0)).cast("int")

    return c.select(
        "type",
        F.lit(config.as_date(day)).alias("day"),
        *[F.col(n).cast("long").alias(n) for n in ("devices", "shown", "submitted")],
        F.when(F.col("shown") > 0, F.bround((F.col("shown") - F.col("submitted")) * 100.0 / F.col("shown"), 0)).cast("int").alias("drop_pct"),
        *[F.col(n).cast("long").alias(n) for n in ("declared", "changed", "changed_state", "changed_district")],
        pct("changed", "declared").alias("pct_changed"),
        pct("changed_state", "declared").alias("pct_changed_state"),
        pct("changed_district", "declared").alias("pct_changed_district"),
    ).orderBy("type")


def location_prompt_report(spark: SparkSession, root: str, day=config.DEFAULT_END) -> DataFrame:
    """For new and returning app devices on a day: prompts shown and submitted, drop,
    declarations and changes from the detected location (percentages half-even, null on a zero divisor)."""
    return prompt_report(read_table(spark, root, "telemetry"), read_table(spark, root, "device_profile"), day)


def district_play_report(telemetry: DataFrame, devices: DataFrame) -> DataFrame:
    """Per declared (state, district) of the device table: content plays of its devices (copies of a message count once)."""
    plays = telemetry.filter(
        (F.col("eid") == "START") & (F.col("edata.type") == "content") & (F.col("edata.mode") == "play")
    ).select(F.col("context.did").alias("device_id"), "mid", "syncts")
    per_device = first_arrivals(plays).groupBy("device_id").agg(F.count("*").alias("plays"))
    d = devices.filter(F.col("user_declared_state").isNotNull() & F.col("user_declared_district").isNotNull()).select(
        "device_id", F.col("user_declared_state").alias("state"), F.col("user_declared_district").alias("district")
    )
    return d.join(per_device, on="device_id", how="left").groupBy("state", "district").agg(
        F.coalesce(F.sum("plays"), F.lit(0)).cast("long").alias("plays")
    )


def keep_known(report: DataFrame, master: DataFrame) -> DataFrame:
    """Keep report rows whose (state, district) is a master pair exactly (case and blanks included)."""
    return restrict_to(report, master.select("state", "district").distinct(), ["state", "district"])


def keep_known_districts(spark: SparkSession, root: str) -> DataFrame:
    """Keep the rows of a per-district play report whose district is listed for its state, matching case."""
    report = district_play_report(read_table(spark, root, "telemetry"), read_table(spark, root, "device_profile"))
    return keep_known(report, location_master(spark, root)).orderBy("state", "district")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named as the tables) stating what the
# jobs above return; the tests compare each job with its SQL.

LOCATION_MASTER_SQL = """
SELECT DISTINCT s.name AS state, d.name AS district
FROM locations d JOIN locations s ON d.parentid = s.id
WHERE lower(d.type) = 'district' AND lower(s.type) = 'state'
"""

MISMATCHED_DEVICES_SQL = f"""
WITH m AS ({LOCATION_MASTER_SQL})
SELECT device_id, user_declared_state, user_declared_district FROM device_profile p
WHERE user_declared_state IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM m WHERE lower(m.state) = lower(p.user_declared_state)
    AND lower(m.district) IS NOT DISTINCT FROM lower(p.user_declared_district))
"""

CLEAR_BAD_LOCATIONS_SQL = f"""
SELECT device_id, CAST(NULL AS VARCHAR) AS user_declared_state, CAST(NULL AS VARCHAR) AS user_declared_district
FROM ({MISMATCHED_DEVICES_SQL})
"""

UNKNOWN_LOCATION_COUNTS_SQL = f"""
WITH m AS ({LOCATION_MASTER_SQL}),
ks AS (SELECT DISTINCT lower(state) AS s FROM m),
kd AS (SELECT DISTINCT lower(district) AS d FROM m)
SELECT CAST(COUNT(*) AS BIGINT) AS devices FROM device_profile p
WHERE user_declared_state IS NOT NULL AND trim(user_declared_state) <> ''
  AND COALESCE(NOT (lower(user_declared_state) IN (SELECT s FROM ks)
                    AND CASE WHEN user_declared_district IS NULL THEN NULL
                             ELSE lower(user_declared_district) IN (SELECT d FROM kd) END), false)
"""

KEEP_KNOWN_DISTRICTS_SQL = f"""
WITH m AS ({LOCATION_MASTER_SQL}),
plays AS (
  SELECT context.did AS device_id, COUNT(DISTINCT mid) AS n FROM telemetry
  WHERE eid = 'START' AND edata.type = 'content' AND edata.mode = 'play' GROUP BY 1),
r AS (
  SELECT p.user_declared_state AS state, p.user_declared_district AS district, SUM(COALESCE(plays.n, 0)) AS plays
  FROM device_profile p LEFT JOIN plays USING (device_id)
  WHERE p.user_declared_state IS NOT NULL AND p.user_declared_district IS NOT NULL GROUP BY 1, 2)
SELECT state, district, CAST(plays AS BIGINT) AS plays FROM r
WHERE EXISTS (SELECT 1 FROM m WHERE m.state = r.state AND m.district = r.district)
ORDER BY 1, 2
"""

LOCATION_PROMPT_REPORT_SQL = """
WITH e AS (
  SELECT context.did AS device_id, eid, edata.pageid AS pageid, edata.subtype AS subtype FROM telemetry
  WHERE ets >= 1707004800000 AND ets < 1707091200000 AND context.pdata.pid = 'learner.app' AND context.did IS NOT NULL),
f AS (
  SELECT device_id,
    COALESCE(bool_or(eid = 'IMPRESSION' AND pageid = 'onboarding-language-setting'), false) AS is_new,
    COALESCE(bool_or(eid = 'IMPRESSION' AND pageid = 'district-mapping'), false) AS shown,
    COALESCE(bool_or(eid = 'INTERACT' AND pageid = 'district-mapping' AND subtype = 'submit-clicked'), false) AS submitted
  FROM e GROUP BY 1),
j AS (
  SELECT CASE WHEN is_new THEN 'New' ELSE 'Updated' END AS type, shown, submitted,
    (p.device_id IS NOT NULL AND p.user_declared_state IS NOT NULL) AS declared,
    (p.device_id IS NOT NULL AND p.user_declared_state IS NOT NULL
     AND lower(COALESCE(p.user_declared_state, '')) <> lower(COALESCE(p.state_custom, ''))) AS cs,
    (p.device_id IS NOT NULL AND p.user_declared_state IS NOT NULL
     AND lower(COALESCE(p.user_declared_district, '')) <> lower(COALESCE(p.district_custom, ''))) AS cd
  FROM f LEFT JOIN device_profile p USING (device_id)),
c AS (
  SELECT type, COUNT(*) AS devices, COUNT(*) FILTER (WHERE shown) AS shown, COUNT(*) FILTER (WHERE submitted) AS submitted,
    COUNT(*) FILTER (WHERE declared) AS declared, COUNT(*) FILTER (WHERE cs OR cd) AS changed,
    COUNT(*) FILTER (WHERE cs) AS changed_state, COUNT(*) FILTER (WHERE cd) AS changed_district
  FROM j GROUP BY type),
t AS (SELECT * FROM (VALUES ('New'), ('Updated')) v(type)),
z AS (
  SELECT t.type, COALESCE(devices, 0) AS devices, COALESCE(shown, 0) AS shown, COALESCE(submitted, 0) AS submitted,
    COALESCE(declared, 0) AS declared, COALESCE(changed, 0) AS changed, COALESCE(changed_state, 0) AS changed_state,
    COALESCE(changed_district, 0) AS changed_district
  FROM t LEFT JOIN c USING (type))
SELECT type, DATE '2024-02-04' AS day, CAST(devices AS BIGINT) AS devices, CAST(shown AS BIGINT) AS shown,
  CAST(submitted AS BIGINT) AS submitted,
  CAST(CASE WHEN shown > 0 THEN round_even((shown - submitted) * 100.0 / shown, 0) END AS INTEGER) AS drop_pct,
  CAST(declared AS BIGINT) AS declared, CAST(changed AS BIGINT) AS changed, CAST(changed_state AS BIGINT) AS changed_state,
  CAST(changed_district AS BIGINT) AS changed_district,
  CAST(CASE WHEN declared > 0 THEN round_even(changed * 100.0 / declared, 0) END AS INTEGER) AS pct_changed,
  CAST(CASE WHEN declared > 0 THEN round_even(changed_state * 100.0 / declared, 0) END AS INTEGER) AS pct_changed_state,
  CAST(CASE WHEN declared > 0 THEN round_even(changed_district * 100.0 / declared, 0) END AS INTEGER) AS pct_changed_district
FROM z ORDER BY type
"""
