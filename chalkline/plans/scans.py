"""Whether people who scan a QR code go on to play something."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.plans.telemetry import load_telemetry
from chalkline.plans.usage import is_play

#: Kinds of scanned objects, as the producers spell them.
SCANNED = ("DialCode", "dialcode", "qr", "Qr")


def first_plays(scans: DataFrame, plays: DataFrame, minutes: int) -> DataFrame:
    """`did, ets, played_at`: the scans of a device that a play followed, and when the first one did.

    A play belongs to the latest scan of its device, if that is at most ``minutes``
    earlier. Time is cut into slots of that length, and a scan is put into its own slot
    and the next one. So every play finds its scan in its own slot, and a device that is
    shared by a whole school is spread over as many tasks as it has slots.
    """
    length = minutes * 60_000
    slot = F.floor(F.col("ets") / length)
    marked = scans.select("did", "ets", F.explode(F.array(slot, slot + 1)).alias("slot"), F.col("ets").alias("scanned_at"))
    both = marked.unionByName(plays.select("did", "ets", slot.alias("slot"), F.lit(None).cast("long").alias("scanned_at")))
    # scans come first among events of the same time
    before = Window.partitionBy("did", "slot").orderBy("ets", F.col("scanned_at").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    latest = both.withColumn("scan", F.last("scanned_at", ignorenulls=True).over(before)).filter("scanned_at IS NULL")
    return latest.filter(F.col("ets") - F.col("scan") <= length).groupBy("did", F.col("scan").alias("ets")).agg(F.min("ets").alias("played_at"))


def scan_conversion(events: DataFrame, minutes: int = 30) -> DataFrame:
    """Per scanned code: scans, devices, scans that led to a play, their share and the mean seconds to the play."""
    rows = events.filter(F.col("context.did").isNotNull()).select(
        F.col("context.did").alias("did"), F.col("object.id").alias("dialcode"), "ets", is_play().alias("play"),
        ((F.col("eid") == "SEARCH") & F.col("object.type").isin(*SCANNED) & F.col("object.id").isNotNull()).alias("scan"))
    scans = rows.filter("scan").select("did", "dialcode", "ets").distinct()
    played = first_plays(scans.select("did", "ets").distinct(), rows.filter("play").select("did", "ets").distinct(), minutes)
    seconds = (F.col("played_at") - F.col("ets")) / 1000
    per_device = scans.join(played, ["did", "ets"], "left").groupBy("dialcode", "did").agg(
        F.count("*").alias("scans"), F.count("played_at").alias("played_scans"), F.sum(seconds).alias("seconds"))
    return per_device.groupBy("dialcode").agg(
        F.sum("scans").alias("scans"), F.count("*").alias("devices"), F.sum("played_scans").alias("played_scans"), F.sum("seconds").alias("seconds")) \
        .select("dialcode", "scans", "devices", "played_scans", (F.col("played_scans") / F.col("scans")).alias("conversion"),
                F.when(F.col("played_scans") > 0, F.col("seconds") / F.col("played_scans")).alias("seconds_to_play"))


def qr_scan_conversion(spark: SparkSession, root: str, minutes: int = 30) -> DataFrame:
    """Per QR code, how many scans led to a content play on the same device, and how soon."""
    return scan_conversion(load_telemetry(spark, root), minutes)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named as the tables) stating what the job
# above returns; the tests compare it with its SQL.

QR_SCAN_CONVERSION_SQL = """
WITH s AS (
  SELECT DISTINCT context.did AS did, object.id AS dialcode, ets FROM telemetry
  WHERE eid = 'SEARCH' AND object.type IN ('DialCode', 'dialcode', 'qr', 'Qr') AND object.id IS NOT NULL AND context.did IS NOT NULL),
p AS (
  SELECT DISTINCT context.did AS did, ets FROM telemetry
  WHERE eid = 'START' AND edata.type = 'content' AND edata.mode = 'play' AND context.did IS NOT NULL),
l AS (SELECT p.did, p.ets AS played_at, MAX(s.ets) AS ets FROM p JOIN s ON s.did = p.did AND s.ets <= p.ets GROUP BY 1, 2),
f AS (SELECT did, ets, MIN(played_at) AS played_at FROM l WHERE played_at - ets <= 1800000 GROUP BY 1, 2)
SELECT dialcode, COUNT(*) AS scans, COUNT(DISTINCT did) AS devices, COUNT(played_at) AS played_scans,
  COUNT(played_at) / COUNT(*) AS conversion, AVG((played_at - ets) / 1000) AS seconds_to_play
FROM s LEFT JOIN f USING (did, ets) GROUP BY 1
"""
