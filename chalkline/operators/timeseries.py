"""Fixed-width time buckets in local wall-clock time, with empty buckets filled.

Buckets are computed on epoch seconds shifted by a fixed UTC offset, so a
two-hour bucket starts at local midnight, 02:00, ... and never straddles a
UTC day boundary. Bucket starts are ``timestamp_ntz`` wall-clock values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.config import as_date
from chalkline.functions.dates import bucket_start_seconds, ntz_from_epoch_seconds


def local_range_seconds(start, end) -> tuple[int, int]:
    """Local wall-clock epoch seconds of the start of ``start`` and the end of ``end``."""
    epoch = dt.date(1970, 1, 1)
    return (as_date(start) - epoch).days * 86400, ((as_date(end) - epoch).days + 1) * 86400


def with_local_bucket(events: DataFrame, ts_ms: str, width: int, start, end, offset: int) -> DataFrame:
    """Rows in ``[start, end]`` (whole local days) with ``bucket`` = local bucket start in epoch seconds.

    The range is applied to the raw epoch-ms column first, so it reaches the scan.
    """
    lo, hi = local_range_seconds(start, end)
    e = events.filter((F.col(ts_ms) >= (lo - offset) * 1000) & (F.col(ts_ms) < (hi - offset) * 1000))
    local_s = F.floor(F.col(ts_ms) / 1000) + offset
    return e.withColumn("bucket", bucket_start_seconds(local_s, width))


def bucket_grid(spark: SparkSession, width: int, start, end) -> DataFrame:
    """Every bucket start of the local range, generated (no data read)."""
    lo, hi = local_range_seconds(start, end)
    return spark.range(1).selectExpr(f"explode(sequence({lo}L, {hi - width}L, {width}L)) AS bucket")
