"""Date and time column functions that do not depend on the session time zone.

Every calendar value is derived from epoch numbers, so a report gives the
same dates whatever ``spark.sql.session.timeZone`` the cluster runs with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkline.config import as_date

MS_PER_DAY = 86_400_000
US_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date_of_ms(ms) -> Column:
    """UTC calendar date of an epoch-milliseconds value."""
    return F.date_from_unix_date(F.floor(_col(ms) / MS_PER_DAY).cast("int"))


def utc_date_of_ts(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / US_PER_DAY).cast("int"))


def epoch_ms_of_date(d) -> int:
    """Epoch milliseconds of midnight UTC of a date (a literal for pushdown)."""
    d = as_date(d)
    return (d - dt.date(1970, 1, 1)).days * MS_PER_DAY


def utc_midnight(d) -> dt.datetime:
    """Midnight UTC of a date as an aware datetime (a literal for timestamp filters)."""
    d = as_date(d)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def ntz_from_epoch_seconds(seconds) -> Column:
    """Wall-clock timestamp (no zone) whose reading equals the given epoch seconds read at UTC."""
    s = _col(seconds).cast("long")
    days = F.floor(s / 86400).cast("int")
    rest = s - days.cast("long") * 86400
    return F.date_from_unix_date(days).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), rest.cast("decimal(18,6)")
    )


def bucket_start_seconds(seconds, width_seconds: int) -> Column:
    """Start of the fixed-width bucket holding ``seconds`` (aligned to the epoch, so to midnight)."""
    s = _col(seconds)
    return s - F.pmod(s, F.lit(width_seconds))


def truncate_to_second(ts) -> Column:
    """Drop sub-second digits of a timestamp."""
    return F.timestamp_seconds(F.unix_seconds(_col(ts)))


def iso_date_part(text) -> Column:
    """The part of an ISO date-time text before the first 'T'."""
    return F.substring_index(_col(text), "T", 1)


def ntz_from_epoch_millis(ms) -> Column:
    """Wall-clock timestamp (no zone) of an epoch-ms instant read at UTC, keeping milliseconds."""
    m = _col(ms).cast("long")
    days = F.floor(m / MS_PER_DAY).cast("int")
    rest = m - days.cast("long") * MS_PER_DAY
    return F.date_from_unix_date(days).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (rest / 1000).cast("decimal(18,6)")
    )


def iso_utc_text_of_ms(ms) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'`` text of an epoch-ms instant in UTC, whatever the session zone."""
    return F.date_format(ntz_from_epoch_millis(ms), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
