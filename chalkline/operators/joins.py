"""Equality joins used by the reports.

No join here carries a broadcast hint: the dimension sides (tenants,
locations, batches, trees) are left to adaptive execution, which broadcasts
a side only after measuring it below ``spark.sql.autoBroadcastJoinThreshold``
and otherwise plans a sort-merge join whose skewed partitions it splits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def align_metrics(frames: list[DataFrame], keys: list[str], fill=None) -> DataFrame:
    """Metric tables side by side on ``keys``, with a row for every key that any of them has.

    Each table has one row per key and columns of its own. They are folded by one
    union and one aggregate, so keys meet in a single shuffle however many tables
    there are. ``fill`` replaces the gaps.
    """
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    out = together.groupBy(*keys).agg(*[F.first(c, ignorenulls=True).alias(c) for c in together.columns if c not in keys])
    return out.fillna(fill) if fill is not None else out


def attach_tenant(df: DataFrame, tenants: DataFrame, channel_col: str = "channel", on_missing: str | None = "unknown",
                  slug_col: str = "slug") -> DataFrame:
    """Map a channel id to its tenant slug; unmatched rows get ``on_missing`` (or are dropped when it is None)."""
    t = tenants.select(F.col("id").alias(channel_col), F.col("slug").alias("__slug"))
    if on_missing is None:
        return df.join(t.filter(F.col("__slug").isNotNull()), on=channel_col, how="inner").withColumnRenamed("__slug", slug_col)
    return df.join(t, on=channel_col, how="left").withColumn(
        slug_col, F.coalesce(F.col("__slug"), F.lit(on_missing))
    ).drop("__slug")


def restrict_to(df: DataFrame, allowed: DataFrame | None, keys: list[str]) -> DataFrame:
    """Semi join: keep rows whose key is in ``allowed``; no list (None) keeps all rows."""
    if allowed is None:
        return df
    return df.join(allowed.select(*keys), on=keys, how="left_semi")


def not_in_master(df: DataFrame, master: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Anti join ignoring case, where null equals null: rows of ``df`` with no master row matching
    every (df column, master column) pair."""
    m = master.select(*[F.lower(F.col(mc)).alias(f"__m{i}") for i, (_, mc) in enumerate(pairs)]).distinct()
    cond = reduce(lambda a, b: a & b,
                  [F.lower(df[dc]).eqNullSafe(m[f"__m{i}"]) for i, (dc, _) in enumerate(pairs)])
    return df.join(m, cond, "left_anti")
