"""Projections, filters and predicates over event tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.dates import epoch_ms_of_date

# Nested telemetry fields and their flat names.
FLAT_FIELDS = [
    ("mid", "mid"),
    ("eid", "eid"),
    ("ets", "ets"),
    ("actor.id", "actor_id"),
    ("actor.type", "actor_type"),
    ("context.channel", "context_channel"),
    ("context.env", "context_env"),
    ("context.sid", "context_sid"),
    ("context.did", "context_did"),
    ("context.pdata.id", "context_pdata_id"),
    ("context.pdata.pid", "context_pdata_pid"),
    ("context.pdata.ver", "context_pdata_ver"),
    ("object.id", "object_id"),
    ("object.type", "object_type"),
    ("object.rollup.l1", "object_rollup_l1"),
    ("edata.type", "edata_type"),
    ("edata.subtype", "edata_subtype"),
    ("edata.id", "edata_id"),
    ("edata.pageid", "edata_pageid"),
    ("edata.mode", "edata_mode"),
]


def flatten_events(events: DataFrame, *more: str) -> DataFrame:
    """Project nested event fields to flat ``_``-joined names.

    ``context.cdata`` becomes two aligned arrays of ids and types (empty when
    the list is null), and ``__time`` is ``ets`` as a timestamp. Only the
    selected nested fields are read from Parquet. ``more`` are further columns
    as SQL text.
    """
    cols = [f"{src} AS {dst}" for src, dst in FLAT_FIELDS]
    cols.insert(3, "timestamp_millis(ets) AS __time")
    cols.insert(13, "coalesce(transform(context.cdata, e -> e.id), array()) AS context_cdata_id")
    cols.insert(14, "coalesce(transform(context.cdata, e -> e.type), array()) AS context_cdata_type")
    return events.selectExpr(*cols, *more)


def ets_between_sql(start, end, ts: str = "ets") -> str:
    """``ets_between`` as SQL text."""
    lo = epoch_ms_of_date(start)
    hi = epoch_ms_of_date(end) + 86_400_000
    return f"`{ts}` >= {lo} AND `{ts}` < {hi}"


def classify(rules: list[tuple[Column, str]], default=None) -> Column:
    """Label by the first matching rule, else ``default``."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def decode_batch_status(status: str | Column) -> Column:
    """Batch status 0 / 1 / 2 as Upcoming / Ongoing / Expired; anything else null."""
    s = F.col(status) if isinstance(status, str) else status
    return classify([(s == 0, "Upcoming"), (s == 1, "Ongoing"), (s == 2, "Expired")])
