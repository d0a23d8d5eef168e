"""Aggregations and reshaping: grouped metrics, conditional counts, time
buckets, top-n, sketches, pivots and flags."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chalkline.config import SKETCH_LG_K
from chalkline.operators.windows import first_arrivals


@dataclass(frozen=True)
class Metric:
    """A named count: rows meeting ``predicate`` (Spark SQL text), counted as
    distinct entities (``distinct=True``) or as distinct messages
    (``distinct=False``, rows with a non-null entity only). ``entity`` names
    the counted column when it is not the catalogue's default."""

    name: str
    predicate: str
    distinct: bool = True
    entity: str | None = None


def _q(name: str) -> str:
    return f"`{name}`"


def conditional_counts(events: DataFrame, keys: list[str], metrics: list[Metric], entity: str = "did") -> DataFrame:
    """Many named counts in one scan: one output column per metric.

    Distinct metrics count distinct non-null entity values among matching
    messages; total metrics count matching messages with a non-null entity.
    Metrics may count different entity columns (devices, sessions...).
    ``events`` has ``mid`` and ``syncts``: of the copies of a message that
    match anything, the first to arrive counts.

    The tests become bits of one number per entity column before the first
    shuffle (at most 63 metrics), so a message travels as a few short values.
    Masks are then combined per (keys, entity), with map-side partial
    aggregation absorbing hot entities, and counted per keys. The catalogue is
    handed to Spark as SQL text, so a plan of dozens of metrics is built with
    a handful of calls.
    """
    entities = list(dict.fromkeys(m.entity or entity for m in metrics))
    bits = {m.name: f"{1 << k}L" for k, m in enumerate(metrics)}
    masks = []
    for i, e in enumerate(entities):
        own = [f"IF({m.predicate}, {bits[m.name]}, 0L)" for m in metrics if (m.entity or entity) == e]
        masks.append(f"IF({_q(e)} IS NULL, 0L, {' + '.join(own)}) AS mask{i}")
    columns = [_q(c) for c in [*keys, *entities]]
    matching = events.selectExpr(*columns, "mid", "syncts", *masks).where(" OR ".join(f"mask{i} <> 0" for i in range(len(entities))))
    parts = ", ".join(f"named_struct('kind', {i}, 'entity', {_q(e)}, 'mask', mask{i})" for i, e in enumerate(entities))
    rows = first_arrivals(matching).selectExpr(*map(_q, keys), f"inline(array({parts}))").where("mask <> 0")
    totals = [m.name for m in metrics if not m.distinct]
    per_entity = rows.groupBy(*keys, "kind", "entity").agg(
        F.expr("bit_or(mask) AS mask"), *[F.expr(f"count_if(mask & {bits[n]} <> 0) AS {_q(n)}") for n in totals])
    return per_entity.groupBy(*keys).agg(*[
        F.expr(f"sum({_q(n)}) AS {_q(n)}" if n in totals else f"count_if(mask & {bit} <> 0) AS {_q(n)}") for n, bit in bits.items()])


def message_and_entity_counts(messages: DataFrame, keys: list[str], entity: str = "did") -> DataFrame:
    """Per keys: messages, messages naming an entity, and distinct non-null entities.

    ``messages`` holds each message once. Rows are counted per (keys, entity)
    first, so partial aggregation absorbs hot entities. A null key is a group
    of its own.
    """
    per_entity = messages.groupBy(*keys, entity).agg(F.count("*").alias("n"))
    named = F.when(F.col(entity).isNotNull(), F.col("n")).otherwise(0)
    return per_entity.groupBy(*keys).agg(
        F.sum("n").alias("messages"), F.sum(named).alias("messages_with_entity"), F.count(entity).alias("entities"))


def date_grid(spark, start, end, name: str = "date") -> DataFrame:
    """One row per date from start to end, both included (generated, never collected)."""
    s, e = str(start)[:10], str(end)[:10]
    return spark.range(1).selectExpr(f"explode(sequence(DATE'{s}', DATE'{e}')) AS {_q(name)}")


def metric_grid(spark, start, end, names: list[str], positions: list[int] | None = None,
                date_col: str = "date") -> DataFrame:
    """One row per (date, metric name) with the name's report position,
    generated with two ``explode`` steps (no join)."""
    positions = positions if positions is not None else list(range(len(names)))
    pairs = ", ".join(f"named_struct('metric', '{n}', 'metric_order', {p})" for n, p in zip(names, positions))
    return date_grid(spark, start, end, date_col).selectExpr(_q(date_col), f"inline(array({pairs}))")


def distinct_counts(df: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """Exact distinct non-null values of several text columns per group, in two hash aggregates.

    ``columns`` gives the column behind each count. Every value is a row of its own that
    names its count, so copies of a row that differ in one column are counted right in all.
    """
    values = F.inline(F.array(*[F.struct(F.lit(out).alias("__count"), F.col(c).alias("__value")) for out, c in columns.items()]))
    return df.select(*keys, values).distinct().groupBy(*keys).agg(
        *[F.count_if((F.col("__count") == out) & F.col("__value").isNotNull()).alias(out) for out in columns])


def distinct_count(df: DataFrame, keys: list, col: str, out: str) -> DataFrame:
    """Exact ``count(distinct col)`` per group in two hash aggregates.

    Grouping by (keys, col) first spreads a hot key over many tasks by the
    hash of ``col``; the second aggregate counts with map-side partial
    aggregation. Spark's single-distinct plan would instead send every
    distinct value of a hot key to one task.
    """
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(*keys, col).agg(F.lit(1).alias("__one"))
        .groupBy(*keys).agg(F.count("*").alias(out))
    )


def top_n(df: DataFrame, partition: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows per partition by ``order`` (``row_number``; ties broken by the order list).

    Catalyst plans this as a per-partition group limit before the window, so
    each task keeps at most ``n`` rows per key.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def merge_sketches(rollup: DataFrame, keys: list, sketch_col: str, out: str = "estimate") -> DataFrame:
    """Approximate distinct count per group by merging stored HLL sketches."""
    return rollup.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_union_agg(sketch_col, True)).cast("double").alias(out))


def sketch(col, lg_k: int = SKETCH_LG_K) -> Column:
    """A mergeable HLL sketch of the non-null values of ``col``."""
    return F.hll_sketch_agg(col, lg_k)


def entity_flags(events: DataFrame, entity: str, flags: dict[str, Column]) -> DataFrame:
    """One row per entity with a 0/1 flag for each "did this ever happen" predicate.

    ``max`` of a 0/1 column aggregates partially on the map side, so a hot
    entity costs one row per task before the shuffle.
    """
    return events.filter(F.col(entity).isNotNull()).groupBy(entity).agg(
        *[F.max(F.when(p, 1).otherwise(0)).cast("int").alias(n) for n, p in flags.items()]
    )
