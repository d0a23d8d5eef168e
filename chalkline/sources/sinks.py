"""Writers: labelled per-tenant reports, single files, report histories,
key-based upserts and deletes, and published messages.

Table changes never overwrite a path that the same plan reads: every writer
takes an explicit output path and writes a new snapshot there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from chalkline.session import checkpoint_dir

STATUS_LABELS = {0: "Upcoming", 1: "Ongoing", 2: "Expired"}


def write_report(
    df: DataFrame,
    path: str,
    labels: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
    fmt: str = "csv",
    fill_text: str | None = "unknown",
) -> None:
    """Write a report, one folder per value of ``partition_by`` (e.g. tenant slug).

    Columns are renamed by ``labels`` (``date`` always becomes ``Date``), null
    text is filled with ``fill_text`` and an integer ``Status`` column is
    decoded to its label. Rows are clustered by the partition columns first, so
    each task writes few files.
    """
    labels = dict(labels or {})
    labels.setdefault("date", "Date")
    out = df
    if "Status" in out.columns and dict(out.dtypes)["Status"] in ("int", "bigint"):
        status = F.col("Status")
        expr = reduce(lambda acc, kv: acc.when(status == kv[0], kv[1]), list(STATUS_LABELS.items())[1:],
                      F.when(status == 0, STATUS_LABELS[0]))
        out = out.withColumn("Status", expr)
    if fill_text is not None:
        text_cols = [f.name for f in out.schema.fields if isinstance(f.dataType, StringType)]
        if text_cols:
            out = out.fillna(fill_text, subset=text_cols)
    renames = {k: v for k, v in labels.items() if k in out.columns and k != v}
    if renames:
        out = out.withColumnsRenamed(renames)
    parts = [labels.get(c, c) for c in (partition_by or [])]
    # rebalancing gathers a partition's rows and lets adaptive execution split a large one
    writer = (out.hint("rebalance", *map(F.col, parts)) if parts else out).write.mode("overwrite")
    if parts:
        writer = writer.partitionBy(*parts)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


def write_single_file(df: DataFrame, path: str, fmt: str = "csv", order_by: list[str] | None = None, per: list[str] | None = None) -> None:
    """Write a small result as one file (CSV with header, or JSON lines), sorted.

    With ``per``, every value of these columns gets a folder with one file of its own.
    """
    out = df.repartition(*per) if per else df.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    writer = out.write.mode("overwrite").partitionBy(*per or [])
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


def append_history(df: DataFrame, path: str, date_col: str | list[str] = "date") -> None:
    """Add a run's rows to a history partitioned by ``date_col``, one column or several.

    Dynamic partition overwrite replaces only the dates present in ``df``, so
    a rerun for a date replaces that date and leaves the others alone.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )


PRESENT = "__patch_present"


def upsert(target: DataFrame, patch: DataFrame, keys: list[str]) -> DataFrame:
    """Apply a patch by key, as a keyed store does on write.

    Only the patch's columns change; keys missing from the target are
    inserted; an explicit null in the patch clears the stored value (the
    patch row's presence, not ``coalesce``, decides). Target rows whose key is
    not patched are unchanged. If the patch has several rows per key, the last
    one in patch order is not defined; callers pass one row per key.
    """
    value_cols = [c for c in patch.columns if c not in keys]
    p = patch.select(*keys, *[F.col(c).alias(f"__p_{c}") for c in value_cols]).withColumn(PRESENT, F.lit(True))
    joined = target.join(p, on=keys, how="full")
    out_cols = []
    for c in target.columns:
        if c in keys:
            out_cols.append(F.col(c))
        elif c in value_cols:
            out_cols.append(F.when(F.col(PRESENT), F.col(f"__p_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out_cols.append(F.col(c))
    return joined.select(*out_cols)


def patch_rows(target: DataFrame, patches: list[DataFrame], keys: list[str]) -> DataFrame:
    """Apply several patches by key in one join.

    The patches are folded into one row per key first, so the target is joined
    once, whatever their number. They work as ``upsert`` does, in order: only a
    patch's columns change, a later patch wins, and an explicit null clears the
    stored value. Rows whose key the target lacks are not inserted.
    """
    def tagged(number: int, patch: DataFrame) -> DataFrame:
        return patch.select(*keys, F.struct(*[c for c in patch.columns if c not in keys]).alias(f"__patch_{number}"))

    folded = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [tagged(n, p) for n, p in enumerate(patches)])
    folded = folded.groupBy(*keys).agg(*[F.first(f"__patch_{n}", ignorenulls=True).alias(f"__patch_{n}") for n in range(len(patches))])

    def patched(column: str) -> Column:
        value = F.col(column)
        for n, patch in enumerate(patches):
            if column in patch.columns:
                value = F.when(F.col(f"__patch_{n}").isNotNull(), F.col(f"__patch_{n}")[column]).otherwise(value)
        return value.alias(column)

    return target.join(folded, keys, "left").select(*[F.col(c) if c in keys else patched(c) for c in target.columns])


def merge_partitions(spark: SparkSession, path: str, patch: DataFrame, keys: list[str], partition: str) -> list:
    """Apply a patch to a stored table, rewriting only the partitions that hold patched keys.

    The table at ``path`` is stored by ``partition``, which is one of its keys.
    Only the partitions named in the patch are read, patched as in ``upsert``
    and replaced; the files of all others stay as they are. The merged rows are
    checkpointed before the first file is replaced, so a failed merge can be
    repeated. Returns the rewritten partitions.
    """
    checkpoint_dir(spark)
    patch = patch.checkpoint(eager=True)
    touched = [r[0] for r in patch.select(partition).distinct().collect()]
    if not touched:
        return []
    # the type of a partition column can't be seen in folder names: ids with leading zeros would become numbers
    schema = StructType([patch.schema[f.name] if f.name == partition else f for f in spark.read.parquet(path).schema])
    stored = spark.read.schema(schema).parquet(path).filter(F.col(partition).isin(touched))
    merged = upsert(stored, patch, keys).checkpoint(eager=True)
    append_history(merged, path, partition)
    return touched


def delete_keys(target: DataFrame, keys_df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Remove rows by key; returns (kept rows, removed keys present in the target)."""
    k = keys_df.select(*keys).distinct()
    kept = target.join(k, on=keys, how="left_anti")
    removed = k.join(target.select(*keys).distinct(), on=keys, how="left_semi")
    return kept, removed


def publish_events(df: DataFrame, value: Column | None = None, fmt: str = "text", options: dict | None = None,
                   path: str | None = None, key: Column | None = None) -> None:
    """Emit one JSON message per row.

    ``fmt='kafka'`` publishes to a topic given in ``options``, under ``key`` if
    there is one; any other format writes the messages to files at ``path`` (a
    dry run).
    """
    msg = (value if value is not None else F.to_json(F.struct(*df.columns))).alias("value")
    if fmt == "kafka":
        df.select(msg, *([] if key is None else [key.alias("key")])).write.format("kafka").options(**(options or {})).save()
    else:
        df.select(msg).write.mode("overwrite").format(fmt).options(**(options or {})).save(path)
