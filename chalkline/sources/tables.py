"""Readers: stored tables, JSON event lines, raw lines, CSV reports and
saved API responses.

All readers return lazy DataFrames; projections and filters applied by the
callers reach the Parquet scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from chalkline.config import as_date


def table_path(root: str, name: str) -> str:
    """Location of a stored table under a data folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    columns: list[str] | None = None,
    where: Column | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Projected, filtered scan of a stored table.

    ``fmt`` and ``options`` pass through to ``spark.read`` so that a keyed
    store with a Spark connector reads the same way as Parquet.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    df = reader.load(table_path(root, name) if fmt == "parquet" else name)
    if where is not None:
        df = df.filter(where)
    if columns:
        df = df.select(*columns)
    return df


def schema_differences(stored: StructType, declared: StructType, prefix: str = "") -> list[str]:
    """The declared fields that a stored schema lacks or has with another type, nested ones by their path."""
    out = []
    for field in declared:
        name = prefix + field.name
        if field.name not in stored.names:
            out.append(f"{name} is missing")
        elif isinstance(field.dataType, StructType) and isinstance(stored[field.name].dataType, StructType):
            out += schema_differences(stored[field.name].dataType, field.dataType, f"{name}.")
        elif stored[field.name].dataType.simpleString() != field.dataType.simpleString():
            out.append(f"{name} is {stored[field.name].dataType.simpleString()} instead of {field.dataType.simpleString()}")
    return out


def read_declared(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """Scan of a stored table that must have the declared fields; others may be there too.

    A changed table fails here, with the names of the fields, rather than in a
    report that counts nothing.
    """
    df = read_table(spark, root, name)
    if differences := schema_differences(df.schema, schema):
        raise ValueError(f"table {name}: {'; '.join(differences)}")
    return df


def read_events(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None, broken: str | None = None) -> DataFrame:
    """Plain or gzipped JSON lines by glob, with a declared schema (inferred only when none is given).

    Lines that don't parse are rows of nulls; ``broken`` names a column that gets their text.
    """
    reader = spark.read
    if schema is not None:
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else StructType(list(schema))
        reader = reader.schema(fields.add(broken, StringType()) if broken else fields)
    if broken:
        reader = reader.option("columnNameOfCorruptRecord", broken)
    return reader.json(path)


def day_glob(prefix: str, start, end) -> str:
    """A glob for everything whose name is ``prefix`` and a day from start to end, both included."""
    start, end = as_date(start), as_date(end)
    days = [(start + dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]
    return f"{prefix}{{{','.join(days)}}}*"


def read_dated(spark: SparkSession, prefix: str, start, end, schema: StructType | str, broken: str | None = None) -> DataFrame:
    """Event files of a day range in one read, with the day taken from the name of the file or its folder.

    Only files and folders named ``prefix`` and one of the days are opened. Days
    without files are left out; a range without any gives no rows.
    """
    glob = day_glob(prefix, start, end)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(glob)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path):
        df = read_events(spark, glob, schema, broken)
    else:
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else StructType(list(schema))
        df = spark.createDataFrame([], fields.add(broken, StringType()) if broken else fields).withColumn("_metadata", F.struct(F.lit("").alias("file_path")))
    names = [F.regexp_extract("_metadata.file_path", pattern, 1) for pattern in (r"([^/]*)$", r"([^/=]*)/[^/]*$")]
    day = F.coalesce(*[F.try_to_date(F.substring(n, 1, 10), "yyyy-MM-dd") for n in names])
    return df.select(*[c for c in df.columns if c != "_metadata"], day.alias("file_day"))


def read_raw_events(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Event lines unparsed (column ``value``), with file name and line-independent order kept by Spark."""
    return spark.read.text(path).withColumn("file_name", F.col("_metadata.file_name"))


def read_csv_reports(spark: SparkSession, glob: str, schema: StructType | None = None) -> DataFrame:
    """CSV files with headers; each row is tagged with its file's stem (``report``)."""
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", False)
    df = reader.csv(glob)
    return df.withColumn("report", F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1))


def read_response_rows(spark: SparkSession, path: str, rows_path: str, schema: str) -> tuple[DataFrame, int | None]:
    """(rows, announced total) of saved API responses, JSON documents that may span lines.

    ``rows_path`` is the dotted path of the array that holds a page of rows; the
    ``count`` beside it announces how many rows there are in all documents. The total
    is None when there is no document.
    """
    *outer, rows = rows_path.split(".")
    fields = f"count: long, {rows}: array<struct<{schema}>>"
    for name in reversed(outer[1:]):
        fields = f"{name}: struct<{fields}>"
    page = ".".join(outer)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema), None
    documents = spark.read.schema(f"{outer[0]} struct<{fields}>").option("multiLine", True).json(path)
    return documents.select(F.inline(f"{page}.{rows}")), documents.agg(F.max(f"{page}.count")).first()[0]
