"""Small tables that a job keeps between runs, as numbered versions.

Every run writes a whole new version beside the old ones. Readers take the
newest one that is complete, so they switch to it only when its last file is
written, and a run that fails half-way changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _folder(spark: SparkSession, path: str):
    """The Hadoop path of a folder and its file system."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished."""
    marker, fs = _folder(spark, os.path.join(path, "_SUCCESS"))
    return fs.exists(marker)


def version_path(table: str, number: int) -> str:
    return os.path.join(table, f"v{number:012d}")


def newest_number(spark: SparkSession, table: str, below: int | None = None) -> int | None:
    """The number of the newest complete version, or of the newest one before ``below``."""
    folder, fs = _folder(spark, table)
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    numbers = sorted((int(n[1:]) for n in names if n[:1] == "v" and n[1:].isdigit()), reverse=True)
    return next((n for n in numbers if (below is None or n < below) and is_complete(spark, version_path(table, n))), None)


def newest_version(spark: SparkSession, table: str, below: int | None = None) -> DataFrame | None:
    """The rows of the newest complete version, None when there is none yet."""
    number = newest_number(spark, table, below)
    return None if number is None else spark.read.parquet(version_path(table, number))


def write_version(df: DataFrame, table: str, number: int | None = None) -> DataFrame:
    """Write ``df`` as the next version, or as version ``number``, and return its rows."""
    spark = df.sparkSession
    if number is None:
        newest = newest_number(spark, table)
        number = 0 if newest is None else newest + 1
    df.write.mode("overwrite").parquet(version_path(table, number))
    return spark.read.parquet(version_path(table, number))
