"""Written intermediate tables and connected components."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written to a new folder below the shared checkpoint folder and read back.

    Later steps start from the files, so a lost executor costs only the tasks
    that ran on it, and nothing is computed twice.
    """
    path = scratch_path(df.sparkSession, f"chalkline-{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """`(id, component)` for every id in `links(a, b)`; a component is named by its smallest id.

    Each round points every node at its smallest neighbour, follows the
    pointers to their ends, and goes on with the links between those ends only.
    The links shrink by at least half a round, whatever the size of a group.
    """
    links = written(links.filter("a <> b").select("a", "b"), "links")
    labels = None
    while labels is None or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ends = written(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low"))
                       .select("id", F.least("id", "low").alias("component")), "ends")
        while True:
            up = ends.select(F.col("id").alias("component"), F.col("component").alias("top"))
            ends = written(ends.join(up, "component").select("id", F.col("top").alias("component"),
                                                             (F.col("top") < F.col("component")).alias("moved")), "ends")
            done = ends.filter("moved").isEmpty()
            ends = ends.drop("moved")
            if done:
                break
        if labels is None:
            labels = ends
        else:
            step = ends.select(F.col("id").alias("component"), F.col("component").alias("top"))
            labels = labels.join(step, "component", "left").select("id", F.coalesce("top", "component").alias("component"))
        a = ends.select(F.col("id").alias("a"), F.col("component").alias("ca"))
        b = ends.select(F.col("id").alias("b"), F.col("component").alias("cb"))
        links = written(links.join(a, "a").join(b, "b").filter("ca <> cb")
                        .select(F.col("ca").alias("a"), F.col("cb").alias("b")).distinct(), "links")
    return written(labels, "labels")
