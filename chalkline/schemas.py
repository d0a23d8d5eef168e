"""Declared schemas for JSON inputs.

Stored tables are Parquet and carry their own schema; these are for event
lines and tree documents that arrive as JSON text, so that parsing never
depends on inference over a sample.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

ID_TYPE = StructType([StructField("id", StringType()), StructField("type", StringType())])

# A telemetry event as written by the producers.
TELEMETRY_EVENT = StructType(
    [
        StructField("mid", StringType()),
        StructField("eid", StringType()),
        StructField("ets", LongType()),
        StructField("ver", StringType()),
        StructField("actor", ID_TYPE),
        StructField(
            "context",
            StructType(
                [
                    StructField("channel", StringType()),
                    StructField("env", StringType()),
                    StructField("sid", StringType()),
                    StructField("did", StringType()),
                    StructField(
                        "pdata",
                        StructType(
                            [
                                StructField("id", StringType()),
                                StructField("pid", StringType()),
                                StructField("ver", StringType()),
                            ]
                        ),
                    ),
                    StructField("cdata", ArrayType(ID_TYPE)),
                ]
            ),
        ),
        StructField(
            "object",
            StructType(
                [
                    StructField("id", StringType()),
                    StructField("type", StringType()),
                    StructField("ver", StringType()),
                    StructField("rollup", StructType([StructField("l1", StringType())])),
                ]
            ),
        ),
        StructField(
            "edata",
            StructType(
                [
                    StructField("type", StringType()),
                    StructField("subtype", StringType()),
                    StructField("id", StringType()),
                    StructField("pageid", StringType()),
                    StructField("mode", StringType()),
                    StructField("dir", StringType()),
                    StructField("state", StringType()),
                    StructField("size", IntegerType()),
                    StructField("props", ArrayType(StringType())),
                    StructField("filters", MapType(StringType(), StringType())),
                    StructField("duration", DoubleType()),
                ]
            ),
        ),
        StructField("syncts", LongType()),
    ]
)

# One node of a content tree. ``children`` is kept as raw JSON text per
# child so that trees of any depth can be unfolded one level at a time.
TREE_NODE = StructType(
    [
        StructField("identifier", StringType()),
        StructField("name", StringType()),
        StructField("status", StringType()),
        StructField("contentType", StringType()),
        StructField("channel", StringType()),
        StructField("board", StringType()),
        StructField("medium", StringType()),
        StructField("subject", StringType()),
        StructField("gradeLevel", StringType()),
        StructField("createdOn", StringType()),
        StructField("lastUpdatedOn", StringType()),
        StructField("index", StringType()),
        StructField("dialcodes", ArrayType(StringType())),
        StructField("leafNodesCount", StringType()),
        StructField("leafNodes", ArrayType(StringType())),
        StructField("children", ArrayType(StringType())),
    ]
)
