"""The master table of tenants and places, refreshed from saved API responses.

The platform's services answer in pages; each saved page is one JSON document
that also tells how many objects there are in total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.sources.tables import read_response_rows
from chalkline.sources.versions import newest_version, write_version

CONTENT = "result.response.content"
ORGANISATION = "id string, slug string, orgName string, isTenant boolean"
LOCATION = "id string, name string, parentId string, type string"
MASTER = "kind string, id string, name string, slug string, parent_id string, type string"


def master_rows(organisations: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per tenant and per location; columns that a kind lacks are null."""
    tenants = organisations.filter("isTenant").select(F.lit("tenant").alias("kind"), "id", F.col("orgName").alias("name"), "slug")
    places = locations.select(F.lit("location").alias("kind"), "id", "name", F.col("parentId").alias("parent_id"), "type")
    return tenants.unionByName(places, allowMissingColumns=True)


def refresh_master(spark: SparkSession, responses: str, table: str) -> DataFrame:
    """Read the responses saved below ``responses`` and return the master table kept at ``table``.

    The new table replaces the old one only if all objects are there: with a page of
    organisations or locations missing, or all of them, the old table stays.
    """
    kinds = []
    for folder, schema in (("organisations", ORGANISATION), ("locations", LOCATION)):
        rows, expected = read_response_rows(spark, f"{responses}/{folder}", CONTENT, schema)
        if expected is None or rows.count() != expected:
            old = newest_version(spark, table)
            return spark.createDataFrame([], MASTER) if old is None else old
        kinds.append(rows)
    return write_version(master_rows(*kinds), table)
