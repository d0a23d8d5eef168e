"""Shared fixtures: one local Spark session, the data folders and a DuckDB
connection with a view per table."""

from __future__ import annotations

import os
import tempfile

import pytest

os.environ.setdefault("TZ", "UTC")

TABLES = [
    "telemetry", "summary_rollup", "backup_lines", "catalogue", "content_hierarchy", "organisation", "locations",
    "device_profile", "course_batch", "user_enrolments", "content_consumption", "assessment_aggregator",
    "training_rollup",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from chalkline.session import build_session

    session = build_session(master="local[4]", shuffle_partitions=4, app_name="chalkline-tests",
                            checkpoint=tempfile.mkdtemp(prefix="chalkline-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    return duck_views(sf001)


def duck_views(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
