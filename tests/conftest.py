"""Shared fixtures: one local Spark session, the input-table folders and a DuckDB oracle."""

from __future__ import annotations

import os
import tempfile

import pytest

from quarry.session import build_session

INPUT_TABLES = [
    "business_feed", "reviews", "host_log_lines", "shop_customers", "products", "shop_orders",
    "order_items", "change_requests", "flat_orders", "demographics", "usage_profiles", "lifestyles",
]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "quarry-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
