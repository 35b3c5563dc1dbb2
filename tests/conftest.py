from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from instep.session import build_session
from tests.helpers import LARGE_TABLE_CONF, settings
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session with a non-UTC time zone that retries failed tasks once."""
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small tables with nulls, duplicates, edge-case strings and one hot person key."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force large-table code paths by disabling broadcasts and lowering the hot-key threshold."""
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request, spark) -> Iterator[None]:
    with settings(spark, LARGE_TABLE_CONF if request.param == "large" else {}):
        yield
