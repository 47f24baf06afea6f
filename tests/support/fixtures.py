"""Pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_tables
from tests.support.site import IngestHarness
from tillhouse.session import build_session, changed_settings

# Exercise large-data code paths on small inputs: many splits and partitions, no broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.files.maxPartitionBytes": "4096",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with changed_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def site(spark, tmp_path) -> IngestHarness:
    return IngestHarness(spark, tmp_path)


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sf0.01", "awkward", "empty"])
def data_dir(request, spark) -> Iterator[str]:
    """Yield each dataset's path. Edge-case data runs with `LARGE_DATA_CONF` in a DST time zone."""
    if request.param.startswith("sf"):
        yield str(request.getfixturevalue("sample_data") / request.param)
    elif request.param == "empty":
        yield request.getfixturevalue("empty_dir")
    else:
        timezone_conf = {"spark.sql.session.timeZone": "Europe/Berlin"}
        with changed_settings(spark, LARGE_DATA_CONF | timezone_conf):
            yield request.getfixturevalue("awkward_dir")
