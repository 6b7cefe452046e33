"""Shared fixtures for the Spark session and input tables."""

import os
import sys
from pathlib import Path

import pytest

from cardfolio.session import start_session, temporary_settings
from tests.awkward import write_edge_case_source

_JAVA_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:ParallelGCThreads=2",
    "-XX:ReservedCodeCacheSize=512m",
    # Generated code is too short-lived in tests to benefit from the optimizing JIT compiler.
    "-XX:TieredStopAtLevel=1",
    # Without its native library, Hadoop spawns a process for every local file it creates.
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else "",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(_JAVA_OPTIONS),
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def _sample_data_path(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def medium():
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large():
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_edge_case_source(tmp_path_factory.mktemp("awkward"))
