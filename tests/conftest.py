"""Shared fixtures for the Spark session and the input directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from dockcast.session import build_session
from tests.made_up_inputs import generate_edge_case_tables, write_inputs

# Tests run thousands of tiny jobs, for which the optimizing JIT compiler costs more than it saves.
JVM_OPTIONS = (
    "-Xms3g -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to verify that it does not affect wall-clock timestamps.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, int], None]]:
    """Yield a function that overrides a Spark config for one test.

    Keys are unset on teardown, so only use it for configs the session leaves at their defaults.
    """
    overridden_keys = []

    def set_conf(key: str, value: int) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE partition coalescing so that small test data spans multiple partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def no_automatic_broadcast(configure) -> None:
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def _input_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _input_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _input_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _input_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )
