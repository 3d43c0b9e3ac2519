"""Shared fixtures. `TEST_DATA_DIR` points to the directory containing the sample tables for each scale factor."""

from __future__ import annotations

import os
import threading
from pathlib import Path

import pytest

from lodgeline.operators.joins import MAX_BROADCAST_BYTES_SETTING
from lodgeline.operators.skew import MIN_HOT_ROWS_SETTING
from lodgeline.session import build_session, session_settings
from lodgeline.storage.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.stage.maxConsecutiveAttempts": "200",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables, covering about 12,000 applications."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small tables with edge cases, ties and hot keys, and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def large_input_settings() -> dict[str, str]:
    """Return settings that force large-input code paths on small data, in a time zone with daylight saving."""
    return {
        MAX_BROADCAST_BYTES_SETTING: "-1",
        MIN_HOT_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Australia/Sydney",
    }


@pytest.fixture
def as_if_large(spark, large_input_settings):
    with session_settings(spark, large_input_settings):
        yield


@pytest.fixture(params=["sample", "awkward", "awkward_as_if_large"])
def data_dir(request) -> str:
    """Parametrize a test over the sample tables and the edge-case tables, the latter also with large-input settings."""
    if request.param == "awkward_as_if_large":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(
        "sample_dir" if request.param == "sample" else "awkward_dir"
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def vanishing_shuffles(spark):
    """Simulate repeated loss of all shuffle output, with exponential backoff so that every job eventually finishes."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def unregister_shuffle_outputs() -> None:
        interval = 0.1
        while not stop_event.wait(interval):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            interval *= 1.1

    thread = threading.Thread(target=unregister_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()
