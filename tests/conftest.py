"""Shared Spark session and data directory fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from kithnet.plans.skew import HUB_SIZE_SETTING, NAMED_HUBS_SETTING
from kithnet.session import build_session
from tests import odd_network
from tests.helpers import new_session, write_tables

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny jobs, which are fastest with only the C1 JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def skewed(spark):
    """A session that exercises skew handling on small data: low hub threshold, no auto-broadcast."""
    settings = {HUB_SIZE_SETTING: "14", "spark.sql.session.timeZone": "Asia/Kathmandu"}
    return new_session(spark, {**NO_BROADCAST, **settings})


@pytest.fixture(scope="session")
def crowded(spark):
    """Like ``skewed``, but with more hubs than can be inlined in a query plan."""
    return new_session(
        spark, {**NO_BROADCAST, HUB_SIZE_SETTING: "7", NAMED_HUBS_SETTING: "2"}
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_network.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
