from __future__ import annotations

import os
from pathlib import Path

import pytest

from gridpanel.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--data-set", default="sf0.01", help="folder under TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g",
            # Use a zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    """Return the path of the sample dataset used for end-to-end job tests."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample data sets", pytrace=False
        )
    return str(
        Path(
            os.environ["TEST_DATA_DIR"],
            request.config.getoption("--data-set", "sf0.01"),
        )
    )


@pytest.fixture
def configure(spark):
    """Override Spark session options for one test and restore them afterwards."""
    original_conf = {}

    def set_option(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_option
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable partition coalescing and broadcast joins to simulate execution on large data."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.gridpanel.broadcastLimitBytes", 0)
