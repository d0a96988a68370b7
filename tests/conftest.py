"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from balcao import Warehouse, build_session
from tests.support.awkward_shop import generate_edge_case_exports
from tests.support.shop import write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.log.level": "OFF",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Queries on a few rows finish before the optimising JIT compiler pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session with auto-broadcast disabled, so every job takes its large-data path."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample exports for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def exports(spark, tmp_path_factory):
    """Return a factory that writes rows to a new exports directory and returns its path."""
    return lambda **rows: write_exports(tmp_path_factory.mktemp("exports"), **rows)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward_exports(spark, tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_exports()
    )
