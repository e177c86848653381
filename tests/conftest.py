"""Fixtures. ``TEST_DATA_DIR`` names the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1."""

import os

import pytest
from pulseframe.session import build_session
from tests import made_up_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # A half-hour offset exposes code that uses the session time zone where it should use UTC.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def scattered(spark):
    """Yield a session with small Arrow batches and shuffle partition coalescing disabled."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name in settings:
        spark.conf.unset(name)


def _sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {scale}.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return made_up_tables.write(
        tmp_path_factory.mktemp("odd"), made_up_tables.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def constant_dir(spark, tmp_path_factory):
    return made_up_tables.write(
        tmp_path_factory.mktemp("constant"), made_up_tables.build_constant_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return made_up_tables.write(
        tmp_path_factory.mktemp("empty"), made_up_tables.empty()
    )
