import os

import pytest

from feedlake.session import build_session, session_settings


@pytest.fixture(scope="session")
def spark():
    """Provide a local SparkSession in a time zone far from both UTC and the newsroom time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """Return the directory that holds the sample data at several scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def distributed(spark):
    """Disable partition coalescing and auto broadcast joins so small inputs run like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
