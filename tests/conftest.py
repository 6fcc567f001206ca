"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from rosterflow.operators.skew import HOT_KEY_SETTING
from rosterflow.session import build_session, temporary_settings
from tests.awkward_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with daylight saving to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_at_scale(spark):
    """Simulate large tables: disable auto broadcast joins and partition coalescing, and lower the hot key threshold."""
    overrides = {
        HOT_KEY_SETTING: "4",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, sample_dir):
    return write_tables(
        generate_edge_case_tables(), tmp_path_factory.mktemp("awkward"), like=sample_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, sample_dir):
    tables = {
        name: rows if name == "word_lists" else []
        for name, rows in generate_edge_case_tables().items()
    }
    return write_tables(tables, tmp_path_factory.mktemp("empty"), like=sample_dir)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
