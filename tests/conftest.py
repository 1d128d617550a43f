import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from platewatch.operators.joins import ROWS_PER_SHARD_SETTING
from platewatch.plans.lake import Lake
from platewatch.session import build_session
from tests import awkward

# Exercise the large-scale code paths with only a few hundred rows: keys are salted, sorts span
# multiple partitions, and automatic broadcast joins are disabled. The time zone skipped a whole
# day in 2011, which exposes date logic that depends on the session time zone.
STRESS_SETTINGS = {
    ROWS_PER_SHARD_SETTING: "10",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "Pacific/Apia",
}

# The tests run thousands of tiny jobs, so reduce Spark's fixed per-job overhead.
LOCAL_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "2",
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", LOCAL_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for name, value in STRESS_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session", params=["sample", "awkward"])
def setting(request: pytest.FixtureRequest) -> tuple[SparkSession, str]:
    """Return `(spark, data_dir)`: the default session with sample data, or the stress session with edge cases."""
    fixture_names = {
        "sample": ("spark", "sample_dir"),
        "awkward": ("strained", "awkward_dir"),
    }[request.param]
    return tuple(map(request.getfixturevalue, fixture_names))


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


def _data_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
