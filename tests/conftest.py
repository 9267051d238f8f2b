import os
from collections.abc import Iterator
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from odograph.operators.sequences import HOT_KEY_SHARE_SETTING, SLICE_ROWS_SETTING
from odograph.session import create_session
from tests import odd_tables
from tests.support import settings, write_tables

# Small queries spend most of their time on Spark's internal bookkeeping, which no test needs.
_LOW_OVERHEAD_SETTINGS = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    work_dir = tmp_path_factory.mktemp("spark")
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={work_dir} -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        **_LOW_OVERHEAD_SETTINGS,
    }
    # Mimic a cluster: tasks get one retry and cannot import the package from the working directory.
    with chdir(work_dir):
        session = create_session("odograph-tests", master="local[*,2]", config=config)
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(work_dir / "shared"))
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Treat keys with a few dozen rows as hot, so small inputs exercise hot-key slicing."""
    with settings(spark, {SLICE_ROWS_SETTING: "8", HOT_KEY_SHARE_SETTING: "0"}):
        yield


@pytest.fixture
def far_time_zone(spark: SparkSession) -> Iterator[None]:
    """Use a session time zone whose UTC offset is not a whole number of hours."""
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        yield


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return each dataset directory. Edge-case data also uses tiny slices and a non-UTC zone."""
    if request.param == "odd":
        request.getfixturevalue("tiny_slices")
        request.getfixturevalue("far_time_zone")
    return request.getfixturevalue(f"{request.param}_dir")
