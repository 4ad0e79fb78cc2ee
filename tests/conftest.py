import os

import pytest

from clickhub.session import MIN_SLICE_ROWS, build_session
from tests import odd_tables
from tests.support import Dataset, write_tables


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Work metrics come from job and stage history; Spark retains only 1,000 of each by default.
        "spark.ui.retainedJobs": "100000",
        "spark.ui.retainedStages": "100000",
        # Each of the many tiny state stores would otherwise preallocate megabytes of disk.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
        # Results must not depend on the session time zone, so test in one with daylight saving.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("clickhub tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def slicing_spark(spark):
    """A session that treats any key with 3% of the rows as a hot key."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS.key, "2")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.fixture(scope="session")
def sample(spark):
    """The sf0.01 dataset: three weeks of data from a small shop."""
    return Dataset(spark, get_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def large_sample(spark):
    """The sf0.1 dataset, with enough traffic for model evaluation."""
    return Dataset(spark, get_data_dir("sf0.1"))


@pytest.fixture(scope="session")
def odd(slicing_spark, tmp_path_factory):
    """Small edge-case tables in which many keys are treated as hot keys."""
    return Dataset(
        slicing_spark, write_tables(tmp_path_factory.mktemp("odd"), odd_tables.build())
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return Dataset(spark, write_tables(tmp_path_factory.mktemp("empty"), {}))
