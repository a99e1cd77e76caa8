import os
import time
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tickerloom.operators.skew import HOT_KEY_ROWS_SETTING
from tickerloom.session import get_spark_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Run the process and Spark session in a time zone with DST, which must not affect results."""
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    session = get_spark_session(cores=8)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark: SparkSession) -> SparkSession:
    """Create a session with a hot-key threshold low enough to split even small test series."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "4")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
