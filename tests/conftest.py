import os
import tempfile

import pytest

from boxwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="boxwatch-tests-")
    session = build_session(
        "local[8]", "boxwatch-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false",
           "spark.checkpoint.dir": folder, "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")
