import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

os.environ["PYTHONPATH"] = sys.path[0]  # for the Python workers

from lakerefine.session import build_session  # imported after the path is set


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "lakerefine-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.checkpoint.dir": tempfile.mkdtemp(prefix="lakerefine-tests-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="lakerefine-test-")
