import os
import tempfile

import pytest

from tidewatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", shuffle_partitions=8, app="tidewatch-tests")
    if not s.conf.get("spark.checkpoint.dir", None):
        # no shared folder configured: a fresh one for this test session only
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewatch-test-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
