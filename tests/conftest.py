import os
import tempfile

import pytest

from airexposure.session import build_session


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd; required, no default."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder of the test tables")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="airexposure-tests", shuffle_partitions=8)
    sc = session.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="airexposure-tests-"))
    sc.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="airexposure-test-run-")
