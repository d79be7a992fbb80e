import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from marginflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[2]", shuffle_partitions=4, app_name="marginflow-tests", driver_memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
