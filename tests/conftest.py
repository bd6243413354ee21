import os
import tempfile

import pytest

from lakhwise.session import OUTPUT_DIR_KEY, build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", app_name="lakhwise-tests", shuffle_partitions=8, driver_memory="4g")
    s.sparkContext.setLogLevel("ERROR")
    scratch = tempfile.mkdtemp(prefix="lakhwise-test-")
    s.conf.set(OUTPUT_DIR_KEY, f"{scratch}/out")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield s


@pytest.fixture(scope="session")
def small_dir():
    return f"{DATA_ROOT}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir():
    return f"{DATA_ROOT}/odd"
