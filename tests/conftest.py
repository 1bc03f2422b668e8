import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from codegram.session import local_session

    session = local_session(cores=4, shuffle_partitions=8, app="codegram-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        work = tempfile.mkdtemp(prefix="codegram-tests-")
        session.conf.set("spark.checkpoint.dir", work)
        session.sparkContext.setCheckpointDir(work)
    yield session
    session.stop()
