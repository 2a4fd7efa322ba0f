import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from starmart.session import build_session
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", "starmart-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": f"{folder}/checkpoints",
    })
    session.sparkContext.setCheckpointDir(f"{folder}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.001"


@pytest.fixture(scope="session")
def mid_dir():
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.01"
