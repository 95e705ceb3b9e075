from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from clubledger.session import build_session

    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session("local[4]", shuffle_partitions=8, app_name="clubledger-tests",
                            extra={"spark.checkpoint.dir": str(checkpoints)})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
