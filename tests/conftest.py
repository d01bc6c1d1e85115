import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from funnelspark.session import build_session

    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    s = build_session("local[4]", app="funnelspark-tests", spark__sql__shuffle__partitions="4",
                      spark__checkpoint__dir=checkpoints, spark__driver__memory="4g")
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
