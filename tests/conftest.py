import os

import pytest

from cartwheel.session import build_session, shared_dir


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "cartwheel-tests", shuffle_partitions=8)
    shared_dir(s)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 test tables (and the odd copy)."""
    return os.environ["TEST_DATA_DIR"]
