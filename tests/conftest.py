import os

import pytest

from freightlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="freightlens-tests")
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def small(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tiny(data_root):
    return f"{data_root}/sf0.001"
