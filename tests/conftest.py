from __future__ import annotations

import os
from pathlib import Path

import pytest

from shopstream.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8, app="shopstream-tests")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(Path(data_root) / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(Path(data_root) / "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return str(Path(data_root) / "odd")
