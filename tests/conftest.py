from __future__ import annotations

import os

import pytest

from stationlake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", app_name="stationlake-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


def _scale(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sf_small() -> str:
    return _scale("sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return _scale("sf0.01")


def pytest_configure(config):
    import sys

    sys.path.insert(0, os.path.dirname(__file__))
