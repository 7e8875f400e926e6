"""Shared fixtures: one local session, the test-data folder and a scratch folder per run."""

from __future__ import annotations

import os
import tempfile

import pytest

from signalgrid.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="signalgrid-test-")
    session = build_session(
        "local[8]",
        spark__sql__shuffle__partitions="8",
        spark__checkpoint__dir=os.path.join(scratch, "checkpoints"),
        spark__driver__memory="8g",
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="signalgrid-scratch-")


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return os.path.join(data_root(), "sf0.01")
