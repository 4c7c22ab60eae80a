"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from panelforge.session import local_session


def tables_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(tables_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(tables_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(tables_root() / "odd")
