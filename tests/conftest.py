"""Shared fixtures: one Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from perkflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Tests run on one machine, so a fresh temporary folder stands in for the
    # cluster's shared checkpoint folder.
    shared = tempfile.mkdtemp(prefix="perkflow-tests-")
    s = build_session("local[8]", 8, shared)
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


def raw_rows(base: str, name: str) -> list[dict]:
    """A feed as plain Python rows (for the row-by-row model)."""
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def dataset_dirs(data_root: str) -> list[str]:
    """sf0.01 plus the copy with odd rows when it is present beside it."""
    out = [f"{data_root}/sf0.01"]
    odd = os.path.join(os.path.dirname(data_root), "odd") if not os.path.isdir(f"{data_root}/odd") else f"{data_root}/odd"
    if os.path.isdir(odd):
        out.append(odd)
    return out
