"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

TABLES = ["constituents", "membership", "bars", "news", "scorer_replies", "accounts",
          "positions", "ledger", "trial_returns"]


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from tessera.session import local_session
    yield local_session(cores="4", shuffle_partitions=8,
                        checkpoint_dir=tempfile.mkdtemp(prefix="tessera-test-"))


SCALES = os.environ.get("TEST_SCALE", "sf0.01,odd").split(",")


@pytest.fixture(scope="session", params=SCALES)
def root(request):
    """The data the comparisons run on: sf0.01 and ``odd``, the small copy
    with nulls, repeated rows and repeated keys (TEST_SCALE narrows it)."""
    return data_root(request.param)


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def con(root):
    return duck(root)
