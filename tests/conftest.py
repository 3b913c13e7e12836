"""Shared fixtures: the Spark session, sample tables and a factory for small stores."""

import os
from pathlib import Path

import pytest

from linentrace.domain import DONE_MARK
from linentrace.session import session_builder
from linentrace.sources.store import Store
from linentrace.sources.tables import API_REQUESTS, GATE_STAGING
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_parquet_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving time, which must not affect any result."""
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dirs() -> Path:
    """Return the root directory of the sample tables for all scales."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of synthetic tables from ``generate_edge_case_tables``."""
    data_dir = tmp_path_factory.mktemp("odd")
    for table, rows in generate_edge_case_tables(seed=1).items():
        write_parquet_file(data_dir, table, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def idle_dir(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with no pending rows for any job."""
    data_dir = tmp_path_factory.mktemp("idle")
    for table, rows in generate_edge_case_tables(seed=4).items():
        processed_flags = {
            "processed": "TRUE" if table == GATE_STAGING else True,
            "is_formatted": True,
            "done": DONE_MARK,
        }
        write_parquet_file(
            data_dir,
            table,
            (
                []
                if table == API_REQUESTS
                else [row | processed_flags for row in rows[:10]]
            ),
        )
    return str(data_dir)


@pytest.fixture
def store_of(spark, tmp_path):
    """Return a factory that creates a store with the given rows as its initial data."""

    def make_store(tables: dict) -> Store:
        for table, rows in tables.items():
            write_parquet_file(tmp_path / "data", table, rows)
        return Store(spark, str(tmp_path / "data"), str(tmp_path / "state"))

    return make_store
