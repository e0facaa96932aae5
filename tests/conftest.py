"""One local Spark session for all tests, and the folders of tables that they run on."""

from __future__ import annotations

import os

import pytest

from planwright.session import build_session
from planwright.sources.folders import FolderTargets
from planwright.sources.parquet import ParquetTables
from tests.awkward import generate_edge_case_rows
from tests.support import run_queries_concurrently, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "planwright-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A zone whose clocks skip midnight, to show that no result depends on the zone.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Makes a folder of all tables from rows given as dicts. Omitted tables are empty and omitted columns null."""
    return lambda **rows: ParquetTables(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **rows)
    )


@pytest.fixture(scope="session")
def run_on_rows(spark, tmp_path_factory):
    """Runs queries on tables given as for `tables`, and returns a function from a query to its result."""

    def run(*queries, **rows):
        folder = write_tables(tmp_path_factory.mktemp("tables"), **rows)
        results = run_queries_concurrently(
            spark, {query.__name__: query for query in queries}, folder
        )
        return lambda query: results[query.__name__].result()

    return run


@pytest.fixture
def targets(spark, tmp_path):
    return FolderTargets(spark, str(tmp_path / "targets"))
