from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelrank.session import build_session
from tests.tables import make_edge_case_tables, write_raw_tables


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="the folder of TEST_DATA_DIR that the queries are tested on",
    )


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder(request) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale", "sf0.001")
    )


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def unwatched_folder(spark, tmp_path_factory) -> str:
    """Write a dataset with target users, candidates and user factors, leaving all other tables empty."""
    tables = make_edge_case_tables()
    populated_tables = {
        name: tables[name] for name in ("target_users", "candidates", "user_factors")
    }
    return write_raw_tables(tmp_path_factory.mktemp("unwatched"), populated_tables)


@pytest.fixture
def folder(request, tables) -> str:
    """Return the data folder selected by the test's ``tables`` parameter."""
    return request.getfixturevalue(f"{tables}_folder")


@pytest.fixture(scope="module")
def running(request, spark):
    """Yield a future for each selected (``query``, ``tables``) case in the module, keyed by that pair.

    The cases run concurrently because a single query leaves most cores idle.
    """

    def run_query(query, path):
        return query(spark, path).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["query"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {
        (query, name): pool.submit(
            run_query, query, request.getfixturevalue(f"{name}_folder")
        )
        for query, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(running, query, tables):
    """Return a future that resolves to the result of the test's ``query`` as an Arrow table."""
    return running[query, tables]
