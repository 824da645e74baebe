"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from kerbside.catalog import QUERIES
from kerbside.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, build_session
from tests.awkward_data import write_edge_case_tables
from tests.builders import write_tables

_NO_DATA_REASON = "TEST_DATA_DIR does not name a folder of test tables"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A session whose time zone has a DST change in the archive week, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """A session with low thresholds, so small tables exercise the code paths for large, skewed data."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, "150")
    session.conf.set(MAX_BROADCAST_BYTES, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The directory of realistic test tables; skips dependent tests if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(_NO_DATA_REASON)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory of small tables containing edge-case rows."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session", autouse=True)
def started_queries(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> Iterator[dict[str, Future[pa.Table]]]:
    """Run the queries for all tests that use `result` in a thread pool while the other tests execute.

    Running these small queries sequentially would leave most cores idle.
    """
    input_factories = {
        "realistic": lambda _: (spark, request.getfixturevalue("data_dir")),
        "awkward": lambda _: (
            request.getfixturevalue("cramped"),
            request.getfixturevalue("awkward_dir"),
        ),
        "empty": lambda _: (spark, write_tables(tmp_path_factory.mktemp("empty"))),
        "example": lambda params: (
            spark,
            write_tables(tmp_path_factory.mktemp("example"), **params["tables"]),
        ),
    }

    def run_query(name: str, session: SparkSession, folder: str) -> pa.Table:
        return QUERIES[name](session, folder).toArrow()

    with ThreadPoolExecutor(3) as pool:
        yield {
            item.nodeid: pool.submit(
                run_query,
                item.callspec.params["name"],
                *input_factories[dataset](item.callspec.params),
            )
            for item in request.session.items
            for mark in item.iter_markers("query_on")
            for dataset in mark.args
            if not item.get_closest_marker("skip")
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(
    request: pytest.FixtureRequest, started_queries: dict[str, Future[pa.Table]]
) -> pa.Table:
    """The result of query `name` on the dataset selected by the test's `query_on` marker."""
    return started_queries.pop(request.node.nodeid).result()


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Move tests that wait for a background query to the end, and skip those whose data is unavailable."""
    for item in items:
        needs_realistic_data = any(
            mark.args == ("realistic",) for mark in item.iter_markers("query_on")
        )
        if needs_realistic_data and "TEST_DATA_DIR" not in os.environ:
            item.add_marker(pytest.mark.skip(_NO_DATA_REASON))
    items.sort(key=lambda item: item.get_closest_marker("query_on") is not None)
