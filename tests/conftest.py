"""Shared fixtures for the Spark session, extract directories and query results."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from threading import Lock

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.compare import Result
from tillworks.session import build_session, local_settings
from tillworks.sources.lakehouse import Lakehouse

_MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = local_settings(os.cpu_count(), memory="6g") | {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE coalescing, since single-task shuffles would hide partition boundary bugs."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return extract directories by dataset name: sample data, synthetic edge cases and empty."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return {
        "sample": f"{os.environ['TEST_DATA_DIR']}/sf0.01",
        "odd": odd_tables.write_extracts(
            tmp_path_factory.mktemp("odd"), odd_tables.make_edge_case_rows()
        ),
        "empty": odd_tables.write_extracts(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def started_queries(request, spark, data_dirs) -> Iterator[dict[tuple, Future]]:
    """Run queries for a module's selected tests concurrently, as serial runs leave cores idle."""
    tests = (test for test in request.session.items if test.path == request.path)
    cases = [
        test.callspec.params["result"]
        for test in tests
        if "result" in test.fixturenames
    ]
    query_locks = {query: Lock() for query, _ in cases}

    def run_query(query, dataset: str) -> Result:
        # Concurrent runs of the same query would overwrite each other's named views.
        with query_locks[query]:
            return Result.of(query, spark, data_dirs[dataset])

    pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
    yield {
        case: pool.submit(run_query, *case)
        for case in sorted(cases, key=lambda case: case[1])
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started_queries) -> Result:
    """Return the result for the query and dataset supplied by `parametrize_query_results`."""
    return started_queries[request.param].result()
