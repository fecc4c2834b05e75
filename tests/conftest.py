"""Spark session and test data fixtures.

Every query runs on the small edge-case dataset (``odd``). Queries that switch strategy on large or
skewed data also run as ``strained``, with thresholds low enough for the same dataset to trigger
those code paths. Some also run on sample tables, and all of them do with ``--samples sf0.001``.
"""

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pytest

from specimill.runtime import settings
from specimill.runtime.session import get_or_create_session, with_defaults
from tests.compare import collect_rows
from tests.odd_tables import write_edge_case_tables
from tests.worked_tables import write_series_tables, write_worked_tables

_MAX_CONCURRENT_QUERIES = 5


def pytest_addoption(parser):
    parser.addoption("--samples", help="also check every query on these sample tables")


def pytest_generate_tests(metafunc):
    """Generate one test case per query and dataset listed in a test's ``checks`` markers."""
    sample_dataset = metafunc.config.getoption("samples", None)
    cases = {
        f"{query.__name__}-{tables}": (query, tables)
        for mark in metafunc.definition.iter_markers("checks")
        for query in mark.kwargs["queries"]
        for tables in filter(None, ["odd", *mark.kwargs["also"], sample_dataset])
    }
    if cases:
        metafunc.parametrize(("query", "tables"), list(cases.values()), ids=list(cases))


@pytest.fixture(scope="session")
def spark():
    session = get_or_create_session(
        {
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            # Fail the test on an implicit cross join.
            "spark.sql.crossJoin.enabled": "false",
            "spark.driver.memory": "10g",
            "spark.sql.ui.retainedExecutions": "10",
            # The tests finish too quickly to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=900m -XX:+UseParallelGC "
                "-XX:+UseTransparentHugePages"
            ),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session with a very low skew threshold and lookup broadcasts disabled."""
    session = with_defaults(spark.newSession())
    session.conf.set(settings.HOT_GROUP_ROWS.key, 25)
    session.conf.set(settings.BROADCAST_BYTES.key, 0)
    session.conf.set(settings.PIECE_BYTES.key, 701)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "2kb")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    return _get_test_data_dir()


def _get_test_data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory) -> Path:
    return write_worked_tables(tmp_path_factory.mktemp("worked"))


@pytest.fixture(scope="session")
def series_dir(tmp_path_factory) -> Path:
    return write_series_tables(tmp_path_factory.mktemp("series"))


@dataclass(frozen=True)
class Outcome:
    """A query's collected rows and the directory containing its input tables."""

    rows: list[dict]
    data_dir: Path


@pytest.fixture(scope="session")
def outcomes(request, spark, strained, odd_dir, worked_dir, series_dir):
    """Submit all selected tests' queries to a thread pool, since planning is single-threaded."""

    def run_query(query, tables: str) -> Outcome:
        generated_dirs = {
            "odd": odd_dir,
            "strained": odd_dir,
            "worked": worked_dir,
            "series": series_dir,
        }
        data_dir = generated_dirs.get(tables) or _get_test_data_dir() / tables
        session = strained if tables == "strained" else spark
        return Outcome(collect_rows(query(session, str(data_dir))), data_dir)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "outcome" in item.fixturenames
    ]
    unique_cases = dict.fromkeys(
        (params["query"], params["tables"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
    yield {args: pool.submit(run_query, *args) for args in unique_cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(outcomes, query, tables) -> Outcome:
    return outcomes[query, tables].result()
