"""Spark session and dataset fixtures shared by all tests."""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import make_edge_case_tables
from tests.support.tables import write_tables
from unspent.operators.sizing import HOT_ROWS_SETTING, SMALL_BYTES_SETTING
from unspent.session import get_spark
from unspent.sources.schemas import COLUMNS

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "8g",
    # The suite runs thousands of tiny jobs, so compilation and memory allocation dominate the runtime.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
}
MAX_CONCURRENT_TESTS = 7
_FUTURE_KEY = pytest.StashKey[Future]()


def pytest_configure(config: pytest.Config) -> None:
    config.addinivalue_line(
        "markers",
        "side_by_side: may run at the same time as the module's other such tests",
    )
    config.addinivalue_line(
        "markers", "alone: runs by itself, even if its module is marked side_by_side"
    )


def _runs_concurrently(item: pytest.Item) -> bool:
    return bool(
        item.get_closest_marker("side_by_side")
    ) and not item.get_closest_marker("alone")


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run a module's ``side_by_side`` tests concurrently when the first is reached; each reports its own result.

    A Spark job on a few rows uses at most one core. Concurrent tests may use ``tmp_path``,
    parametrized arguments, and module- or session-scoped fixtures.
    """
    if not _runs_concurrently(pyfuncitem):
        return None
    if _FUTURE_KEY not in pyfuncitem.stash:
        get_fixture = pyfuncitem._request.getfixturevalue

        def resolve_argument(item: pytest.Function, name: str) -> object:
            params = item.callspec.params if hasattr(item, "callspec") else {}
            if name in params:
                return params[name]
            return (
                get_fixture("tmp_path_factory").mktemp("test")
                if name == "tmp_path"
                else get_fixture(name)
            )

        with ThreadPoolExecutor(MAX_CONCURRENT_TESTS) as pool:
            for item in pyfuncitem.session.items:
                if item.parent is pyfuncitem.parent and _runs_concurrently(item):
                    kwargs = {
                        name: resolve_argument(item, name)
                        for name in inspect.signature(item.function).parameters
                    }
                    item.stash[_FUTURE_KEY] = pool.submit(item.function, **kwargs)
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_spark("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def slicing_spark(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-data code paths: a 16-row hot key threshold and no small-table shortcuts."""
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, "16")
    session.conf.set(SMALL_BYTES_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[tuple]]:
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(
    awkward: dict[str, list[tuple]], tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(COLUMNS, ()))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))
