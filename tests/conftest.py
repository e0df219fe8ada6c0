"""Fixtures shared by all tests."""

from __future__ import annotations

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cliplake.session import build_session
from cliplake.storage import clear_scratch
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables

_FUTURE_KEY = pytest.StashKey[Future]()
_SHARED_FIXTURES = {"spark", "scattered", "awkward"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The C2 JIT compiler is not worth its overhead on tiny tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    clear_scratch(session)


@pytest.fixture(scope="session")
def scattered(spark: SparkSession) -> SparkSession:
    """Return a non-UTC session that mimics large tables: no auto-broadcast or AQE coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Return a directory of small tables with ties, duplicates, nulls and malformed values."""
    return Path(
        write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        )
    )


@pytest.fixture(scope="module", autouse=True)
def side_by_side(request, tmp_path_factory) -> Iterator[None]:
    """Run the module's Spark tests marked ``side_by_side`` concurrently.

    Each test is a long series of tiny jobs that leaves most cores idle. Tests that need fixtures
    other than the shared ones and ``tmp_path`` run sequentially as usual.
    """
    pool = ThreadPoolExecutor(4)
    for item in request.session.items:
        if item.module is not request.module or not item.get_closest_marker(
            "side_by_side"
        ):
            continue
        kwargs = (
            dict(item.callspec.params) if item.get_closest_marker("parametrize") else {}
        )
        fixture_names = set(inspect.signature(item.obj).parameters) - set(kwargs)
        if fixture_names & _SHARED_FIXTURES and fixture_names <= _SHARED_FIXTURES | {
            "tmp_path"
        }:
            kwargs |= {
                name: request.getfixturevalue(name)
                for name in fixture_names & _SHARED_FIXTURES
            }
            if "tmp_path" in fixture_names:
                kwargs["tmp_path"] = tmp_path_factory.mktemp("test")
            item.stash[_FUTURE_KEY] = pool.submit(item.obj, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Wait for a test already submitted to the thread pool instead of running it again."""
    if future := pyfuncitem.stash.get(_FUTURE_KEY, None):
        future.result()
        return True
    return None
