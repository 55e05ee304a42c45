from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from dockledger import catalog
from dockledger.session import build_session
from tests.awkward_feeds import write_edge_case_feeds
from tests.support import write_feeds

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a session in a time zone with daylight saving time. Results must not depend on the time zone."""
    session = build_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _data_dir("sf0.1")


@pytest.fixture
def run(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., DataFrame]:
    """Return a function that writes test data to a temporary directory with ``write_feeds`` and runs a named query."""

    def run_query(name: str, *records: Iterable, **lines: Iterable) -> DataFrame:
        return catalog.all_queries()[name](
            spark, write_feeds(tmp_path_factory.mktemp("feeds"), *records, **lines)
        )

    return run_query


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_feeds(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing to simulate query plans for large data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
