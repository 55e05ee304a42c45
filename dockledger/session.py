"""Helpers for Spark sessions, parallelism settings and concurrent actions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

UNITS_PER_PARTITION = 8
MAX_CONCURRENT_ACTIONS = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library does not require a specific time zone or ANSI mode."""
    builder = SparkSession.builder.appName("dockledger").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a copy of the session with config overrides applied, leaving the original unchanged."""
    session = spark.newSession()
    # Required to copy a session-level spark.checkpoint.dir.
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    # The new session adds no JARs, and an isolated class loader would force it to recompile all generated code.
    session.conf.set("spark.sql.artifact.isolation.enabled", "false")
    inherited_settings = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_settings.get(key) != value:
            session.conf.set(key, value)
    return session


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def num_work_units(spark: SparkSession) -> int:
    """Return the number of work units to split a large group into.

    Units are hash-partitioned, so several are needed per partition to balance the load.
    """
    return UNITS_PER_PARTITION * shuffle_partitions(spark)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(min(len(actions), MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
