"""Scratch storage in the cluster's shared checkpoint directory, where intermediate results survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from dockledger.sources.files import TemporaryFolder

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


@cache
def _local_temp_root() -> str:
    return tempfile.mkdtemp(prefix="dockledger-")


def _checkpoint_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a single-machine session may do without one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_temp_root()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in the block on exit, so they don't accumulate in long-running jobs."""
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory, deleted when its ``scratch_scope`` ends or, without one, on application exit."""
    temp_dir = TemporaryFolder(spark, _checkpoint_root(spark), prefix)
    if scope := _scope.get():
        scope.enter_context(temp_dir)
    return str(temp_dir)


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, reading it back with ``reader`` or its own session.

    It is written as Parquet rather than checkpointed, so later passes benefit from column pruning and
    Spark has accurate size statistics for join planning.
    """
    spark = reader or df.sparkSession
    path = f"{scratch_folder(spark, 'table')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_partitioned(
    df: DataFrame, partition_column: str, num_partitions: int
) -> DataFrame:
    """Materialize a DataFrame partitioned by a column with ``num_partitions`` values, to allow partition pruning.

    During the write, the session allows each task one open file per partition value, which avoids a sort.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'table')}/rows"
    previous_max_writers = spark.conf.get(_MAX_WRITERS_CONF)
    # Allow one extra writer, because Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(_MAX_WRITERS_CONF, num_partitions + 1)
    try:
        df.write.partitionBy(partition_column).parquet(path)
    finally:
        spark.conf.set(_MAX_WRITERS_CONF, previous_max_writers)
    return spark.read.schema(df.schema).parquet(path)
