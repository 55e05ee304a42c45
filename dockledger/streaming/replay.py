"""Replay historical data through a streaming job to bootstrap or backtest it."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, pmod, xxhash64

from dockledger.feeds import Feed
from dockledger.incremental.loads import received_between
from dockledger.operators.reshape import union_all
from dockledger.session import shuffle_partitions, run_concurrently, with_settings
from dockledger.sources.csv_lines import restore_files
from dockledger.sources.files import SharedPath
from dockledger.sources.scratch import scratch_folder
from dockledger.sources.tables import feed_path, read_feed, read_line_archive
from dockledger.streaming.base import MAX_BATCH_BYTES, StreamJob

ROWS_PER_STATE_PARTITION = 500_000

# The input for one run of a job: staged directories, keyed by destination path relative to the inbox.
StagedBatch = dict[str, SharedPath]


def _stage_record_batches(
    spark: SparkSession, data_dir: str, feeds: tuple[Feed, ...], num_batches: int
) -> list[StagedBatch]:
    """Stage the raw feeds as batches of roughly equal size, in arrival order."""
    raw_dfs = {feed.name: read_feed(spark, data_dir, feed) for feed in feeds}
    quantiles = percentile_approx(
        "received_at",
        [i / num_batches for i in range(1, num_batches + 1)],
        32 * num_batches,
    )
    upper_bounds = (
        union_all(raw_dfs.values()).agg(quantiles.cast("array<string>")).first()[0]
        or []
    )
    time_ranges = list(pairwise([None, *upper_bounds[:-1], None]))
    staging = SharedPath(spark, scratch_folder(spark, "waves"))
    batches = [
        {
            f"{name}/wave-{i}": received_between(df, *time_range)
            for name, df in raw_dfs.items()
        }
        for i, time_range in enumerate(time_ranges)
    ]
    writes = [
        partial(df.write.parquet, str(staging / rel_path))
        for batch in batches
        for rel_path, df in batch.items()
    ]
    run_concurrently(spark, *writes)
    return [{rel_path: staging / rel_path for rel_path in batch} for batch in batches]


def _stage_export_batches(
    spark: SparkSession, data_dir: str, feeds: tuple[Feed, ...], num_batches: int
) -> list[StagedBatch]:
    """Stage the archived CSV exports as whole files, hash-partitioned into batches by file name."""
    staging = SharedPath(spark, scratch_folder(spark, "waves"))
    batch_id = pmod(xxhash64("file_name"), lit(num_batches))
    for feed in feeds:
        archive = read_line_archive(spark, data_dir, feed)
        restore_files(
            archive.withColumn("wave", batch_id), str(staging / feed.name), "wave"
        )
    batches = [[f"{feed.name}/wave={i}" for feed in feeds] for i in range(num_batches)]
    return [
        {
            rel_path: staging / rel_path
            for rel_path in batch
            if (staging / rel_path).exists()
        }
        for batch in batches
    ]


def _create_sized_session(
    spark: SparkSession, data_dir: str, feeds: tuple[Feed, ...]
) -> SparkSession:
    """Return a session with shuffle partitions capped by input size, as Spark never coalesces state partitions."""
    num_partitions = shuffle_partitions(spark)
    num_cores = spark.sparkContext.defaultParallelism
    if num_partitions <= num_cores:
        return spark
    target_partitions = (
        union_all(read_feed(spark, data_dir, feed) for feed in feeds).count()
        // ROWS_PER_STATE_PARTITION
    )
    return with_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                min(num_partitions, max(num_cores, target_partitions))
            )
        },
    )


def _run_batches(
    spark: SparkSession,
    job_session: SparkSession,
    job_type: type[StreamJob],
    batches: list[StagedBatch],
) -> DataFrame:
    """Run the job in ``job_session``, stopping after each staged batch and resuming from the checkpoint.

    The files in a staged batch are unordered, so they are processed as a single micro-batch.
    """
    inbox = SharedPath(spark, scratch_folder(spark, "inbox"))
    job_dir = scratch_folder(spark, "stream")
    for feed in job_type.feeds:
        (inbox / feed.name).make_folder()
    for batch in batches:
        for rel_path, staged_dir in batch.items():
            staged_dir.move_to(inbox / rel_path)
        job_type(job_session, str(inbox), job_dir, max_batch_bytes=None).catch_up()
    return job_type(spark, str(inbox), job_dir).finish()


def replay(
    spark: SparkSession, data_dir: str, job_type: type[StreamJob], num_batches: int
) -> DataFrame:
    """Replay the raw records through a job, restarting it after each batch, and return its final result.

    Large inputs are split into more than ``num_batches`` batches, so that none is much larger than a live job's.
    """
    total_bytes = sum(
        SharedPath(spark, feed_path(data_dir, feed)).size() for feed in job_type.feeds
    )
    batches = _stage_record_batches(
        spark,
        data_dir,
        job_type.feeds,
        max(num_batches, total_bytes // MAX_BATCH_BYTES),
    )
    return _run_batches(
        spark, _create_sized_session(spark, data_dir, job_type.feeds), job_type, batches
    )


def replay_exports(
    spark: SparkSession, data_dir: str, job_type: type[StreamJob], num_batches: int
) -> DataFrame:
    """Like ``replay``, but for a job that reads the archived CSV exports."""
    total_bytes = sum(
        SharedPath(spark, f"{data_dir}/{feed.lines_table}.parquet").size()
        for feed in job_type.feeds
    )
    batches = _stage_export_batches(
        spark,
        data_dir,
        job_type.feeds,
        max(num_batches, total_bytes // MAX_BATCH_BYTES),
    )
    return _run_batches(spark, spark, job_type, batches)
