"""Base classes for streaming jobs: file sources, checkpointing and exactly-once writes to a store."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from dockledger.feeds import ORDERS, Feed
from dockledger.session import with_settings
from dockledger.sources.scratch import materialize, scratch_scope
from dockledger.sources.store import Store
from dockledger.sources.tables import to_ddl_schema

MAX_BATCH_BYTES = 4 << 30

_STREAM_SETTINGS = {
    # Watermarks need time zone-aware timestamps. UTC avoids daylight saving shifts when casting to and from them.
    "spark.sql.session.timeZone": "UTC",
    # Merge a hot key's session windows within each task, before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Use the minimum watermark so that a faster stream can't cause a slower one's rows to be dropped as late.
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
}
# Some jobs keep every order ID in state, which would outgrow the executor heap. The session may override these.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def event_time(timestamp: Column) -> Column:
    """Cast a ``timestamp_ntz`` column to ``timestamp`` so that it can be used for watermarking."""
    return timestamp.cast("timestamp")


class StreamJob(ABC):
    """A streaming job that reads the files landing in ``<inbox>/<feed name>`` and persists its state in ``folder``.

    It can be stopped at any time: a new job on the same directory resumes without losing or duplicating rows.
    A backlog is processed oldest file first, in micro-batches of about ``max_batch_bytes``; None disables the limit.
    """

    feeds: tuple[Feed, ...] = (ORDERS,)
    settings = _STREAM_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        max_batch_bytes: int | None = MAX_BATCH_BYTES,
    ):
        self.spark = spark
        self.inbox = inbox
        self.folder = folder
        self.max_batch_bytes = max_batch_bytes
        self.checkpoint = f"{folder}/checkpoint"

    @cached_property
    def stream_session(self) -> SparkSession:
        """The session that runs the streaming query, configured with the job's ``settings``."""
        session_conf = self.spark.conf.getAll
        defaults = {
            key: value
            for key, value in _ROCKSDB_STATE_SETTINGS.items()
            if key not in session_conf
        }
        return with_settings(self.spark, {**defaults, **self.settings})

    def reader(self) -> DataStreamReader:
        """Return a stream reader that limits each micro-batch to ``max_batch_bytes``, if set."""
        reader = self.stream_session.readStream
        return (
            reader.option("maxBytesPerTrigger", self.max_batch_bytes)
            if self.max_batch_bytes
            else reader
        )

    def arrivals(self, feed: Feed) -> DataFrame:
        """Stream a feed's raw records from Parquet files."""
        reader = self.reader().schema(to_ddl_schema(feed.stored_columns))
        return reader.parquet(f"{self.inbox}/{feed.name}", recursiveFileLookup=True)

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the job's stream writer, ready to start."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has published so far."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query with a trigger such as ``processingTime="5 minutes"``."""
        return (
            self.writer()
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self.start(availableNow=True).awaitTermination()

    def finish(self) -> DataFrame:
        """Signal the end of input, flush any pending output, and return the result."""
        return self.result()


class StoredStreamJob(StreamJob):
    """A streaming job that commits each micro-batch's table changes and batch ID to a store in one transaction."""

    output_mode = "append"
    # No-data micro-batches would publish nothing; expired state is evicted by the next batch that has input.
    settings = {
        **_STREAM_SETTINGS,
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        max_batch_bytes: int | None = MAX_BATCH_BYTES,
    ):
        super().__init__(spark, inbox, folder, max_batch_bytes)
        self.store = Store(spark, folder)

    @abstractmethod
    def plan(self) -> DataFrame:
        """Build the job's streaming DataFrame."""

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Apply transformations that need the original micro-batch, before it is materialized."""
        return batch_df

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Apply a micro-batch to the store. The batch is materialized, so it can be read repeatedly."""

    def writer(self) -> DataStreamWriter:
        return (
            self.plan()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._commit)
        )

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a batch idempotently. A replayed batch is computed to update Spark's state, but not reapplied."""
        with scratch_scope():
            materialized_df = materialize(self.prepare(batch_df), self.spark)
            if batch_id > self.store.marks.get("batch", -1):
                with self.store.transaction():
                    self.apply(materialized_df)
                    self.store.marks["batch"] = batch_id
