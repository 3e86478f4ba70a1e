"""Base classes for streaming jobs: checkpointing, triggers, batch labels and shutdown."""

import json
import logging
import threading
from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlens import files
from eventlens.session import overridden
from eventlens.sinks.tables import BatchTable

log = logging.getLogger(__name__)

DEFAULT_FLUSH_SECONDS = 60

# For state that grows with traffic: store it on disk in RocksDB and checkpoint only the changelog.
LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Prevents jobs started from different threads from picking up each other's config overrides.
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming query that resumes from the checkpoint in its `folder` whenever it is started."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.checkpoint = f"{self.folder}/_checkpoint"

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the writer for an input stream, without a trigger or checkpoint location."""

    def settings(self) -> dict[str, str]:
        """Return the session config overrides for this query."""
        # No output depends on a watermark, so no-data micro-batches would only write empty files.
        return {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

    def start(
        self, stream: DataFrame, flush_seconds: float = DEFAULT_FLUSH_SECONDS
    ) -> StreamingQuery:
        """Start the query in the background, triggering a micro-batch every `flush_seconds`."""
        return self._start(
            stream, processingTime=f"{round(flush_seconds * 1000)} milliseconds"
        )

    def drain(self, stream: DataFrame) -> Self:
        """Process all available data, then stop."""
        self._watch(self._start(stream, availableNow=True), threading.Event())
        return self

    def run(
        self,
        stream: DataFrame,
        flush_seconds: float = DEFAULT_FLUSH_SECONDS,
        stop: threading.Event | None = None,
    ) -> Self:
        """Run until interrupted or until `stop` is set, then drain any pending data."""
        try:
            self._watch(self.start(stream, flush_seconds), stop or threading.Event())
        except KeyboardInterrupt:
            log.info("%s was interrupted", type(self).__name__)
        return self.drain(stream)

    def _watch(self, query: StreamingQuery, stop: threading.Event) -> None:
        """Block until the query terminates or `stop` is set, then stop the query."""
        try:
            while not (stop.is_set() or query.awaitTermination(timeout=1)):
                pass
        finally:
            query.stop()

    def _start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        writer = self.writer(stream).option("checkpointLocation", self.checkpoint)
        # A query copies the session config on start, so the overrides can be reverted right away.
        with _START_LOCK, overridden(self.spark, self.settings()):
            return writer.trigger(**trigger).start()


class TableJob(StreamJob):
    """A streaming job that updates an output `table` on each micro-batch.

    On restart, Spark replays the last uncommitted batch. Writes are idempotent because the
    replayed batch keeps its label and tables skip labels they have already committed.
    """

    output_mode = "append"
    table: BatchTable

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    @abstractmethod
    def write(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch of the transformed stream."""

    def read(self) -> DataFrame:
        """Return the job's current output."""
        return self.table.read()

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = self.transform(stream).writeStream.outputMode(self.output_mode)
        return writer.foreachBatch(self._handle_batch)

    def _handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so include the query ID to keep labels unique.
        query_id = json.loads(
            files.read_text(self.spark, f"{self.checkpoint}/metadata")
        )["id"]
        self.write(batch, f"{query_id}-{batch_id}")
        # Only the latest batch can be replayed, so older, compacted batch folders can be deleted.
        for table in vars(self).values():
            if isinstance(table, BatchTable):
                table.discard_folded()
        log.info("%s stored batch %d", type(self).__name__, batch_id)


def force_state_commit(batch: DataFrame) -> None:
    """Fully evaluate a batch so Spark commits its state. Required even for replayed batches."""
    batch.write.save(format="noop", mode="overwrite")
