"""Streaming deduplication of replayed events."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.schemas import EVENT_SCHEMA
from eventlens.sinks.tables import BatchTable
from eventlens.streaming.job import TableJob


class Deduplication(TableJob):
    """Appends each distinct event exactly once, no matter how late it or its duplicates arrive.

    The output table serves as the deduplication state: each batch is checked against the stored
    events in its time range. Watermarked state would let late duplicates through, and unbounded
    state would hold a second copy of every event.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = BatchTable(
            spark, f"{self.folder}/events", EVENT_SCHEMA, dated_by="event_timestamp"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(*EVENT_SCHEMA.names)

    def write(self, batch: DataFrame, label: str) -> None:
        self.table.append_unseen(batch.distinct(), label, EVENT_SCHEMA.names)
