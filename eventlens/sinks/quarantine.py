"""Quarantine for topic records that fail validation, stored intact for inspection and replay."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.messages import is_rejected
from eventlens.schemas import (
    RECORD_POSITION_SCHEMA,
    TEXT,
    TOPIC_RECORD_SCHEMA,
    build_schema,
)
from eventlens.sinks.tables import BatchTable


class Quarantine(BatchTable):
    """Dead-letter table that stores each record at most once, with its raw bytes and `reason`."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            build_schema(TOPIC_RECORD_SCHEMA, reason=TEXT),
            dated_by="appended_at",
        )

    def add_rejected(self, decoded: DataFrame, batch_label: str) -> None:
        """Append the rejected records in `decoded`, skipping any that are already quarantined."""
        self.append_unseen(
            decoded.filter(is_rejected()), batch_label, RECORD_POSITION_SCHEMA.names
        )
