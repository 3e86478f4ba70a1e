"""Recover events from quarantined records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.mending import repair_messages
from eventlens.functions.messages import decode_messages, is_accepted
from eventlens.schemas import EVENT_SCHEMA, RECORD_POSITION_SCHEMA, TEXT, build_schema
from eventlens.sinks.tables import BatchTable, new_batch_label

REPAIRABLE_REASONS = ("bad_json", "bad_timestamp")


class RecoveredEvents(BatchTable):
    """Events from repaired records, each with its record position and `quarantined_for` reason."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            build_schema(RECORD_POSITION_SCHEMA, EVENT_SCHEMA, quarantined_for=TEXT),
        )

    def recover(self, quarantined_df: DataFrame) -> None:
        """Repair quarantined records and store those that then pass standard validation.

        Each record is recovered at most once and remains in quarantine for auditing.
        """
        repairable_df = quarantined_df.filter(F.col("reason").isin(*REPAIRABLE_REASONS))
        repairable_df = repairable_df.withColumnRenamed("reason", "quarantined_for")
        decoded_df = decode_messages(
            repair_messages(repairable_df, "record_value"), "record_value"
        )
        self.append_unseen(
            decoded_df.filter(is_accepted()),
            new_batch_label(),
            RECORD_POSITION_SCHEMA.names,
        )
