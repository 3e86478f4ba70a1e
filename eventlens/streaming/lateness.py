"""Lateness classification for streaming windows, with a side table for late and early events.

Lateness is based on each row's ingestion time rather than Spark's watermark, so the result does
not depend on micro-batch boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import DAY, SECOND, periods_between
from eventlens.schemas import LONG, STORED_EVENT_SCHEMA, TEXT, build_schema
from eventlens.sinks.tables import BatchTable
from eventlens.streaming.job import TableJob

ALLOWED_DELAY = DAY


def classify_lateness() -> Column:
    """Return `late` or `ahead` if the ingestion delay is outside +/- `ALLOWED_DELAY`, else null."""
    delay = F.col("ingested_at") - F.col("event_timestamp")
    return F.when(delay > F.lit(ALLOWED_DELAY), "late").when(
        delay < F.lit(-ALLOWED_DELAY), "ahead"
    )


def filter_on_time(events: DataFrame) -> DataFrame:
    return events.filter(classify_lateness().isNull())


class LateEventRouter(TableJob):
    """Routes on-time events to the main table and the rest, with their delay, to a side table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = BatchTable(spark, f"{self.folder}/on_time", STORED_EVENT_SCHEMA)
        self.side_table = BatchTable(
            spark,
            f"{self.folder}/off_time",
            build_schema(STORED_EVENT_SCHEMA, delay_seconds=LONG, reason=TEXT),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        delay = periods_between("event_timestamp", "ingested_at", SECOND)
        return stream.withColumns(
            {"delay_seconds": delay, "reason": classify_lateness()}
        )

    def write(self, batch: DataFrame, label: str) -> None:
        self.table.append(batch.filter(F.isnull("reason")), label)
        self.side_table.append(batch.filter(F.isnotnull("reason")), label)
