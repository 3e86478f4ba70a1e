"""Date-partitioned event history table, with upserts of backlog and corrections from the topic."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.files import StagingFolder
from eventlens.functions.messages import is_accepted
from eventlens.functions.rules import event_date
from eventlens.operators.calendar import event_dates, is_in_dates, filter_by_dates
from eventlens.operators.joins import null_safe_lookup
from eventlens.operators.ranking import latest_by_key
from eventlens.schemas import (
    DATE,
    RECORD_ORDER_SCHEMA,
    STORED_EVENT_SCHEMA,
    TEXT,
    build_schema,
)
from eventlens.sinks.partitions import rebalance_by, read_partitions, replace_partitions
from eventlens.sinks.progress import ProgressCheckpoint
from eventlens.sinks.quarantine import Quarantine
from eventlens.sinks.tables import new_batch_label
from eventlens.sources.topics import decode_records
from eventlens.workspace import materialize

log = logging.getLogger(__name__)

# Events with the same tags and timestamp identify the same data point and count as duplicates.
DEDUP_KEY = (
    "user_id",
    "campaign_code",
    "event_type",
    "category",
    "payment_method_id",
    "event_timestamp",
)

HISTORY = build_schema(STORED_EVENT_SCHEMA, outcome=TEXT, event_date=DATE)


class EventHistory:
    """Event table at `<folder>/events`. A row's `outcome` is set by its partition's last merge.

    Partition overwrites are not atomic, and the table holds the only copy of its rows. Merged
    partitions are therefore written in full to a staging folder first, so that an interrupted
    merge can be resumed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.path = f"{self.folder}/events"
        self.quarantine = Quarantine(spark, f"{self.folder}/quarantine")
        self._progress = ProgressCheckpoint(spark, f"{self.folder}/_progress")

    def read(self) -> DataFrame:
        """Return all events, reading partitions affected by an interrupted merge from staging."""
        stored_df = read_partitions(self.spark, self.path, HISTORY)
        staged_df = self._staged()
        if staged_df is None:
            return stored_df
        unaffected_df = stored_df.filter(
            ~is_in_dates(F.col("event_date"), event_dates(staged_df))
        )
        return unaffected_df.unionByName(staged_df)

    def seed(self, events: DataFrame) -> None:
        """Initialize the history table from `events`. No-op if it is already initialized."""
        if not self._progress.get("started"):
            seed_df = events.withColumns(
                {"outcome": F.lit("kept"), "event_date": event_date()}
            )
            rebalanced_df = rebalance_by(seed_df.to(HISTORY), "event_date")
            replace_partitions(rebalanced_df, self.path, "event_date")
            self._progress.save(started=True)

    def merge(self, records: DataFrame) -> None:
        """Upsert topic records. The latest valid record per key replaces all matching events."""
        self._publish_staged()
        decoded_df = materialize(decode_records(records), "decoded-records")
        self.quarantine.add_rejected(decoded_df, new_batch_label())
        accepted_df = decoded_df.filter(is_accepted())
        dates = event_dates(accepted_df)
        if not dates:
            return
        merged_df = _merged(
            filter_by_dates(self.read(), dates), _deduplicate_events(accepted_df)
        )

        staging = StagingFolder(self.spark, f"{self.folder}/_staging")
        rebalance_by(merged_df, "event_date").write.parquet(f"{staging.path}/rows")
        self._progress.save(started=True, staged=f"{staging.path}/rows")
        self._publish_staged()
        staging.discard()
        log.info("merged into %d dates from %s to %s", len(dates), dates[0], dates[-1])

    def _staged(self) -> DataFrame | None:
        path = self._progress.get("staged")
        return self.spark.read.schema(HISTORY).parquet(path) if path else None

    def _publish_staged(self) -> None:
        staged_df = self._staged()
        if staged_df is not None:
            replace_partitions(staged_df, self.path, "event_date")
            self._progress.save(staged=None)


def _deduplicate_events(accepted: DataFrame) -> DataFrame:
    events_df = accepted.withColumn("ingested_at", F.col("appended_at"))
    value_columns = [
        name for name in STORED_EVENT_SCHEMA.names if name not in DEDUP_KEY
    ]
    return latest_by_key(events_df, DEDUP_KEY, RECORD_ORDER_SCHEMA.names, value_columns)


def _merged(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    unchanged_df = null_safe_lookup(
        stored_df, incoming_df.select(*DEDUP_KEY), DEDUP_KEY, "left_anti"
    )
    stored_keys_df = (
        stored_df.select(*DEDUP_KEY).distinct().withColumn("outcome", F.lit("replaced"))
    )
    upserts_df = null_safe_lookup(incoming_df, stored_keys_df, DEDUP_KEY, unique=True)
    return unchanged_df.withColumn("outcome", F.lit("kept")).unionByName(
        upserts_df.fillna({"outcome": "inserted"}).withColumn(
            "event_date", event_date()
        )
    )
