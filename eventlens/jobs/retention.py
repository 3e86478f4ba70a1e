"""An event store that retains recent raw events and rolls older ones up into hourly summaries."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import files
from eventlens.functions.rules import event_date
from eventlens.functions.time import HOUR, floor_time
from eventlens.operators.calendar import greatest_time
from eventlens.schemas import (
    DOUBLE,
    LONG,
    STORED_EVENT_SCHEMA,
    TEXT,
    TIME,
    build_schema,
)
from eventlens.sinks.partitions import rebalance_by
from eventlens.sinks.progress import ProgressCheckpoint
from eventlens.sinks.tables import BatchTable, new_batch_label

log = logging.getLogger(__name__)

DEFAULT_RETENTION_DAYS = 7

SUMMARY_KEY = build_schema(hour_start=TIME, event_type=TEXT, category=TEXT)
SUMMARY = build_schema(SUMMARY_KEY, folded_events=LONG, units=LONG, amount=DOUBLE)

_DATE_PREFIX = "event_date="


class RetainedEvents:
    """Stores raw events in `<folder>/raw` and rollups of expired events in `<folder>/summaries`.

    Each load is written once, partitioned by date. Retention is in whole days, so entire partitions
    expire and raw rows are never rewritten. The checkpoint lists the active partitions and is
    updated atomically, so each event is counted exactly once even if a run is interrupted.

    Expired partitions are deleted only if this instance wrote them. `expired_folders` lists those
    from earlier runs for the store's owner to clean up. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        retention_days: int = DEFAULT_RETENTION_DAYS,
    ):
        if retention_days < 0:
            raise ValueError(f"cannot retain events for {retention_days} days")
        self.spark = spark
        self.retention = timedelta(days=retention_days)
        self.summaries = BatchTable(
            spark, f"{folder}/summaries", SUMMARY, dated_by="hour_start"
        )
        self._raw_folder = f"{folder}/raw"
        self._progress = ProgressCheckpoint(spark, f"{folder}/_progress")
        self._written: dict[str, files.StagingFolder] = {}

    def add(self, events: DataFrame, load_id: str) -> None:
        """Append raw events regardless of their age. No-op if `load_id` was already added."""
        load_ids = self._progress.get("loads", [])
        if load_id in load_ids:
            return
        staging = files.StagingFolder(self.spark, self._raw_folder)
        rebalanced_df = rebalance_by(
            events.select(*STORED_EVENT_SCHEMA.names, event_date()), "event_date"
        )
        rebalanced_df.write.mode("append").partitionBy("event_date").parquet(
            staging.path
        )
        self._written[staging.name] = staging

        partitions = self._parts_in(staging.name)
        max_ingest_date = self._progress.get("today", "")
        if partitions:
            max_ingest_date = max(
                max_ingest_date,
                greatest_time(self._read(partitions), "ingested_at").date().isoformat(),
            )
        partitions = self._progress.get("parts", []) + partitions
        self._progress.save(
            loads=[*load_ids, load_id], parts=partitions, today=max_ingest_date
        )

    def horizon(self) -> date | None:
        """Return the earliest date kept raw: the latest ingestion date minus the retention period."""
        max_ingest_date = self._progress.get("today")
        return (
            date.fromisoformat(max_ingest_date) - self.retention
            if max_ingest_date
            else None
        )

    def expire(self) -> None:
        """Finish any interrupted rollup, then roll up raw events older than the retention cutoff."""
        self._finish_fold()
        cutoff = self.horizon()
        if expired := [
            partition
            for partition in self._live_parts()
            if _parse_partition_date(partition) < cutoff
        ]:
            self._progress.save(fold={"label": new_batch_label(), "parts": expired})
            self._finish_fold()
            log.info("folded the events before %s", cutoff)

    def raw(self) -> DataFrame:
        """Return the events that have not been rolled up yet."""
        return self._read(self._live_parts())

    def report(self) -> DataFrame:
        """Return raw and rolled-up event counts and combined totals by hour, event type and category."""
        raw_summary_df = _summarise(self.raw(), "raw_events")
        combined_df = raw_summary_df.unionByName(
            self.summaries.read(), allowMissingColumns=True
        )
        metric_columns = ("raw_events", "folded_events", "units", "amount")
        sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in metric_columns]
        return combined_df.groupBy(*SUMMARY_KEY.names).agg(*sum_exprs)

    def expired_folders(self) -> list[str]:
        """List raw partition folders that are no longer read. Safe to delete if no load is running."""
        load_folders = files.names(self.spark, self._raw_folder)
        all_partitions = {
            partition
            for load_folder in load_folders
            for partition in self._parts_in(load_folder)
        }
        return [
            f"{self._raw_folder}/{partition}"
            for partition in sorted(all_partitions - set(self._live_parts()))
        ]

    def _finish_fold(self) -> None:
        rollup = self._progress.get("fold")
        if not rollup:
            return
        if not self.summaries.holds(rollup["label"]):
            summary_df = _summarise(self._read(rollup["parts"]), "folded_events")
            self.summaries.append(summary_df, rollup["label"])
        self._progress.save(parts=self._live_parts(), fold=None)
        for load_folder, partition_name in (
            partition.split("/") for partition in rollup["parts"]
        ):
            if load_folder in self._written:
                self._written[load_folder].discard_entry(partition_name)

    def _live_parts(self) -> list[str]:
        rollup = self._progress.get("fold")
        rolled_up = set(
            rollup["parts"] if rollup and self.summaries.holds(rollup["label"]) else ()
        )
        return [
            partition
            for partition in self._progress.get("parts", [])
            if partition not in rolled_up
        ]

    def _parts_in(self, load_folder: str) -> list[str]:
        names = files.names(self.spark, f"{self._raw_folder}/{load_folder}")
        return [
            f"{load_folder}/{name}" for name in names if name.startswith(_DATE_PREFIX)
        ]

    def _read(self, partitions: list[str]) -> DataFrame:
        paths = [f"{self._raw_folder}/{partition}" for partition in partitions]
        return self.spark.read.schema(STORED_EVENT_SCHEMA).parquet(*paths)


def _parse_partition_date(partition: str) -> date:
    return date.fromisoformat(partition.partition(_DATE_PREFIX)[2])


def _summarise(events: DataFrame, count_column: str) -> DataFrame:
    hourly_df = events.withColumn("hour_start", floor_time("event_timestamp", HOUR))
    return hourly_df.groupBy(*SUMMARY_KEY.names).agg(
        F.count("*").alias(count_column),
        F.sum("quantity").alias("units"),
        F.sum("total_price").alias("amount"),
    )
