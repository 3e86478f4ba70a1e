"""Daily job that enriches the last 24 hours of events and writes to Parquet and the warehouse."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import files
from eventlens.analytics.enrichment import Dimensions, flatten_events
from eventlens.functions.time import DAY, as_utc, time_literal
from eventlens.operators.calendar import TimeRange, greatest_time, filter_lookback
from eventlens.operators.joins import null_safe_lookup
from eventlens.schemas import EVENT_FACTS_SCHEMA, FLAT_EVENT_SCHEMA, TEXT, build_schema
from eventlens.sinks.partitions import read_partitions, replace_partitions
from eventlens.sinks.progress import ProgressCheckpoint
from eventlens.sources.warehouse import TableName, Warehouse
from eventlens.streaming.ingest import PointIngest
from eventlens.workspace import materialize

log = logging.getLogger(__name__)

# Downstream consumers depend on these folder and table names.
FILES_FOLDER = "cust_data"
TABLE = "flat_customer_events"


@dataclass(frozen=True)
class DailyFlatJob:
    """Writes to `<folder>/cust_data` and to `flat_customer_events` in the given warehouse schema.

    In both, the rows of a run are tagged with its `as_of`. A run takes over the time that it shares
    with earlier runs, so every event is there once however the runs overlap. A warehouse that can
    only append keeps the earlier rows instead and gets just the events it lacks.

    A run is noted before it writes anything, and the next start finishes it first.
    """

    spark: SparkSession
    folder: str
    warehouse: Warehouse
    database: str
    schema: str

    def run(
        self,
        events: DataFrame,
        dimensions: Dimensions,
        as_of: datetime | None = None,
        revision: str = "",
    ) -> DataFrame:
        """Publish and return the rows for the 24 hours up to `as_of` (default: latest event time).

        Pass a different `revision` to reprocess a run whose input has changed.
        """
        if pending := self._progress.get("pending"):
            self._publish(events, dimensions, *pending)
        as_of = as_of or greatest_time(events)
        if as_of is None:
            log.info("there are no events to publish")
            return self._files().drop("as_of").limit(0)
        run = as_utc(as_of).isoformat().replace(":", "")
        self._progress.save(pending=[run, revision])
        self._publish(events, dimensions, run, revision)
        self._progress.save(pending=None)
        return _filter_by_runs(self._table(), run, *self._overlapping(run)).filter(
            _is_in_run_window(run)
        )

    def needed_span(self, as_of: datetime) -> TimeRange:
        """Return the event time range a run needs, including the window of any pending run."""
        pending = self._progress.get("pending") or []
        window_ends = [as_utc(as_of), *map(_parse_run_time, pending[:1])]
        return min(window_ends) - DAY, max(window_ends)

    def run_from_topic(self, records: DataFrame, dimensions: Dimensions) -> DataFrame:
        """Ingest the available topic records as points, then publish the last 24 hours.

        Both stages are resumable. A completed run is reprocessed only if points were added.
        """
        ingest = PointIngest(self.spark, f"{self.folder}/ingest").drain(records)
        as_of = ingest.table.newest_time()
        revision = ingest.table.last_label() or ""
        return self.run(ingest.events(), dimensions, as_of, revision)

    def _publish(
        self, events: DataFrame, dimensions: Dimensions, run: str, revision: str
    ) -> None:
        """Publish a run, skipping any steps that have already completed."""
        checkpoint = ProgressCheckpoint(self.spark, f"{self.folder}/_runs/{run}")
        if checkpoint.get("revision") != revision:
            flat_df = _flatten_day(events, dimensions, _parse_run_time(run)).withColumn(
                "as_of", F.lit(run)
            )
            replace_partitions(flat_df, self._path, "as_of")
            checkpoint.save(revision=revision, to_trim=self._overlapping(run))
            log.info("wrote the files as of %s", run)
        while overlapping_runs := checkpoint.get("to_trim"):
            self._trim(overlapping_runs, run, checkpoint)
        # Load from the written files so the joins run only once and both sinks stay consistent.
        self._load(_filter_by_runs(self._files(), run), run)
        log.info("loaded the table as of %s", run)

    def _trim(
        self, overlapping_runs: list[str], run: str, checkpoint: ProgressCheckpoint
    ) -> None:
        """Remove the rows in `run`'s time window from the first of `overlapping_runs`.

        The overwrite is not atomic, so the retained rows are fully staged first.
        """
        staging = None
        if not checkpoint.get("staged"):
            staging = files.StagingFolder(self.spark, f"{self.folder}/_staging")
            retained_df = _filter_by_runs(self._files(), overlapping_runs[0]).filter(
                ~_is_in_run_window(run)
            )
            retained_df.write.parquet(f"{staging.path}/rows")
            checkpoint.save(staged=f"{staging.path}/rows")
        retained_df = self.spark.read.schema(FLAT_EVENT_SCHEMA).parquet(
            checkpoint.get("staged")
        )
        retained_df.write.mode("overwrite").parquet(
            f"{self._path}/as_of={overlapping_runs[0]}"
        )
        if self.warehouse.replaces_loads:
            self._load(retained_df, overlapping_runs[0])
        checkpoint.save(staged=None, to_trim=overlapping_runs[1:])
        if staging:
            staging.discard()

    def _load(self, rows: DataFrame, run: str) -> None:
        if not self.warehouse.replaces_loads and (
            overlapping_runs := self._overlapping(run)
        ):
            loaded_df = (
                _filter_by_runs(self._table(), *overlapping_runs)
                .to(EVENT_FACTS_SCHEMA)
                .distinct()
            )
            rows = null_safe_lookup(
                rows, loaded_df, EVENT_FACTS_SCHEMA.names, "left_anti"
            )
        self.warehouse.append_once(
            rows, TableName(self.database, self.schema, TABLE), "as_of", run
        )

    def _overlapping(self, run: str) -> list[str]:
        """Return the other runs whose 24-hour windows overlap that of `run`."""
        partitions = (
            name.partition("=") for name in files.names(self.spark, self._path)
        )
        other_runs = [
            value
            for column, _, value in partitions
            if column == "as_of" and value != run
        ]
        return [
            other
            for other in other_runs
            if abs(_parse_run_time(other) - _parse_run_time(run)) < DAY
        ]

    @property
    def _progress(self) -> ProgressCheckpoint:
        return ProgressCheckpoint(self.spark, f"{self.folder}/_progress")

    @property
    def _path(self) -> str:
        return f"{self.folder}/{FILES_FOLDER}"

    def _table(self) -> DataFrame:
        return self.warehouse.read_table(self.database, self.schema, TABLE)

    def _files(self) -> DataFrame:
        return read_partitions(
            self.spark, self._path, build_schema(FLAT_EVENT_SCHEMA, as_of=TEXT)
        )


def _parse_run_time(run: str) -> datetime:
    return datetime.fromisoformat(run)


def _filter_by_runs(rows: DataFrame, *runs: str) -> DataFrame:
    return rows.filter(F.col("as_of").isin(*runs)).select(*FLAT_EVENT_SCHEMA.names)


def _is_in_run_window(run: str) -> Column:
    event_time = F.col("event_timestamp")
    window_end = _parse_run_time(run)
    return (event_time > time_literal(window_end - DAY)) & (
        event_time <= time_literal(window_end)
    )


def _flatten_day(
    events: DataFrame, dimensions: Dimensions, as_of: datetime
) -> DataFrame:
    # Materialize: it is read several times, and Spark would estimate its size from the full history.
    daily_df = materialize(
        filter_lookback(events, as_of).select(*EVENT_FACTS_SCHEMA.names), "last-day"
    )
    return flatten_events(daily_df, dimensions.used_by(daily_df))
