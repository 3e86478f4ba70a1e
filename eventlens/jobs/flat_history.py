"""Backfill and repair the full-history flat table, partitioned by event date."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.analytics.enrichment import (
    Dimensions,
    flatten_events,
    collect_event_stats,
)
from eventlens.functions.rules import event_date
from eventlens.operators.calendar import filter_date_range, filter_by_dates
from eventlens.operators.hot_keys import GroupStats
from eventlens.schemas import (
    DATE,
    EVENT_FACTS_SCHEMA,
    FLAT_EVENT_SCHEMA,
    TIME,
    build_schema,
)
from eventlens.session import get_compression_codec
from eventlens.sinks.partitions import read_partitions, replace_partitions
from eventlens.sinks.progress import ProgressCheckpoint
from eventlens.streaming.ingest import PointIngest
from eventlens.workspace import materialize

log = logging.getLogger(__name__)

FLAT_BY_DATE = build_schema(
    build_schema(event_date=DATE), FLAT_EVENT_SCHEMA, ingested_at=TIME
)


class _DayStats(NamedTuple):
    date: date
    events: int
    last_arrival: datetime
    tally: GroupStats | None = None

    @property
    def contents(self) -> str:
        """A fingerprint that changes whenever an event is added to this date."""
        return f"{self.events} events through {self.last_arrival.isoformat()}"


class FlatHistory:
    """Flattened events under `path`. Session totals are per date, so dates are built independently.

    Each Spark job writes as many whole dates as fit in `events_per_job`. Larger jobs amortize the
    cost of processing the dimensions, while smaller jobs lose less work when interrupted.
    """

    def __init__(
        self, spark: SparkSession, path: str, events_per_job: int = 5_000_000_000
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.events_per_job = events_per_job
        self._progress = ProgressCheckpoint(spark, f"{self.path}/_progress")

    def read(self) -> DataFrame:
        return read_partitions(self.spark, self.path, FLAT_BY_DATE)

    def complete_dates(self) -> set[date]:
        return {day for day, fingerprint in self._built().items() if fingerprint}

    def ingested_through(self) -> datetime | None:
        """Return the ingestion-time high watermark set by the first backfill or a later repair."""
        watermark = self._progress.get("ingested_through")
        return datetime.fromisoformat(watermark) if watermark else None

    def backfill(
        self,
        events: DataFrame,
        dimensions: Dimensions,
        first: date | None = None,
        last: date | None = None,
        rebuild: bool = False,
    ) -> list[date]:
        """Build and return the incomplete dates from `first` to `last`, or all if `rebuild` is set."""
        days = _days(filter_date_range(events, first, last), tallied=True)
        if self.ingested_through() is None:
            self._record_arrivals(days)
        completed_dates = set() if rebuild else self.complete_dates()
        return self._build(
            events, dimensions, [day for day in days if day.date not in completed_dates]
        )

    def repair(self, events: DataFrame, dimensions: Dimensions) -> list[date]:
        """Rebuild and return the dates that have received new events since the last run.

        A whole date is rebuilt because a late event changes the totals on its session's other rows.
        Previously built dates are also compared by event count, since an event from a lagging
        partition may arrive with an ingestion time behind the watermark.
        """
        fingerprints = self._built()
        watermark = self.ingested_through() or datetime.min

        def has_new_events(day: _DayStats) -> bool:
            return (
                fingerprints[day.date] != day.contents
                if day.date in fingerprints
                else day.last_arrival > watermark
            )

        days = _days(events)
        dates = self._rebuild(events, dimensions, list(filter(has_new_events, days)))
        self._record_arrivals(days)
        return dates

    def repair_from_points(
        self, ingest: PointIngest, dimensions: Dimensions
    ) -> list[date]:
        """Incrementally repair the dates affected by new batches in the points table.

        Only those dates are read. The first call has no checkpointed batch and runs a full `repair`.
        """
        batch_by_date = ingest.table.last_batches()
        last_batch = self._progress.get("points_batch")
        events = ingest.events()
        if last_batch is None:
            dates = self.repair(events, dimensions)
        else:
            days = _days(
                filter_by_dates(
                    events,
                    [day for day, batch in batch_by_date.items() if batch > last_batch],
                )
            )
            dates = self._rebuild(events, dimensions, days)
            self._record_arrivals(days)
        self._progress.save(points_batch=max(batch_by_date.values(), default=-1))
        return dates

    def _rebuild(
        self, events: DataFrame, dimensions: Dimensions, days: list[_DayStats]
    ) -> list[date]:
        """Rebuild a few dates, limiting cost by using only the dimension rows they reference."""
        if not days:
            return []
        affected_df = filter_by_dates(events, [day.date for day in days])
        # Materialize to avoid a full scan on every pass when the source has no `event_date` column.
        affected_df = materialize(
            affected_df.select(*EVENT_FACTS_SCHEMA.names, "ingested_at"),
            "repaired-events",
        )
        return self._build(affected_df, dimensions.used_by(affected_df), days)

    def _build(
        self, events: DataFrame, dimensions: Dimensions, days: Sequence[_DayStats]
    ) -> list[date]:
        jobs = self._jobs(days)
        if len(jobs) > 1:
            dimensions = dimensions.stored()
        for job in jobs:
            dates = [day.date for day in job]
            stats_by_date = {day.date: day.tally for day in job if day.tally}
            self._record_built(dict.fromkeys(dates))
            self.write_dates(events, dimensions, stats_by_date or dates)
            self._record_built({day.date: day.contents for day in job})
            log.info("built %d dates from %s to %s", len(dates), dates[0], dates[-1])
        return [day.date for day in days]

    def write_dates(
        self,
        events: DataFrame,
        dimensions: Dimensions,
        dates: Sequence[date] | Mapping[date, GroupStats],
    ) -> None:
        """Overwrite the partitions for the given dates in one Spark job.

        Pass a mapping of dates to precomputed statistics to avoid counting and sampling again.
        """
        stats_by_date = dates if isinstance(dates, Mapping) else None
        filtered_df = filter_by_dates(events, list(dates)).withColumn(
            "event_date", event_date()
        )
        flat_df = flatten_events(
            filtered_df,
            dimensions,
            "event_date",
            keep=["ingested_at"],
            tallies=stats_by_date,
        )
        replace_partitions(
            flat_df, self.path, "event_date", get_compression_codec(self.spark)
        )

    def _jobs(self, days: Sequence[_DayStats]) -> list[list[_DayStats]]:
        jobs, remaining_capacity = [], 0
        for day in days:
            if day.events > remaining_capacity:
                jobs.append([])
                remaining_capacity = self.events_per_job
            jobs[-1].append(day)
            remaining_capacity -= day.events
        return jobs

    def _built(self) -> dict[date, str | None]:
        """Map each date to its input fingerprint, or to None if its write has not finished."""
        fingerprints = self._progress.get("built", {})
        return {
            date.fromisoformat(day): fingerprint
            for day, fingerprint in fingerprints.items()
        }

    def _record_built(self, updates: dict[date, str | None]) -> None:
        fingerprints = self._built() | updates
        self._progress.save(
            built={day.isoformat(): fingerprints[day] for day in sorted(fingerprints)}
        )

    def _record_arrivals(self, days: Sequence[_DayStats]) -> None:
        if days:
            watermark = self.ingested_through() or datetime.min
            new_watermark = max(watermark, *(day.last_arrival for day in days))
            self._progress.save(ingested_through=new_watermark.isoformat())


def _days(events: DataFrame, tallied: bool = False) -> list[_DayStats]:
    """Collect statistics per event date, in date order. One row per date keeps the result small.

    Setting `tallied` also collects `GroupStats`. This reads one more column, which pays off if
    most of the dates will be built.
    """
    if tallied:
        daily_stats = collect_event_stats(events, event_date(), F.max("ingested_at"))
        return sorted(
            _DayStats(day, stats.rows, last_arrival, stats)
            for day, stats, last_arrival in daily_stats
        )
    daily_stats_df = events.groupBy(event_date()).agg(
        F.count("*"), F.max("ingested_at")
    )
    return sorted(_DayStats(*row) for row in daily_stats_df.collect())
