"""Streaming sessionization of each user's events into visits, split by inactivity gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.analytics.sessions import (
    VISIT_GAP,
    activity_spans,
    merge_spans,
    assign_visit_numbers,
)
from eventlens.schemas import LONG, TEXT, TIME, build_schema
from eventlens.sinks.tables import KeyedTable
from eventlens.streaming.job import TableJob
from eventlens.streaming.lateness import filter_on_time
from eventlens.workspace import cached

VISIT_SCHEMA = build_schema(
    user_id=TEXT, started_at=TIME, ended_at=TIME, events=LONG, purchases=LONG
)


class LiveVisits(TableJob):
    """Maintains a table of visits, including open ones; a delayed event may extend or merge visits.

    Each batch is merged with the stored visits it can affect. Spark's session windows would delay
    every visit until the watermark passes (two days here) and would shuffle all events for a
    shared account to a single task.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = VISIT_GAP):
        super().__init__(spark, folder)
        self.gap = gap
        self.table = KeyedTable(
            spark,
            f"{self.folder}/visits",
            VISIT_SCHEMA,
            keys=["user_id", "started_at", "ended_at"],
            dated_by="ended_at",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_on_time(stream).select("user_id", "event_timestamp", "event_type")

    def write(self, batch: DataFrame, label: str) -> None:
        with cached(
            activity_spans(batch, self.gap).select(*VISIT_SCHEMA.names)
        ) as spans:
            earliest_start = spans.agg(F.min("started_at")).first()[0]
            if earliest_start is None:
                return
            recent_visits = self.table.read_since(earliest_start - self.gap)
            affected_visits = recent_visits.join(
                spans.select("user_id").distinct(), "user_id", "left_semi"
            )
            visits = merge_spans(
                assign_visit_numbers(spans.unionByName(affected_visits), self.gap)
            )
            self.table.upsert(visits, label, remove=affected_visits)
