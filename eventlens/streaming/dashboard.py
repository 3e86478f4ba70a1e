"""End-to-end streaming pipeline from feed lines to topic records, points and dashboard metrics."""

import threading
from collections.abc import Iterator
from contextlib import ExitStack, suppress
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.messages import is_accepted
from eventlens.functions.rules import PURCHASE
from eventlens.functions.time import HOUR, MICROSECOND, floor_time
from eventlens.operators.calendar import get_daily_time_ranges
from eventlens.schemas import DOUBLE, LONG, TEXT, TIME, build_schema
from eventlens.sinks.tables import KeyedTable
from eventlens.sources.topics import Topic
from eventlens.streaming.ingest import PointIngest
from eventlens.streaming.job import DEFAULT_FLUSH_SECONDS, StreamJob
from eventlens.streaming.publish import FeedBridge, restore_feed_positions

DASHBOARD_KEY_SCHEMA = build_schema(hour_start=TIME, category=TEXT)
_COUNTS_SCHEMA = build_schema(
    events=LONG, users=LONG, products=LONG, purchases=LONG, units=LONG
)
DASHBOARD_SCHEMA = build_schema(DASHBOARD_KEY_SCHEMA, _COUNTS_SCHEMA, revenue=DOUBLE)


def compute_dashboard_metrics(points: DataFrame) -> DataFrame:
    """Aggregate event counts, exact distinct users and products, and sales by hour and category."""
    return points.groupBy(
        floor_time("point_time", HOUR).alias("hour_start"), "category"
    ).agg(
        F.count("*").alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("product_id").alias("products"),
        F.count_if(F.col("action_type") == PURCHASE).alias("purchases"),
        F.zeroifnull(F.sum("quantity")).alias("units"),
        F.zeroifnull(F.sum("total_price")).alias("revenue"),
    )


class DashboardIngest(PointIngest):
    """Ingests points and maintains hourly metrics, keeping the latest feed line for each point.

    A correction can lower a sum or a distinct count, so metrics cannot be updated additively. They
    are recomputed from the stored points for each date in the batch, from the first affected hour
    to the last. Other dates are neither read nor written.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.dashboard = KeyedTable(
            spark,
            f"{self.folder}/dashboard",
            DASHBOARD_SCHEMA,
            DASHBOARD_KEY_SCHEMA.names,
            dated_by="hour_start",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return restore_feed_positions(stream)

    def store(self, decoded_df: DataFrame, label: str) -> None:
        super().store(decoded_df, label)
        hours_df = decoded_df.filter(is_accepted()).select(
            floor_time("event_timestamp", HOUR).alias("at")
        )
        time_ranges = [
            (start, end + (HOUR - MICROSECOND))
            for start, end in get_daily_time_ranges(hours_df, "at")
        ]
        if time_ranges:
            self.dashboard.upsert(
                compute_dashboard_metrics(self.table.read_within(time_ranges)), label
            )


class LiveDashboard:
    """Runs the bridge and ingest jobs. Each resumes from its own checkpoint in `folder`."""

    def __init__(self, spark: SparkSession, folder: str, topic: Topic):
        self.bridge = FeedBridge(spark, f"{folder}/bridge", topic)
        self.ingest = DashboardIngest(spark, folder)

    def drain(self, feed: DataFrame) -> Self:
        """Update the dashboard with all available feed lines, then stop."""
        for job, stream in self._stages(feed):
            job.drain(stream)
        return self

    def run(
        self,
        feed: DataFrame,
        flush_seconds: float = DEFAULT_FLUSH_SECONDS,
        stop: threading.Event | None = None,
    ) -> Self:
        """Run until interrupted or `stop` is set, then drain. If either job fails, both stop."""
        stop, queries = stop or threading.Event(), []
        with suppress(KeyboardInterrupt), ExitStack() as stack:
            for job, stream in self._stages(feed):
                queries.append(job.start(stream, flush_seconds))
                stack.callback(queries[-1].stop)
            while not (
                stop.is_set() or any(query.awaitTermination(1) for query in queries)
            ):
                pass
        return self.drain(feed)

    def read(self) -> DataFrame:
        return self.ingest.dashboard.read()

    def _stages(self, feed: DataFrame) -> Iterator[tuple[StreamJob, DataFrame]]:
        yield self.bridge, feed
        # Open the stream lazily, because a folder topic does not exist until the bridge starts.
        yield self.ingest, self.bridge.topic.stream(self.ingest.spark)
