"""Streaming metrics for the dashboards.

Windows are emitted while still open and updated as delayed events arrive. Partial aggregation
before the shuffle keeps hot keys cheap.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from eventlens.functions import rules
from eventlens.functions.sketch import distinct_sketch
from eventlens.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    date_of,
    format_duration,
    from_instant,
    to_instant,
)
from eventlens.operators.ranking import top_per_group
from eventlens.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    SESSION_TOTALS_SCHEMA,
    TEXT,
    TIME,
    build_schema,
)
from eventlens.sinks.tables import KeyedTable
from eventlens.streaming.job import LARGE_STATE_CONFIG, TableJob, force_state_commit
from eventlens.streaming.lateness import filter_on_time
from eventlens.workspace import cached

_WINDOW_SCHEMA = build_schema(window_start=TIME, window_end=TIME)
_SKETCH_TYPE = BinaryType()


class WindowTotals(TableJob):
    """Maintains aggregates of on-time events, grouped by `keys` and UTC windows of `length`.

    Each batch is aggregated independently and merged into the stored totals for its windows. There
    is no watermark, so windows never close and batches may arrive in any order.
    """

    schema: StructType
    keys: tuple[str, ...] = ()
    length = HOUR
    every: timedelta | None = None

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._groups = [*_WINDOW_SCHEMA.names, *self.keys]
        self.table = KeyedTable(
            spark,
            f"{self.folder}/metrics",
            self.schema,
            self._groups,
            dated_by="window_start",
        )

    @abstractmethod
    def figures(self) -> list[Column]:
        """Return the aggregate expressions, which must be sums or sketches to merge across batches."""

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_on_time(stream)

    def write(self, batch: DataFrame, label: str) -> None:
        if self.table.holds(label):
            return
        durations = (
            format_duration(duration)
            for duration in (self.length, self.every or self.length)
        )
        window = F.window(to_instant("event_timestamp"), *durations)
        bounds = {
            f"window_{bound}": from_instant(f"window.{bound}")
            for bound in ("start", "end")
        }
        batch_totals = batch.groupBy(window, *self.keys).agg(*self.figures())
        batch_totals = batch_totals.withColumns(bounds).drop("window")
        if self.table.last_label() is None:
            self.store(batch_totals, label)
            return
        with cached(batch_totals):
            stored_totals = self.table.read_matching(batch_totals.select(*self._groups))
            merge_exprs = [
                (F.hll_union_agg if dtype == "binary" else F.sum)(name).alias(name)
                for name, dtype in batch_totals.drop(*self._groups).dtypes
            ]
            combined = batch_totals.union(stored_totals.select(*batch_totals.columns))
            self.store(combined.groupBy(*self._groups).agg(*merge_exprs), label)

    def store(self, totals: DataFrame, label: str) -> None:
        """Upsert the updated totals for the groups affected by a batch."""
        self.table.upsert(totals, label)


class HourlyTotals(WindowTotals):
    """Event count and revenue per event type in hourly tumbling windows."""

    schema = build_schema(_WINDOW_SCHEMA, event_type=TEXT, events=LONG, revenue=DOUBLE)
    keys = ("event_type",)

    def figures(self) -> list[Column]:
        return [F.count("*").alias("events"), rules.purchase_revenue().alias("revenue")]


class CategoryWindows(WindowTotals):
    """View, cart and purchase counts per category in one-hour windows sliding every 15 minutes."""

    schema = build_schema(
        _WINDOW_SCHEMA,
        category=TEXT,
        events=LONG,
        views=LONG,
        carts=LONG,
        purchases=LONG,
    )
    keys = ("category",)
    every = 15 * MINUTE

    def figures(self) -> list[Column]:
        named_steps = zip(("views", "carts", "purchases"), rules.FUNNEL_STEPS)
        counts = [
            F.count_if(rules.is_type(step)).alias(name) for name, step in named_steps
        ]
        return [F.count("*").alias("events"), *counts]


class ActiveUsers(WindowTotals):
    """Hourly event counts and approximate distinct users and sessions, stored with HLL sketches."""

    schema = build_schema(
        _WINDOW_SCHEMA,
        events=LONG,
        users=LONG,
        sessions=LONG,
        user_sketch=_SKETCH_TYPE,
        session_sketch=_SKETCH_TYPE,
    )

    def settings(self) -> dict[str, str]:
        # Keep sketches in memory for a backlog of weeks, avoiding sort-based aggregation.
        fallback_config = {
            "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048"
        }
        return super().settings() | fallback_config

    def figures(self) -> list[Column]:
        return [
            F.count("*").alias("events"),
            distinct_sketch("user_id").alias("user_sketch"),
            distinct_sketch("session_id").alias("session_sketch"),
        ]

    def store(self, totals: DataFrame, label: str) -> None:
        estimates = {
            "users": F.hll_sketch_estimate("user_sketch"),
            "sessions": F.hll_sketch_estimate("session_sketch"),
        }
        super().store(totals.withColumns(estimates), label)

    def read(self) -> DataFrame:
        hourly_totals = super().read().withColumnRenamed("window_start", "hour_start")
        return hourly_totals.select("hour_start", "events", "users", "sessions")


class TopProducts(WindowTotals):
    """Daily engagement per product, with a leaderboard (`board`) of each day's top products.

    Engagement only increases, so a product can enter the leaderboard only in a batch that updates
    it. The leaderboard is keyed by date and rank, so a new entry overwrites the one it displaces.
    """

    schema = build_schema(_WINDOW_SCHEMA, product_id=TEXT, engagement=LONG)
    keys = ("product_id",)
    length = DAY

    def __init__(self, spark: SparkSession, folder: str, places: int = 10):
        super().__init__(spark, folder)
        self.places = places
        board_schema = build_schema(
            event_date=DATE, place=INT, product_id=TEXT, engagement=LONG
        )
        self.board = KeyedTable(
            spark, f"{self.folder}/board", board_schema, ["event_date", "place"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        is_engagement_event = rules.all_not_null("product_id") & rules.is_type(
            *rules.FUNNEL_STEPS
        )
        return super().transform(stream).filter(is_engagement_event)

    def figures(self) -> list[Column]:
        return [F.sum(rules.engagement_score()).alias("engagement")]

    def store(self, totals: DataFrame, label: str) -> None:
        with cached(totals):
            event_date = date_of("window_start").alias("event_date")
            leaderboard = self.board.read()
            candidates = (
                self._leaders(totals.select(event_date, "product_id", "engagement"))
                .unionByName(leaderboard)
                .groupBy("event_date", "product_id")
                .agg(F.max("engagement").alias("engagement"))
            )
            updates = self._leaders(candidates).join(
                leaderboard, leaderboard.columns, "left_anti"
            )
            # Write the totals last: once they are committed, a replay of this batch is skipped.
            self.board.upsert(updates, label)
            super().store(totals, label)

    def read(self) -> DataFrame:
        return self.board.read()

    def _leaders(self, scores: DataFrame) -> DataFrame:
        order_by = [F.desc("engagement"), "product_id"]
        return top_per_group(scores, ["event_date"], order_by, self.places)


class SessionTotals(TableJob):
    """Running value and cart item totals per session, regardless of how late events arrive."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = build_schema(
            build_schema(session_id=TEXT, events=LONG, last_event_at=TIME),
            SESSION_TOTALS_SCHEMA,
        )
        self.table = KeyedTable(spark, f"{self.folder}/metrics", schema, ["session_id"])

    def settings(self) -> dict[str, str]:
        return super().settings() | LARGE_STATE_CONFIG

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(rules.all_not_null("session_id"))
            .groupBy("session_id")
            .agg(
                F.count("*").alias("events"),
                F.max("event_timestamp").alias("last_event_at"),
                *rules.session_total_columns(),
            )
        )

    def write(self, batch: DataFrame, label: str) -> None:
        if self.table.holds(label):
            force_state_commit(batch)
        else:
            self.table.upsert(batch, label)
