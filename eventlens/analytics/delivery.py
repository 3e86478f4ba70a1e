"""Event delivery metrics from the shop to the flat table: latency, skew and silent data loss."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.keys import sort_prefix
from eventlens.functions.points import FIELDS, POINT_KEY, point_columns
from eventlens.functions.rules import PURCHASE, event_date, is_type, sum_or_zero
from eventlens.functions.time import (
    DAY,
    HOUR,
    SECOND,
    date_of,
    floor_time,
    periods_between,
)
from eventlens.operators.ordered import KeyedOrder
from eventlens.operators.quantiles import exact_percentiles

# When stored events share tags and a timestamp, the last in this sort order is kept as the point.
ARRIVAL_ORDER = ("ingested_at", *FIELDS.names)

_OFFSETS_PER_SLICE = 50_000


def arrival_delays(events: DataFrame) -> DataFrame:
    """Compute exact ingestion latency statistics, in seconds, for each arrival date."""
    delays = events.select(
        date_of("ingested_at").alias("arrival_date"),
        periods_between("event_timestamp", "ingested_at", SECOND).alias("delay"),
    )
    percentiles = {
        "median_seconds": 50,
        "p95_seconds": 95,
        "p99_seconds": 99,
        "max_seconds": 100,
    }
    summary = exact_percentiles(
        delays, ["arrival_date"], "delay", percentiles, HOUR / SECOND
    )
    return summary.withColumnsRenamed({"count": "events", "mean": "mean_seconds"})


def missed_by_daily_run(
    events: DataFrame, wait_hours: Sequence[int] = (0, 1, 6, 24)
) -> DataFrame:
    """Report the late-arriving events a daily job would miss if run `wait_hours` after day end.

    Later daily runs do not reprocess that date, so these events stay missing until a backfill.
    """
    day_end = floor_time("event_timestamp", DAY) + F.lit(DAY)
    by_arrival = events.groupBy(
        event_date(), periods_between(day_end, "ingested_at", HOUR).alias("hours_after")
    ).agg(
        F.count("*").alias("events"),
        F.sum(F.when(is_type(PURCHASE), F.col("total_price"))).alias("revenue"),
    )
    is_missed = F.col("hours_after") >= F.col("wait_hours")
    return (
        by_arrival.withColumn("wait_hours", F.explode(F.lit(list(wait_hours))))
        .groupBy("event_date", "wait_hours")
        .agg(
            F.sum("events").alias("events"),
            sum_or_zero(F.when(is_missed, F.col("events"))).alias("missed_events"),
            sum_or_zero(F.when(is_missed, F.col("revenue"))).alias("missed_revenue"),
        )
        .withColumn("missed_share", F.expr("missed_events / events"))
    )


def point_collisions(events: DataFrame) -> DataFrame:
    """Report daily data loss from storing events as points, which are unique by tags and time.

    Dropping duplicates is harmless, but a user's distinct events in the same second also collide.
    """
    variants = (
        events.select(*point_columns(), "ingested_at")
        .groupBy(*POINT_KEY.names, *FIELDS.names)
        .agg(F.count("*").alias("events"), F.max("ingested_at").alias("ingested_at"))
    )
    retained_revenue = F.coalesce(
        F.max(F.struct(*ARRIVAL_ORDER))["total_price"], F.lit(0)
    )
    points = variants.groupBy(sort_prefix(*POINT_KEY.names), *POINT_KEY.names).agg(
        F.sum("events").alias("events"),
        F.count("*").alias("variants"),
        (sum_or_zero("total_price") - retained_revenue).alias("lost_revenue"),
    )
    return points.groupBy(date_of("point_time").alias("event_date")).agg(
        F.sum("events").alias("events"),
        F.count("*").alias("points"),
        F.expr("sum(events - variants) AS copies"),
        F.expr("sum(variants - 1) AS lost_events"),
        F.sum("lost_revenue").alias("lost_revenue"),
    )


def partition_health(records: DataFrame) -> DataFrame:
    """Report each topic partition's load share, offset gaps and time gaps between records."""
    record_sizes = records.selectExpr(
        "partition_id",
        "record_offset",
        "appended_at",
        "octet_length(record_value) AS bytes",
    )
    offset_order = KeyedOrder(
        ["partition_id"], F.col("record_offset"), _OFFSETS_PER_SLICE
    )
    gap_seconds = periods_between("previous.appended_at", "appended_at", SECOND)
    partition_stats = (
        offset_order.with_neighbours(record_sizes, "record_offset", "appended_at")
        .groupBy("partition_id")
        .agg(
            F.count("*").alias("records"),
            sum_or_zero("bytes").alias("value_bytes"),
            F.expr(
                "max(record_offset) - min(record_offset) + 1 - count(*) AS missing_offsets"
            ),
            F.expr(
                "count_if(record_offset - 1 > previous.record_offset) AS offset_gaps"
            ),
            F.count_if(gap_seconds < 0).alias("clock_reversals"),
            F.max(gap_seconds).alias("longest_pause_seconds"),
        )
    )
    total_records = records.agg(F.count("*")).scalar()
    return partition_stats.withColumn("record_share", F.col("records") / total_records)
