"""Traffic time series for the activity dashboards."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.rules import (
    event_date,
    all_not_null,
    purchase_count,
    purchase_revenue,
)
from eventlens.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    epoch_micros,
    floor_time,
    to_micros,
)
from eventlens.operators.calendar import fill_time_spine, build_time_spine
from eventlens.operators.ordered import KeyedOrder
from eventlens.workspace import materialize_if_large, materialize

ACTIVE_USER_WINDOWS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def hourly_activity(events: DataFrame) -> DataFrame:
    """Return hourly events, users, sessions, purchases and revenue, including empty hours."""
    return _aggregate_hourly(
        events,
        F.count("*").alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
        purchase_count().alias("purchases"),
        purchase_revenue().alias("revenue"),
    )


def _aggregate_hourly(events: DataFrame, *agg_exprs) -> DataFrame:
    hour = floor_time("event_timestamp", HOUR).alias("hour_start")
    hourly = materialize_if_large(events.groupBy(hour).agg(*agg_exprs), events, "hours")
    return fill_time_spine(
        build_time_spine(hourly, F.col("hour_start"), HOUR, "hour_start"), hourly
    )


def activity_anomalies(
    events: DataFrame, lookback_days: int = 7, factor: float = 2
) -> DataFrame:
    """Compare hourly event counts with the same hour's median over the previous `lookback_days`.

    An hour is a `surge` above median * `factor` and a `drop` below median / `factor`.
    Hours without a full lookback window are excluded.
    """
    same_hour_window = Window.partitionBy(F.hour("hour_start")).orderBy("hour_start")
    history = F.collect_list("events").over(
        same_hour_window.rowsBetween(-lookback_days, -1)
    )
    hourly = _aggregate_hourly(events, F.count("*").alias("events")).withColumn(
        "history", history
    )
    count = F.col("events")
    baseline = F.sort_array("history")[lookback_days // 2]
    anomaly_type = F.when(count > baseline * factor, "surge").when(
        count * factor < baseline, "drop"
    )
    return hourly.filter(F.size("history") == lookback_days).select(
        "hour_start",
        "events",
        baseline.alias("usual_events"),
        anomaly_type.otherwise("normal").alias("verdict"),
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily, weekly and monthly active users and stickiness for each day.

    Each active day covers the dates up to the user's next active day, so a simple sum counts each
    user once per window. This avoids replicating events for every window they fall in.
    """
    max_window_days = max(ACTIVE_USER_WINDOWS.values())
    active_days = (
        events.filter(all_not_null("user_id"))
        .select("user_id", event_date())
        .distinct()
    )
    next_day = F.lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    coverage = (
        active_days.withColumn(
            "days", F.least(F.datediff(next_day, "event_date"), F.lit(max_window_days))
        )
        .groupBy("event_date", "days")
        .count()
        .withColumn("age", F.expr("explode(sequence(0, days - 1))"))
    )
    active_users = coverage.groupBy(
        F.date_add("event_date", "age").alias("activity_date")
    ).agg(
        *[
            F.sum(F.when(F.col("age") < days, F.col("count"))).alias(name)
            for name, days in ACTIVE_USER_WINDOWS.items()
        ]
    )
    daily = fill_time_spine(
        build_time_spine(events, event_date(), DAY, "activity_date"), active_users
    )
    return daily.withColumn("stickiness", F.try_divide("daily_users", "monthly_users"))


def concurrent_sessions(events: DataFrame) -> DataFrame:
    """Return the open session count, peak concurrency and peak minute for each hour.

    A session is open from the minute of its first event through that of its last. Only session
    boundaries are counted, so the cost does not depend on session duration.
    """
    intervals = (
        events.filter(all_not_null("session_id"))
        .groupBy("session_id")
        .agg(
            floor_time(F.min("event_timestamp"), MINUTE).alias("opens"),
            (floor_time(F.max("event_timestamp"), MINUTE) + F.lit(MINUTE)).alias(
                "closes"
            ),
        )
    )
    agg_exprs = [F.sum("opened").alias("opened"), F.sum("open").alias("open")]
    boundaries = intervals.selectExpr(
        "stack(2, opens, 1, 1, closes, 0, -1) AS (minute, opened, open)"
    )
    deltas = materialize(
        boundaries.groupBy("minute").agg(*agg_exprs), "session-changes"
    )

    # Each hour needs a row for its first minute, even if no session opens or closes then.
    hour = floor_time("minute", HOUR)
    hour_starts = build_time_spine(deltas, hour, HOUR, "minute")
    minutes = deltas.join(hour_starts, "minute", "full").fillna(0)
    time_order = KeyedOrder([], epoch_micros("minute"), to_micros(timedelta(days=30)))
    concurrency = time_order.accumulate(minutes, F.sum, "open").filter("open > 0")
    return (
        concurrency.withColumn("hour_start", hour)
        .groupBy("hour_start")
        .agg(
            F.expr("sum(IF(minute = hour_start, open, opened)) AS open_sessions"),
            F.expr("max(open) AS peak_sessions"),
            F.expr("min(struct(-open, minute)).minute AS peak_minute"),
        )
    )
