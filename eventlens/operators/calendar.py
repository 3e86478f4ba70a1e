"""Time range filters and gap-free time spines.

Spark can skip Parquet data on DATE but not TIMESTAMP_NTZ predicates, although plans show both as
pushed down. Inputs with an `event_date` partition or data column are therefore also filtered on it.
"""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.rules import event_date
from eventlens.functions.time import DAY, date_of, time_literal

# Start and end timestamps, both inclusive.
TimeRange = tuple[datetime, datetime]

_STEPS_PER_CHUNK = 1_000


def build_time_spine(
    df: DataFrame, period_start: Column, step: timedelta, output_col: str
) -> DataFrame:
    """Return one row per `step` from the minimum to the maximum `period_start`, in `output_col`."""
    bounds_df = df.agg(
        F.min(period_start).alias("first"), F.max(period_start).alias("last")
    )
    # Chunking keeps the arrays small even if an outlier timestamp extends the range by centuries.
    chunks_df = bounds_df.withColumn(
        "run", F.explode(F.sequence("first", "last", F.lit(step * _STEPS_PER_CHUNK)))
    )
    chunk_end = (F.col("run") + F.lit(step * (_STEPS_PER_CHUNK - 1))).cast(
        bounds_df.schema[0].dataType
    )
    steps = F.sequence("run", F.least(chunk_end, "last"), F.lit(step))
    return chunks_df.select(F.explode(steps).alias(output_col))


def fill_time_spine(spine_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Left-join the time spine to `metrics_df`, filling missing metrics with zero."""
    return spine_df.join(metrics_df, spine_df.columns, "left").fillna(0)


def latest_time(events_df: DataFrame, as_of: datetime | None = None) -> Column:
    """Return `as_of`, defaulting to the latest event timestamp so that runs are reproducible."""
    if as_of is not None:
        return time_literal(as_of)
    return events_df.agg(F.max("event_timestamp")).scalar()


def greatest_time(df: DataFrame, column: str = "event_timestamp") -> datetime | None:
    """Eagerly compute the maximum of a timestamp column, or return None if `df` is empty."""
    return df.agg(F.max(column)).first()[0]


def filter_lookback(
    events_df: DataFrame, as_of: datetime | None = None, lookback: timedelta = DAY
) -> DataFrame:
    """Return the events in the interval `(as_of - lookback, as_of]`."""
    end = latest_time(events_df, as_of)
    start = end - F.lit(lookback)
    if "event_date" in events_df.columns:
        events_df = events_df.filter(
            F.col("event_date").between(date_of(start), date_of(end))
        )
    return events_df.filter(
        (F.col("event_timestamp") > start) & (F.col("event_timestamp") <= end)
    )


def event_dates(events_df: DataFrame) -> list[date]:
    """Return the sorted distinct event dates. Only one row per date is collected."""
    return sorted(
        row.event_date for row in events_df.select(event_date()).distinct().collect()
    )


def filter_date_range(
    events_df: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Return the events from `start` to `end` inclusive; None leaves that side unbounded."""
    if start is None and end is None:
        return events_df
    return filter_time_ranges(
        events_df,
        "event_timestamp",
        [_full_day_range(start or date.min, end or date.max)],
    )


def filter_by_dates(events_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    time_ranges = []
    for _, group in groupby(
        enumerate(sorted(dates)), lambda entry: entry[1].toordinal() - entry[0]
    ):
        consecutive_dates = [day for _, day in group]
        time_ranges.append(_full_day_range(consecutive_dates[0], consecutive_dates[-1]))
    return filter_time_ranges(events_df, "event_timestamp", time_ranges)


def _full_day_range(start: date, end: date) -> TimeRange:
    return datetime.combine(start, time.min), datetime.combine(end, time.max)


def get_daily_time_ranges(df: DataFrame, column: str) -> list[TimeRange]:
    """Return the min and max of a timestamp column by date. Only one row per date is collected."""
    daily_bounds_df = df.groupBy(date_of(column)).agg(F.min(column), F.max(column))
    return [(start, end) for _, start, end in daily_bounds_df.collect()]


def filter_time_ranges(
    df: DataFrame, column: str, time_ranges: Sequence[TimeRange]
) -> DataFrame:
    """Return the rows whose `column` falls within any of `time_ranges`."""
    if "event_date" in df.columns:
        date_ranges = [(start.date(), end.date()) for start, end in time_ranges]
        df = df.filter(_in_any_range("event_date", "DATE", date_ranges))
    return df.filter(_in_any_range(column, "TIMESTAMP_NTZ", time_ranges))


def _in_any_range(column: str, sql_type: str, ranges: Sequence[tuple]) -> Column:
    # SQL text is parsed into a balanced tree, so that many ranges cannot overflow the stack.
    conditions = [
        f"`{column}` >= {sql_type} '{start}' AND `{column}` <= {sql_type} '{end}'"
        for start, end in ranges
    ]
    return F.expr(" OR ".join(conditions) or "false")


def is_in_dates(date_col: Column, dates: Sequence[date]) -> Column:
    return date_col.isin([F.expr(f"DATE '{value}'") for value in dates])
