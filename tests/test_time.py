"""Tests for time arithmetic and ranges in a session time zone with DST and a half-hour offset."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from eventlens.functions import time
from eventlens.functions.time import DAY, HOUR, MICROSECOND, SECOND
from eventlens.operators.calendar import (
    filter_lookback,
    filter_by_dates,
    build_time_spine,
)
from tests.made_up_shop import START, at, make_event, create_df

# This local time does not exist in the session time zone because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 15)


def _create_events_df(spark, timestamps: list[datetime]):
    return create_df(
        spark, [make_event(event_timestamp=ts) for ts in timestamps], "customer_events"
    )


def _collect_timestamps(df) -> list[datetime]:
    return sorted(row.event_timestamp for row in df.collect())


def test_time_arithmetic_ignores_session_timezone(large_spark):
    timestamps_df = create_df(
        large_spark, [(DST_GAP_TIMESTAMP,)], "moment timestamp_ntz"
    )
    row = timestamps_df.select(
        time.floor_time("moment", HOUR),
        time.week_start("moment"),
        time.from_instant(time.to_instant("moment")),
        time.periods_between(
            time.time_literal(DST_GAP_TIMESTAMP - DAY), "moment", HOUR
        ),
    ).first()
    assert tuple(row) == (
        datetime(2025, 3, 9, 2),
        date(2025, 3, 3),
        DST_GAP_TIMESTAMP,
        24,
    )


def test_pre_epoch_timestamps_round_down(spark):
    pre_epoch = time.time_literal(datetime(1969, 12, 31, 23, 59, 59, 500_000))
    epoch = time.time_literal(datetime(1970, 1, 1))
    columns = time.floor_time(pre_epoch, HOUR), time.periods_between(
        epoch, pre_epoch, SECOND
    )
    assert tuple(spark.range(1).select(*columns).first()) == (
        datetime(1969, 12, 31, 23),
        -1,
    )


def test_as_utc_converts_timezone_aware_datetime():
    assert (
        time.as_utc(at(hours=2).replace(tzinfo=timezone(timedelta(hours=2)))) == START
    )


def test_filter_lookback_excludes_start_and_includes_end(large_spark):
    timestamps = [START, START + MICROSECOND, START + DAY, START + DAY + MICROSECOND]
    events_df = _create_events_df(large_spark, timestamps)
    assert (
        _collect_timestamps(filter_lookback(events_df, START + DAY)) == timestamps[1:3]
    )
    assert _collect_timestamps(filter_lookback(events_df)) == timestamps[2:]


def test_filter_by_dates_keeps_full_days_for_requested_dates_only(large_spark):
    timestamps = [
        START - MICROSECOND,
        START,
        START + DAY,
        START + 3 * DAY - MICROSECOND,
    ]
    events_df = _create_events_df(large_spark, timestamps)
    assert (
        _collect_timestamps(
            filter_by_dates(events_df, [date(2025, 3, 3), date(2025, 3, 5)])
        )
        == timestamps[1::2]
    )
    assert _collect_timestamps(filter_by_dates(events_df, [])) == []


def test_long_time_spine_has_no_gaps_or_duplicates(large_spark):
    bounds_df = create_df(
        large_spark, [(START,), (at(hours=2_500),)], "event_timestamp timestamp_ntz"
    )
    spine_df = build_time_spine(
        bounds_df, F.col("event_timestamp"), HOUR, "event_timestamp"
    )
    assert _collect_timestamps(spine_df) == [at(hours=hours) for hours in range(2_501)]
