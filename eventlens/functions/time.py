"""Arithmetic on zoneless UTC timestamps.

`date_trunc`, `unix_micros` and `timestampdiff` pass such values through the session's time zone,
which shifts them around daylight-saving changes. These functions give the same answer in any zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_EPOCH = datetime(1970, 1, 1)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_micros(length: timedelta) -> int:
    return length // MICROSECOND


def format_duration(length: timedelta) -> str:
    """A length in the form that windows take."""
    return f"{to_micros(length)} microseconds"


def as_utc(moment: datetime) -> datetime:
    """The zoneless UTC time of `moment`, which is taken to be UTC unless it has a zone."""
    return moment.replace(tzinfo=None) - (moment.utcoffset() or timedelta())


def time_literal(moment: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{as_utc(moment).isoformat()}'")


def micros_between(start: Column | str, end: Column | str) -> Column:
    elapsed = _to_column(end) - _to_column(start)
    return F.call_function("div", elapsed, F.expr("INTERVAL '0.000001' SECOND"))


def periods_between(
    start: Column | str, end: Column | str, period: timedelta
) -> Column:
    """How many times `period` fits between two times, rounded down even when negative."""
    elapsed = micros_between(start, end)
    length = F.lit(to_micros(period))
    return F.call_function("div", elapsed - F.pmod(elapsed, length), length)


def epoch_micros(time: Column | str) -> Column:
    return micros_between(time_literal(_EPOCH), time)


def from_epoch_micros(count: Column) -> Column:
    return F.timestamp_add("MICROSECOND", count, time_literal(_EPOCH))


def floor_time(time: Column | str, period: timedelta) -> Column:
    """The start of the clock minute, hour or other period in which `time` lies."""
    count = epoch_micros(time)
    return from_epoch_micros(count - F.pmod(count, F.lit(to_micros(period))))


def date_of(time: Column | str) -> Column:
    return _to_column(time).cast("date")


def week_start(time: Column | str) -> Column:
    return F.trunc(date_of(time), "week")


def to_instant(time: Column | str) -> Column:
    """The zoned timestamp that time windows take, for a zoneless UTC time."""
    return F.timestamp_micros(epoch_micros(time))


def from_instant(instant: Column | str) -> Column:
    return from_epoch_micros(F.unix_micros(instant))
