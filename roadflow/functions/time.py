"""Time columns: UTC dates, epoch buckets, event-time parsing, demand factor.

Buckets and dates are computed with exact integer arithmetic on epoch
microseconds, so they never depend on the session time zone and never merge
the repeated hour of a daylight-saving change.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.config import EVENT_TIME_PATTERN, to_utc_datetime

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp; NULL for NULL."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def time_bucket(ts: Column | str, bucket_seconds: int) -> Column:
    """Start of the half-open epoch bucket of ``bucket_seconds`` holding ``ts``.

    floor(epoch / width) * width, with fractions of a second dropped by the
    floor; NULL for NULL.
    """
    width = int(bucket_seconds) * _MICROS_PER_SECOND
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def utc_hour_of_day(ts: Column | str) -> Column:
    """Hour of the UTC day, 0 to 23."""
    micros = F.unix_micros(_col(ts))
    return (F.pmod(micros, F.lit(_MICROS_PER_DAY)) / F.lit(3600 * _MICROS_PER_SECOND)).cast("int")


def parse_event_time(text: Column | str, pattern: str = EVENT_TIME_PATTERN) -> Column:
    """Read wire text as a UTC timestamp; text that does not match gives NULL.

    The whole text must match the pattern and name a real time; the session
    time zone must be UTC (see ``roadflow.session.use_utc``).
    """
    return F.try_to_timestamp(_col(text), F.lit(pattern))


def timestamp_literal(value: _dt.datetime | str) -> Column:
    """A TIMESTAMP literal for a UTC time, independent of the session zone."""
    value = to_utc_datetime(value)
    epoch = _dt.datetime(1970, 1, 1)
    delta = value - epoch
    micros = (delta.days * 86_400 + delta.seconds) * _MICROS_PER_SECOND + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def with_fallback(ts: Column, fallback: _dt.datetime | str | Column | None) -> Column:
    """Replace a NULL event time by the fallback; processing time when None."""
    if fallback is None:
        fb = F.current_timestamp()
    elif isinstance(fallback, Column):
        fb = fallback
    else:
        fb = timestamp_literal(fallback)
    return F.coalesce(ts, fb)


def format_event_time(ts: Column | str, pattern: str = EVENT_TIME_PATTERN) -> Column:
    """Wire text of a timestamp in UTC, fractions of a second dropped."""
    return F.date_format(_col(ts), pattern)


#: Time-of-day demand factors of the traffic model, by UTC hour:
#: peak hours 7, 8, 17 and 18 -> 1.4; daytime hours 9 to 15 -> 1.1; else 0.7.
PEAK_HOURS = (7, 8, 17, 18)
PEAK_FACTOR = 1.4
DAYTIME_HOURS = range(9, 16)
DAYTIME_FACTOR = 1.1
OFF_PEAK_FACTOR = 0.7


def demand_factor(ts: Column | str) -> Column:
    """Demand factor of the UTC hour of ``ts``; NULL for a NULL time."""
    hour = utc_hour_of_day(ts)
    return (
        F.when(hour.isNull(), F.lit(None).cast("double"))
        .when(hour.isin(*PEAK_HOURS), F.lit(PEAK_FACTOR))
        .when(hour.between(DAYTIME_HOURS.start, DAYTIME_HOURS.stop - 1), F.lit(DAYTIME_FACTOR))
        .otherwise(F.lit(OFF_PEAK_FACTOR))
    )
