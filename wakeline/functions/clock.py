"""Time arithmetic on epoch microseconds, so that no result depends on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def truncating_div(value: Column, divisor: int) -> Column:
    """Integer division toward zero. Unlike `/` it stays exact beyond 2^53."""
    return F.call_function("div", value, F.lit(divisor))


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division toward minus infinity."""
    return truncating_div(value - F.pmod(value, F.lit(divisor)), divisor)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Whole milliseconds from `start` to `end`, truncated."""
    return truncating_div(micros_between(start, end), 1000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from `start` to `end`, truncated."""
    return truncating_div(micros_between(start, end), MICROS_PER_SECOND)


def shift_timestamp(ts: Column | str, span: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(span))


def time_bucket(ts: Column | str, width: timedelta) -> Column:
    """Number of the `width`-long interval, counted from the epoch, that holds `ts`."""
    return floor_div(F.unix_micros(ts), to_micros(width))


def bucket_start(bucket: Column, width: timedelta) -> Column:
    return F.timestamp_micros(bucket * to_micros(width))


def buckets_between(start: Column | str, end: Column | str, width: timedelta) -> Column:
    """Array of the time buckets that the closed interval from `start` to `end` touches."""
    return F.sequence(time_bucket(start, width), time_bucket(end, width))


def buckets_starting_between(
    start_us: Column, end_us: Column, width: timedelta
) -> Column:
    """Array of the buckets that start from `start_us` up to but excluding `end_us`; null without any."""
    first = floor_div(start_us - 1, to_micros(width)) + 1
    last = floor_div(end_us - 1, to_micros(width))
    return F.when(first <= last, F.sequence(first, last))


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(ts, DAY).cast("int"))
