"""Conversions between UTC timestamps and epoch values.

Timestamps are `timestamp_ntz` values in UTC. Spark's built-in conversions and `date_trunc` depend
on the session time zone; these helpers use interval arithmetic and are independent of it.
Values outside the years 1 to 9999 become null instead of failing the job.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    try_add,
    try_multiply,
    try_subtract,
    unix_micros,
    when,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US

MIN_TIME = -(2**63)
MAX_TIME = 2**63 - 1

_EPOCH = datetime(1970, 1, 1)


def _to_naive_utc(dt: datetime) -> datetime:
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def to_epoch_millis(dt: datetime) -> int:
    """Convert `dt` to epoch milliseconds, treating a naive datetime as UTC."""
    return (_to_naive_utc(dt) - _EPOCH) // timedelta(milliseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Convert `dt` to a `timestamp_ntz` literal, treating a naive datetime as UTC."""
    return expr(f"TIMESTAMP_NTZ '{_to_naive_utc(dt).isoformat()}'")


def floor_div(number: Column, width: int) -> Column:
    """Divide `number` by `width`, rounding toward negative infinity without overflowing."""
    return call_function("div", number, lit(width)) - (number % width < 0).cast("int")


def saturating_add(number: Column, delta: int) -> Column:
    """Return `number + delta`, clamped to the signed 64-bit range."""
    limit = when(number.isNotNull(), MAX_TIME if delta > 0 else MIN_TIME)
    return coalesce(try_add(number, lit(delta)), limit)


def epoch_micros(timestamp: Column) -> Column:
    seconds = (timestamp - timestamp_literal(_EPOCH)).cast("decimal(20,6)")
    return (seconds * SECOND_US).cast("bigint")


def epoch_millis(timestamp: Column) -> Column:
    return floor(
        (timestamp - timestamp_literal(_EPOCH)).cast("decimal(20,6)") * 1000
    ).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    in_range = micros.between(
        to_epoch_millis(datetime.min) * 1000, to_epoch_millis(datetime.max) * 1000 + 999
    )
    return timestamp_literal(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * when(
        in_range, micros
    )


def from_instant(instant: Column) -> Column:
    """Convert a Spark `timestamp`, such as the current time, to a `timestamp_ntz` in UTC."""
    return from_epoch_micros(unix_micros(instant))


def from_epoch_millis(millis: Column) -> Column:
    return from_epoch_micros(try_multiply(millis, lit(1000)))


def from_epoch_hours(hours: Column) -> Column:
    return from_epoch_micros(try_multiply(hours, lit(HOUR_US)))


def truncate_to_hour(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC timestamp truncated to the hour."""
    return from_epoch_hours(floor_div(micros, HOUR_US))


def from_epoch_days(days: Column) -> Column:
    in_range = days.between((datetime.min - _EPOCH).days, (datetime.max - _EPOCH).days)
    return date_from_unix_date(when(in_range, days).cast("int"))


def lag_millis(ts_ms: Column) -> Column:
    """Return the lag between a database change (`ts_ms`) and its log record (`record_ts`)."""
    return try_subtract(epoch_millis(col("record_ts")), ts_ms)
