"""Date string parsing and business day calculation."""

from pyspark.sql import Column
from pyspark.sql.functions import date_add, substring, when

from orderwake.functions.times import (
    HOUR_MS,
    floor_div,
    from_epoch_days,
    saturating_add,
)

# The shop's business day is defined in UTC+7.
SHOP_UTC_OFFSET_HOURS = 7

# Accepted ISO 8601 formats. A plain cast would also accept `2026`, `2026-1-1` and padded strings.
_DAY = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR = r"([01]\d|2[0-3])"
_MINUTE_OR_SECOND = r"[0-5]\d"
_TIME = rf"{_HOUR}(:{_MINUTE_OR_SECOND}(:{_MINUTE_OR_SECOND}(\.\d{{3}}(\d{{3}})?)?)?)?"
_OFFSET = rf"(Z|[+-]{_HOUR}:{_MINUTE_OR_SECOND})"

DAY_PATTERN = rf"\A{_DAY}\z"
TIMESTAMP_PATTERN = rf"\A{_DAY} {_HOUR}:{_MINUTE_OR_SECOND}:{_MINUTE_OR_SECOND}\z"
ISO_DATETIME_PATTERN = rf"\A{_DAY}([T ]{_TIME}{_OFFSET}?)?\z"


def parse_day(text: Column) -> Column:
    """Parse a `YYYY-MM-DD` date, returning null if it is invalid."""
    return when(text.rlike(DAY_PATTERN), text).try_cast("date")


def parse_timestamp(text: Column) -> Column:
    """Parse a `YYYY-MM-DD HH:MM:SS` timestamp, returning null if it is invalid."""
    return when(text.rlike(TIMESTAMP_PATTERN), text).try_cast("timestamp_ntz")


def extract_iso_date(text: Column) -> Column:
    """Extract the date from an ISO date or datetime, returning null if it is invalid."""
    return when(text.rlike(ISO_DATETIME_PATTERN), substring(text, 1, 10)).try_cast(
        "date"
    )


def business_day(text: Column) -> Column:
    """Return the business day of an ISO date or datetime, or null if invalid or past year 9999.

    The source writes UTC times regardless of the offset it appends, so the offset is ignored.
    A date without a time is treated as midnight and is unchanged, making the function idempotent.
    """
    is_next_day = substring(text, 12, 2) >= str(24 - SHOP_UTC_OFFSET_HOURS)
    exceeds_max_date = is_next_day & text.startswith("9999-12-31")
    return when(
        ~exceeds_max_date, date_add(extract_iso_date(text), is_next_day.cast("int"))
    )


def business_day_at(millis: Column) -> Column:
    """Return the business day of a timestamp given in epoch milliseconds."""
    local_millis = saturating_add(millis, SHOP_UTC_OFFSET_HOURS * HOUR_MS)
    return from_epoch_days(floor_div(local_millis, 24 * HOUR_MS))
