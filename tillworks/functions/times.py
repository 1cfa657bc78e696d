"""Arithmetic on dates and timezone-naive timestamps.

`date_trunc`, `timestamp_diff` and `lit(datetime)` all apply a time zone conversion and give wrong
results around daylight saving transitions. These expressions avoid that conversion.
"""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    hour,
    lit,
    make_dt_interval,
    timestamp_add,
    timestamp_seconds,
    to_date,
    trunc,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return naive UTC now. Call once and use as a literal so all tasks and retries agree."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Return a `timestamp_ntz` literal."""
    return lit(timestamp and timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Return a date literal. `lit` fails on very early placeholder dates such as 0001-01-01."""
    return expr(f"DATE'{day.isoformat()}'")


def is_in_dates(date_col: Column, dates: Iterable[date]) -> Column:
    """Check whether `date_col` is one of the given dates."""
    return date_col.isin([date_literal(day) for day in sorted(dates)])


def lookup_by_date(date_col: Column, values_by_date: Mapping[date, object]) -> Column:
    """Look up `date_col` in `values_by_date`, returning null if there is no match."""
    dates_by_value: dict[object, list[date]] = {}
    for day, value in values_by_date.items():
        dates_by_value.setdefault(value, []).append(day)
    cases = (
        when(is_in_dates(date_col, dates), value)
        for value, dates in dates_by_value.items()
    )
    return coalesce(*cases, lit(None))


def add_days(timestamp: Column, days: Column | int) -> Column:
    """Shift a timestamp forward or back by whole days, preserving the time of day."""
    return timestamp + make_dt_interval(lit(days))


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(to_date(timestamp), "month")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def to_instant(timestamp: Column) -> Column:
    """Interpret a naive timestamp as UTC, since watermarks require timezone-aware timestamps."""
    epoch_seconds = (timestamp - timestamp_literal(EPOCH)).cast("decimal(18,6)")
    return timestamp_seconds(epoch_seconds)


def from_instant(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a naive UTC timestamp."""
    return timestamp_add("MICROSECOND", unix_micros(instant), timestamp_literal(EPOCH))
