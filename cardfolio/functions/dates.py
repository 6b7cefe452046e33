"""Date and time arithmetic. Timestamps are timezone-naive, and results do not depend on the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, month, pmod, trunc, year


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def calendar_months_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def epoch_micros(timestamp: str) -> Column:
    """Convert a timestamp to epoch microseconds. ``unix_micros`` would depend on the session time zone."""
    seconds = f"CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(18,6))"
    return expr(f"CAST({seconds} * 1000000 AS BIGINT)")


def from_epoch_micros(micros: str) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of ``epoch_micros``."""
    return expr(f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * {micros}")


def epoch_day(micros: str) -> str:
    """Return a SQL expression that converts epoch microseconds to days since the epoch."""
    micros_per_day = timedelta_to_micros(timedelta(days=1))
    return f"({micros} - pmod({micros}, {micros_per_day})) div {micros_per_day}"


def period_start(micros: Column, duration: timedelta) -> Column:
    """Round epoch microseconds down to the start of the enclosing fixed-length period."""
    return micros - pmod(micros, lit(timedelta_to_micros(duration)))


def truncate_to_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would depend on the session time zone."""
    return expr(
        f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp}))"
    )
