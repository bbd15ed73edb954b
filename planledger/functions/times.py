"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(dt: datetime) -> Column:
    """Convert a wall-clock datetime to a ``timestamp_ntz`` literal."""
    return F.lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), zero, zero
    )


def month_start(ts: Column | str) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return F.trunc(F.to_date(ts), "month")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed seconds between two timestamp columns, rounded down."""
    return F.floor((F.col(end_col) - F.col(start_col)).cast("decimal(20,6)")).cast(
        "bigint"
    )
