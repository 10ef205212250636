"""UTC date helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_day_start(utc_day: str) -> Column:
    """Return the timestamp for midnight UTC on a date such as ``2024-03-25``."""
    return F.lit(f"{utc_day}T00:00:00Z").cast("timestamp")
