"""Date and time expressions. All are independent of the session time zone for ``timestamp_ntz`` inputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, expr, month, quarter, to_date, trunc


def event_date(timestamp: Column | str) -> Column:
    """Extract the wall-clock date from a timestamp."""
    return to_date(timestamp)


def calendar_parts(date: Column | str) -> list[Column]:
    """Extract ``year``, ``month``, ``day`` and ``quarter`` columns from a date."""
    return [
        F.year(date).alias("year"),
        month(date).alias("month"),
        dayofmonth(date).alias("day"),
        quarter(date).alias("quarter"),
    ]


def in_years(timestamp: str, *years: int) -> Column:
    """Test whether a timestamp is in any of ``years``. Uses ranges, since ``year()`` isn't pushed down to Parquet."""
    ranges = (
        f"{timestamp} BETWEEN TIMESTAMP_NTZ '{year:04d}-01-01' AND TIMESTAMP_NTZ '{year:04d}-12-31 23:59:59.999999'"
        for year in years
    )
    return expr(" OR ".join(ranges))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_number(date: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(date) * 12 + month(date)


def hours_between(start: str, end: str) -> Column:
    """Return fractional wall-clock hours from ``start`` to ``end``. The result may be negative."""
    seconds = (col(end) - col(start)).cast("decimal(20,6)")
    return seconds.cast("double") / 3600
