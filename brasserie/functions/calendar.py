"""Calendar columns derived from an event time (session time zone, UTC in these jobs)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def weekday_name(ts: Column) -> Column:
    """Full English weekday name, such as 'Saturday'."""
    return F.date_format(ts, "EEEE")


def is_weekend(ts: Column) -> Column:
    """True on Saturday or Sunday; false otherwise, also for a null time."""
    return F.coalesce(F.dayofweek(ts).isin(1, 7), F.lit(False))


def iso_weekday(d: Column) -> Column:
    """Weekday number with Monday as 1 and Sunday as 7."""
    return F.weekday(d) + 1


def add_calendar(df: DataFrame, ts: str = "order_timestamp") -> DataFrame:
    """Add order_date, order_hour, day_of_week and is_weekend from an event time."""
    t = F.col(ts)
    return df.withColumns(
        {
            "order_date": F.to_date(t),
            "order_hour": F.hour(t),
            "day_of_week": weekday_name(t),
            "is_weekend": is_weekend(t),
        }
    )
