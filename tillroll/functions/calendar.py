"""Calendar columns derived from invoice times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first, indexed by day_of_week (Monday = 0).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def year_month(ts: Column) -> Column:
    """Month of a timestamp as 'yyyy-MM' text."""
    return F.date_format(ts, "yyyy-MM")


def day_of_week(ts: Column) -> Column:
    """Weekday number with Monday = 0 and Sunday = 6."""
    return F.weekday(ts).cast("int")


def hour_of_day(ts: Column) -> Column:
    """Hour of the day, 0 to 23."""
    return F.hour(ts).cast("int")


def month_start(ts: Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(ts.cast("date"), "month")


def weekday_name(day: Column) -> Column:
    """English name of a day_of_week number."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, day + F.lit(1))


def hour_label(hour: Column) -> Column:
    """An hour written as 'HH:00'."""
    return F.format_string("%02d:00", hour)
