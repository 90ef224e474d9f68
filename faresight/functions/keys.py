"""Calendar keys the reports group by.

Trip times are wall-clock ``timestamp_ntz`` values.  Every key here is built
from date fields, so no session time zone ever shifts a trip into another
hour, day or month (``date_trunc`` and ``date_format`` would go through the
session zone).  Labels are meant to be computed after aggregation, on one row
per group rather than one row per trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Formats of the two hour labels, applied to (year, month, day, hour).
HOUR_LABEL_FORMAT = "%04d-%02d-%02d.%02d:00"
HOUR_LABEL_SQL_FORMAT = "%04d-%02d-%02d %02d:00:00.0"


def hour_label_sql_text(column: str, fmt: str = HOUR_LABEL_FORMAT) -> str:
    """SQL text of an hour label of ``column`` (for wide SQL-text projections)."""
    return f"format_string('{fmt}', year({column}), month({column}), day({column}), hour({column}))"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hour_start(ts: Column | str) -> Column:
    """Start of the calendar hour of ``ts`` as ``timestamp_ntz``."""
    t = _c(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def hour_label(hour: Column | str) -> Column:
    """``yyyy-MM-dd.HH:00``, the default report's hour key."""
    h = _c(hour)
    return F.format_string(HOUR_LABEL_FORMAT, F.year(h), F.month(h), F.dayofmonth(h), F.hour(h))


def hour_label_sql(hour: Column | str) -> Column:
    """``yyyy-MM-dd HH:00:00.0``, the SQL profile's hour key (a printed timestamp)."""
    h = _c(hour)
    return F.format_string(HOUR_LABEL_SQL_FORMAT, F.year(h), F.month(h), F.dayofmonth(h), F.hour(h))


def month_label(year: Column | str, month: Column | str) -> Column:
    """``YYYY/MM`` with the month padded to two digits."""
    return F.format_string("%04d/%02d", _c(year), _c(month))


def padded_month(month: Column | str) -> Column:
    return F.format_string("%02d", _c(month))


def day_of(ts: Column | str) -> Column:
    """Calendar date of ``ts``."""
    return F.to_date(_c(ts))


def day_label(day: Column | str) -> Column:
    """``yyyy-MM-dd`` of a date."""
    d = _c(day)
    return F.format_string("%04d-%02d-%02d", F.year(d), F.month(d), F.dayofmonth(d))


def wall_micros(ts: Column | str, since: Column) -> Column:
    """Microseconds from midnight of the date ``since`` on the clock, whatever the session's time zone."""
    second = F.date_part(F.lit("SECOND"), F.col(ts) if isinstance(ts, str) else ts)
    minutes = F.date_diff(ts, since).cast("long") * 1440 + F.hour(ts) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (second * 1_000_000).cast("long")


def with_time_keys(trips):
    """Add every calendar key of a trip: pickup hour and its two labels,
    drop-off year, month, month label and day."""
    pickup = F.col("tpep_pickup_datetime")
    dropoff = F.col("tpep_dropoff_datetime")
    return (trips
            .withColumn("pickup_hour", hour_start(pickup))
            .withColumn("hour_label", hour_label("pickup_hour"))
            .withColumn("hour_label_sql", hour_label_sql("pickup_hour"))
            .withColumn("dropoff_year", F.year(dropoff))
            .withColumn("dropoff_month", F.month(dropoff))
            .withColumn("month_label", month_label("dropoff_year", "dropoff_month"))
            .withColumn("dropoff_day", day_of(dropoff)))
