"""Wall-clock time arithmetic on ``timestamp_ntz`` columns.

Trip times are meter readings without a zone.  Spark's ``date_trunc``
returns a zoned timestamp, so in a New York session 02:30 on the morning
clocks spring forward would truncate to 03:00.  Everything here is built
from zone-free parts (date, hour, day counts and NTZ interval arithmetic),
so results never depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal; strings are parsed without a zone."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its hour, on the wall clock."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def minute_start(ts: Column | str) -> Column:
    """The timestamp truncated to its minute, on the wall clock."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0))


def month_start(ts: Column | str) -> Column:
    """The first instant of the timestamp's calendar month."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )


def weekday_sunday0(ts: Column | str) -> Column:
    """Day of the week with Sunday 0 through Saturday 6."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.dayofweek(ts) - 1


def hours_since(ts: Column | str, origin: dt.datetime) -> Column:
    """Whole wall-clock hours from ``origin`` to the hour of ``ts``.

    Counts calendar days and hours of the day, so a day always has 24 hours.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(ts), F.lit(origin.date()))
    return days.cast("long") * 24 + (F.hour(ts) - F.lit(origin.hour)).cast("long")


def add_hours(origin: dt.datetime, hours: Column) -> Column:
    """``origin`` plus a whole number of hours, as ``timestamp_ntz``."""
    return F.timestamp_add("HOUR", hours, ntz_literal(origin))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to ``ts`` on the wall clock."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    seconds = (ts - ntz_literal("1970-01-01 00:00:00")).cast("decimal(24,6)")
    return (seconds * 1_000_000).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Exact seconds from ``start`` to ``end`` (negative if end is earlier)."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return (end - start).cast("decimal(24,6)")


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Date and integer calendar parts of a timestamp, keyed by part name."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return {
        "date": F.to_date(ts),
        "year": F.year(ts),
        "quarter": F.quarter(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "day_of_week": weekday_sunday0(ts),
        "hour": F.hour(ts),
    }
