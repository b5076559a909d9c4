"""When and where cabs are busy: trips under way, and hours unlike others of their kind."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.time import minute_start


def trips_under_way(trips: DataFrame) -> DataFrame:
    """Per pickup zone and minute with a change: trips started, trips ended, and trips then under way.

    A sweep along time: every trip adds one where it starts and takes one away where
    it ends, and a running sum per zone gives the trips in between.  So a trip costs two
    events however long it lasts, and a busy minute one row per task before the shuffle.
    A trip counts from its first minute up to, but not including, its last; trips that
    don't end in a later minute than they start take no part.
    """
    moving = trips.select(
        F.col("pulocationid").alias("location_id"),
        minute_start("tpep_pickup_datetime").alias("first"),
        minute_start("tpep_dropoff_datetime").alias("last"),
    ).where("last > first")
    events = [F.struct(F.col(c).alias("minute_start"), F.lit(n).alias("start")) for c, n in (("first", 1), ("last", 0))]
    changes = moving.select("location_id", F.inline(F.array(*events))).groupBy("location_id", "minute_start")
    changes = changes.agg(F.sum("start").alias("started"), F.sum(1 - F.col("start")).alias("ended"))
    so_far = Window.partitionBy("location_id").orderBy("minute_start")
    return changes.withColumn("under_way", F.sum(F.col("started") - F.col("ended")).over(so_far))


def _median(values: Column) -> Column:
    """The median of a non-empty array; with an even number, the mean of the middle two."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / F.lit(2.0)


def unusual_zone_hours(hourly: DataFrame, start: dt.date, end: dt.date, factor: float = 3.0) -> DataFrame:
    """Hours whose pickups differ from the usual number of their zone, weekday and hour of day.

    ``hourly`` has the pickups (location_id, date, hour, n) of hours with any.  Hours
    without pickups count as 0: each group's few missing weeks are filled in, so no
    table of all zones and hours is built.  An hour is unusual if it differs from the
    group's median by more than ``factor`` times the larger of 1 and the median of
    these differences.
    """
    inside = hourly.where(F.col("date").between(F.lit(start), F.lit(end)))
    groups = inside.groupBy("location_id", F.weekday("date").alias("weekday"), "hour").agg(
        F.map_from_entries(F.collect_list(F.struct("date", "n"))).alias("counts")  # a date for each week
    )
    first = F.date_add(F.lit(start), F.pmod(F.col("weekday") - F.weekday(F.lit(start)), F.lit(7)).cast("int"))
    dates = F.sequence(first, F.lit(end), F.expr("INTERVAL 7 DAYS"))
    weeks = F.transform(dates, lambda day: F.struct(day.alias("date"), F.coalesce(F.col("counts")[day], F.lit(0)).alias("n")))
    groups = groups.withColumn("weeks", weeks).withColumn("usual", _median(F.transform("weeks", lambda week: week["n"])))
    apart = F.transform("weeks", lambda week: F.abs(week["n"] - F.col("usual")))
    groups = groups.withColumn("deviation", _median(apart))
    hours = groups.select("location_id", "hour", "usual", "deviation", F.inline("weeks"))
    unusual = F.abs(F.col("n") - F.col("usual")) > factor * F.greatest("deviation", F.lit(1.0))
    begin = F.make_timestamp_ntz(F.year("date"), F.month("date"), F.dayofmonth("date"), F.col("hour"), F.lit(0), F.lit(0))
    return hours.where(unusual).select(
        "location_id", begin.alias("hour_start"), F.col("n").alias("trip_count"), "usual", "deviation"
    )
