"""Jobs that look closer at the fact's trips: when cabs are busy, how long trips take, what codes meant."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.operators import activity, code_history, reports, sampling, travel_times
from tripstar.operators.dimensions import code_dimensions
from tripstar.operators.keys import bounded_broadcast
from tripstar.plans.hourly_jobs import fact_trips, inputs_fingerprint, reporting_warehouse
from tripstar.plans.warehouse import DROPOFF, PICKUP, HourlyWarehouse
from tripstar.sources.tables import TableStore, TripSources

TRAVEL_TIMES = "summaries/travel_times"


def _dated(wh: HourlyWarehouse, trips: DataFrame) -> DataFrame:
    """Fact rows with the date and hour of their pickup, and its zone's id."""
    hours = bounded_broadcast(wh.dim_datetime.select(F.col("datetime_sk").alias("__hour"), "date", "hour"), wh.calendar.rows)
    zones = bounded_broadcast(wh.dim_location.select(F.col("location_sk").alias("__zone"), "location_id"))
    trips = trips.join(hours, F.col("datetime_pickup_sk") == F.col("__hour"))
    return trips.join(zones, F.col("pickup_location_sk") == F.col("__zone")).drop("__hour", "__zone")


def trips_under_way(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup zone, how many trips are under way from each minute on in which that changes."""
    return activity.trips_under_way(fact_trips(spark, source_dir, "pulocationid", PICKUP, DROPOFF))


def trip_labels_at_pickup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw trip's codes with the labels they had when it began."""
    sources = TripSources(spark, source_dir)
    history = code_history.label_history(code_dimensions(spark), sources.code_entries())
    return code_history.labels_at_pickup(sources.raw_trips(), history)


def travel_times_in_window(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2025, 1, 1),
                           end: dt.date = dt.date(2025, 3, 31)) -> DataFrame:
    """Typical and slow travel times per pickup zone for the pickup dates [start, end].

    The daily summaries are stored once for each state of the trips; any window is
    then answered from them.
    """
    store, inputs = TableStore.for_source(spark, source_dir), inputs_fingerprint(spark, source_dir)
    name = f"{TRAVEL_TIMES}/{hashlib.sha1(inputs.encode()).hexdigest()[:12]}"
    if not store.exists(name):
        wh = reporting_warehouse(spark, source_dir)
        store.replace(name, travel_times.daily_summaries(_dated(wh, wh.fact).withColumnRenamed("date", "trip_date")))
    return travel_times.travel_times(store.read(name), start, end)


def unusual_zone_hours(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2025, 1, 1),
                       end: dt.date = dt.date(2025, 3, 31), factor: float = 3.0) -> DataFrame:
    """Hours in which a zone had far more or fewer pickups than on the same weekday and hour of other weeks."""
    wh = reporting_warehouse(spark, source_dir)
    counts = wh.fact.groupBy("pickup_location_sk", "datetime_pickup_sk").agg(F.count(F.lit(1)).alias("n"))
    return activity.unusual_zone_hours(_dated(wh, counts).select("location_id", "date", "hour", "n"), start, end, factor)


def trip_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue by borough, zone and month with all subtotals, as pivot tables need them."""
    wh = reporting_warehouse(spark, source_dir)
    return reports.trip_subtotals(wh.fact, wh.dim_datetime, wh.dim_location, wh.calendar.rows)


def sampled_trips_per_zone(spark: SparkSession, source_dir: str, k: int = 5, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """``k`` trips of every pickup zone and month, for checking by hand."""
    wh = reporting_warehouse(spark, source_dir)
    trips = _dated(wh, wh.fact.select("trip_id", "datetime_pickup_sk", "pickup_location_sk"))
    trips = trips.select("trip_id", "location_id", F.trunc("date", "month").alias("pickup_month"))
    return sampling.equal_samples(trips, ["location_id", "pickup_month"], k, seed)


__all__ = [
    "trips_under_way",
    "trip_labels_at_pickup",
    "travel_times_in_window",
    "unusual_zone_hours",
    "trip_subtotals",
    "sampled_trips_per_zone",
]
