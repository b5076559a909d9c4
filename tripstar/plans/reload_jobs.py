"""Jobs for trips that are delivered again: their newest versions, corrected totals and near repeats."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tripstar import schemas
from tripstar.operators import cleaning
from tripstar.operators.daily_totals import DailyTotals
from tripstar.operators.dimensions import code_dimensions, location_dimension
from tripstar.operators.facts import HourlyCalendar, fact_v2
from tripstar.operators.locations import keep_valid_locations
from tripstar.operators.near_matches import near_matches
from tripstar.plans.warehouse import DROPOFF, PICKUP, V2, V2_NEWEST, HourlyWarehouse, store_hourly_warehouse, stored_locations
from tripstar.sources.tables import TableStore, TripSources, input_fingerprint

NEWEST_TRIPS = "curated/newest_clean_trips"
DAILY_TOTALS = "served/daily_totals"
#: Raw columns that, with the fact's measures, describe a trip without its keys.
TRIP_COLUMNS = ["vendorid", PICKUP, DROPOFF, "pulocationid", "dolocationid", "ratecodeid", "payment_type", "store_and_fwd_flag"]


def newest_versions_warehouse(spark: SparkSession, source_dir: str) -> HourlyWarehouse:
    """The hourly design over the newest clean version of each trip, stored; any report runs over it.

    The versions are compared once and stored; the fact and its dimensions are built from
    that table.  The calendar covers the pickups of all input rows.
    """
    sources, store = TripSources(spark, source_dir), TableStore.for_source(spark, source_dir)
    raw, reloaded = sources.raw_trips(), sources.reloaded_trips()
    newest = cleaning.upsert_latest(cleaning.clean_trips(raw), cleaning.clean_trips(reloaded))
    valid = keep_valid_locations(store.replace(NEWEST_TRIPS, newest), sources.zones())
    calendar = HourlyCalendar.covering(raw.unionByName(reloaded), [PICKUP])
    locations, codes = location_dimension(sources.zones(), stored_locations(store, V2)), code_dimensions(spark)
    fact = fact_v2(valid, calendar, locations, codes)
    built = HourlyWarehouse(calendar, calendar.frame(spark), locations, codes, valid, fact, sources.zones())
    inputs = input_fingerprint(spark, [sources.path("taxi_trips"), sources.path("reloaded_trips"), sources.zones_path()])
    return store_hourly_warehouse(store, built, V2_NEWEST, inputs)


def build_fact_newest_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the hourly design from the newest version of each trip; return its trips with their raw values."""
    wh = newest_versions_warehouse(spark, source_dir)
    trips = fact_v2(wh.valid_trips, wh.calendar, wh.dim_location, wh.code_dims, TRIP_COLUMNS)
    measures = [c for c in schemas.FACT_V2.names if not c.endswith("_sk") and c != "trip_id"]
    return trips.select("trip_id", *TRIP_COLUMNS, *measures)


def daily_totals_by_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's trips and revenue as they stood after every load that touched the day.

    The stored totals start from the raw trips, and anew when those change; the reloaded
    trips are then taken in, which counts only their own days again.
    """
    sources, store = TripSources(spark, source_dir), TableStore.for_source(spark, source_dir)
    source = input_fingerprint(spark, [sources.path("taxi_trips")])
    daily = DailyTotals(store, f"{DAILY_TOTALS}/{source[:12]}")
    if not daily.totals.exists():
        daily.add(sources.raw_trips())
    daily.add(sources.reloaded_trips(), precedence=1)
    return daily.read()


def near_matches_in_reload(spark: SparkSession, source_dir: str, seconds: float = 120, amount: Decimal = Decimal("1.00")) -> DataFrame:
    """Reloaded trips that differ from a stored one only by seconds or cents, and would be kept twice."""
    sources = TripSources(spark, source_dir)
    return near_matches(sources.reloaded_trips(), sources.raw_trips(), seconds, amount)


__all__ = ["build_fact_newest_versions", "daily_totals_by_load", "near_matches_in_reload"]
