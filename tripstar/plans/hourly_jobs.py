"""Jobs of the hourly warehouse design (v2): builds, rejects, checks and reports.

Builds write to the input folder's ``TableStore``.  Reports read the stored
build (``reporting_warehouse``), building and storing it first when it is
missing or was made from other inputs or code; they aggregate the fact on
its keys and join only the small aggregates to dimensions.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import logging
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.lineage import backfilled_source_file
from tripstar.operators import reports
from tripstar.operators.dimensions import location_dimension
from tripstar.operators.facts import REJECT_REASONS, HourlyCalendar, fact_v2, reject_reasons
from tripstar.operators.quality import not_null_violations as null_counts
from tripstar.plans.warehouse import (
    V2,
    V2_WIDE,
    HourlyWarehouse,
    hourly_not_null_checks,
    hourly_warehouse,
    load_hourly_warehouse,
    staged_trips,
    store_hourly_warehouse,
    stored_locations,
)
from tripstar.sources.tables import TableStore, TripSources, input_fingerprint

log = logging.getLogger(__name__)

QUARANTINE = "quarantine/rejected_trips"

#: Code that decides what a stored build holds.
BUILD_CODE = ["*.py", "functions/*.py", "operators/*.py", "sources/*.py", "plans/warehouse.py", "plans/hourly_jobs.py"]


def lazy_warehouse(spark: SparkSession, source_dir: str, cover_dropoffs: bool = False) -> HourlyWarehouse:
    """The hourly design over an input folder, as a lazy plan."""
    sources = TripSources(spark, source_dir)
    known = stored_locations(TableStore.for_source(spark, source_dir), V2)
    return hourly_warehouse(
        spark, sources.raw_trips(), sources.zones(), cover_dropoffs=cover_dropoffs, known_locations=known
    )


@functools.cache
def code_fingerprint() -> str:
    """Digest of the code that builds warehouses, so a stored build never outlives the code that made it."""
    root = Path(__file__).resolve().parent.parent
    digest = hashlib.sha1()
    for path in sorted(p for part in BUILD_CODE for p in root.glob(part)):
        digest.update(path.relative_to(root).as_posix().encode("utf-8"))
        digest.update(path.read_bytes())
    return digest.hexdigest()


def inputs_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Fingerprint of the raw trips and zone lookup files of an input folder and of the code."""
    sources = TripSources(spark, source_dir)
    files = input_fingerprint(spark, [sources.path("taxi_trips"), sources.zones_path()])
    return f"{files}-{code_fingerprint()}"


def reporting_warehouse(spark: SparkSession, source_dir: str) -> HourlyWarehouse:
    """The stored hourly design of an input folder; built and stored first if missing or stale.

    Reports read the stored fact's few key and measure columns instead of
    re-deriving the fact from the raw trips, so the clean-and-deduplicate
    shuffle runs once per change of the inputs, not once per report.
    """
    store = TableStore.for_source(spark, source_dir)
    fingerprint = inputs_fingerprint(spark, source_dir)
    key = (spark.sparkContext.applicationId, store.root, fingerprint)
    if key in _LOADED_BUILDS:
        return _LOADED_BUILDS[key]
    stored = load_hourly_warehouse(store, fingerprint, V2)
    if stored is None:
        stored = store_hourly_warehouse(store, lazy_warehouse(spark, source_dir), V2, fingerprint)
    _LOADED_BUILDS[key] = stored
    return stored


# Builds already loaded in this application, by (application, store, fingerprint).
# A matching fingerprint means the same inputs and code, so the stored tables
# (which are never deleted) are the ones a fresh load would return.
_LOADED_BUILDS: dict[tuple[str, str, str], HourlyWarehouse] = {}


# ---------------------------------------------------------------- builds


def build_dim_datetime_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every hour from the first to the last raw pickup hour; replaces the stored calendar."""
    store = TableStore.for_source(spark, source_dir)
    raw = TripSources(spark, source_dir).raw_trips()
    calendar = HourlyCalendar.covering(raw, ["tpep_pickup_datetime"])
    return store.replace(f"{V2}/dim_datetime", calendar.frame(spark))


def first_calendar_hours(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The first ``k`` hours of the hourly calendar, with their dates."""
    calendar = reporting_warehouse(spark, source_dir).dim_datetime
    return calendar.orderBy("datetime_ts").limit(k).select("date", "datetime_ts")


def build_dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """The location dimension; a rerun adds only new zone ids and keeps keys."""
    store = TableStore.for_source(spark, source_dir)
    name = f"{V2}/dim_location"
    existing = store.read(name) if store.exists(name) else None
    dim = location_dimension(TripSources(spark, source_dir).zones(), existing)
    return store.replace(name, dim)


def _build_and_store(spark: SparkSession, source_dir: str, layer: str, cover_dropoffs: bool) -> HourlyWarehouse:
    store = TableStore.for_source(spark, source_dir)
    sources = TripSources(spark, source_dir)
    raw = sources.raw_trips()
    built = store_hourly_warehouse(
        store,
        hourly_warehouse(
            spark, raw, sources.zones(), cover_dropoffs=cover_dropoffs, known_locations=stored_locations(store, V2)
        ),
        layer,
        inputs_fingerprint(spark, source_dir),
    )
    raw_rows = built.calendar.source_rows
    fact_rows = built.fact.count()
    log.info("hourly warehouse %s: %d raw trips, %d in the fact, %d dropped", layer, raw_rows, fact_rows,
             raw_rows - fact_rows)
    store.replace(
        f"{layer}/load_report",
        spark.createDataFrame(
            [(raw_rows, fact_rows, raw_rows - fact_rows)], "raw_rows long, fact_rows long, dropped_rows long"
        ),
    )
    return built


def build_fact_trips_v2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, check and store the hourly design; returns the stored fact."""
    return _build_and_store(spark, source_dir, V2, cover_dropoffs=False).fact


def fact_v2_dropoff_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hourly fact with a calendar covering dropoffs, stored apart from the default."""
    return _build_and_store(spark, source_dir, V2_WIDE, cover_dropoffs=True).fact


def fact_trips(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """The fact's rows with columns of their raw trips, such as the exact times, which the stored fact lacks.

    The raw trips pass the build's own rules again, without a join to the fact.
    """
    sources, built = TripSources(spark, source_dir), reporting_warehouse(spark, source_dir)
    valid = staged_trips(sources.raw_trips(), sources.zones())
    return fact_v2(valid, built.calendar, built.dim_location, built.code_dims, list(columns))


def rejected_trips(spark: SparkSession, source_dir: str, *columns: Column) -> DataFrame:
    """Raw trips absent from the stored hourly build, with the first rule each fails.

    The rules use the build's own calendar and dimensions, so the build and
    this list together hold every raw row once.
    """
    sources = TripSources(spark, source_dir)
    built = reporting_warehouse(spark, source_dir)
    return reject_reasons(sources.raw_trips(), sources.zones(), built.calendar, built.code_dims, *columns)


def quarantine_rejected_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw trip the hourly design drops, with the first rule it fails; stored."""
    store = TableStore.for_source(spark, source_dir)
    return store.replace(QUARANTINE, rejected_trips(spark, source_dir))


def reject_counts_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected raw trips per first failed rule."""
    rejected = rejected_trips(spark, source_dir)
    counts = rejected.groupBy("reason").agg(F.count(F.lit(1)).cast("long").alias("trip_count"))
    order = F.array_position(F.array(*[F.lit(r) for r in REJECT_REASONS]), F.col("reason"))
    return counts.orderBy(order)


def rejects_by_source_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected raw trips per lineage label (missing labels backfilled) and first failed rule.

    Points a quality problem at the monthly file it arrived in.
    """
    rejected = rejected_trips(spark, source_dir, backfilled_source_file().alias("source_file"))
    return rejected.groupBy("source_file", "reason").agg(F.count(F.lit(1)).cast("long").alias("trip_count"))


def load_quality_by_source_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lineage label (missing labels backfilled): raw rows, rows in the fact, rows rejected, kept share.

    A scorecard of each monthly load against the hourly design's rules.
    """
    label = backfilled_source_file().alias("source_file")
    all_rows = TripSources(spark, source_dir).raw_trips().groupBy(label).agg(F.count(F.lit(1)).alias("raw_rows"))
    rejected = rejected_trips(spark, source_dir, label).groupBy("source_file").agg(F.count(F.lit(1)).alias("rejected"))
    counts = all_rows.join(rejected, "source_file", "left").withColumn("rejected", F.coalesce("rejected", F.lit(0)))
    kept = F.col("raw_rows") - F.col("rejected")
    return counts.select(
        "source_file",
        "raw_rows",
        kept.cast("long").alias("fact_rows"),
        F.col("rejected").cast("long").alias("rejected_rows"),
        (kept / F.col("raw_rows")).cast("double").alias("kept_share"),
    )


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts of the calendar's columns and the fact's keys (all 0 when correct)."""
    wh = reporting_warehouse(spark, source_dir)
    return null_counts(hourly_not_null_checks({"dim_datetime": wh.dim_datetime, "fact_taxi_trips": wh.fact}))


# --------------------------------------------------------------- reports


def reporting_trip_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per fact trip with pickup date, hour, weekday, boroughs and payment label."""
    wh = reporting_warehouse(spark, source_dir)
    return reports.reporting_view(
        wh.fact, wh.dim_datetime, wh.dim_location, wh.code_dims["dim_payment_type"], wh.calendar.rows
    )


def daily_trip_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact trips per pickup date, ascending."""
    wh = reporting_warehouse(spark, source_dir)
    return reports.daily_trip_counts(wh.fact, wh.dim_datetime, wh.calendar.rows)


def daily_trip_counts_in_window(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = dt.date(2025, 1, 1),
    end: dt.date = dt.date(2025, 3, 31),
) -> DataFrame:
    """Fact trips per pickup date within [start, end]."""
    wh = reporting_warehouse(spark, source_dir)
    keys = wh.calendar.key_range(start, end)
    if keys is None:
        return reports.daily_trip_counts(wh.fact.limit(0), wh.dim_datetime, wh.calendar.rows)
    return reports.daily_trip_counts(wh.fact, wh.dim_datetime, wh.calendar.rows, start=start, end=end,
                                     key_range=keys)


def trips_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact trips per pickup borough."""
    wh = reporting_warehouse(spark, source_dir)
    return reports.trips_by_borough(wh.fact, wh.dim_location)


def payment_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact trips and share per payment type."""
    wh = reporting_warehouse(spark, source_dir)
    return reports.payment_distribution(wh.fact, wh.code_dims["dim_payment_type"])


def hour_weekday_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact trips per pickup weekday and hour."""
    wh = reporting_warehouse(spark, source_dir)
    return reports.hour_weekday_density(wh.fact, wh.dim_datetime, wh.calendar.rows)


def hourly_trip_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact pickups per calendar hour, every hour included."""
    wh = reporting_warehouse(spark, source_dir)
    return reports.hourly_trip_series(wh.fact, wh.dim_datetime, wh.calendar.rows)


def daily_trips_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact trips per pickup date and pickup borough."""
    wh = reporting_warehouse(spark, source_dir)
    return reports.daily_trips_by_borough(wh.fact, wh.dim_datetime, wh.dim_location, wh.calendar.rows)


def monthly_payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and within-month share per pickup month and payment type."""
    wh = reporting_warehouse(spark, source_dir)
    return reports.monthly_payment_mix(wh.fact, wh.dim_datetime, wh.code_dims["dim_payment_type"], wh.calendar.rows)


def trips_by_ratecode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact trips per rate code."""
    wh = reporting_warehouse(spark, source_dir)
    return reports.trips_by_ratecode(wh.fact, wh.code_dims["dim_ratecode"])


def vendor_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact trips per pickup date and vendor."""
    wh = reporting_warehouse(spark, source_dir)
    return reports.vendor_daily_counts(wh.fact, wh.dim_datetime, wh.code_dims["dim_vendor"], wh.calendar.rows)


def zone_pair_trip_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact trips per pickup and dropoff zone pair."""
    wh = reporting_warehouse(spark, source_dir)
    return reports.zone_pair_trip_counts(wh.fact, wh.dim_location)


def zone_pair_travel_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typical (median) and slow (90th percentile) minutes between every two zones."""
    wh = reporting_warehouse(spark, source_dir)
    return reports.zone_pair_travel_times(wh.fact, wh.dim_location)


def zone_hour_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures, arrivals and their balance since midnight per zone and hour: where cabs pile up or run short."""
    wh = reporting_warehouse(spark, source_dir)
    return reports.zone_hour_balance(wh.fact, wh.dim_datetime, wh.dim_location, wh.calendar.rows)


def borough_pair_trip_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact trips per pickup and dropoff borough."""
    wh = reporting_warehouse(spark, source_dir)
    return reports.borough_pair_trip_counts(wh.fact, wh.dim_location)


def top_pickup_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten pickup zones with the most fact trips."""
    wh = reporting_warehouse(spark, source_dir)
    return reports.top_pickup_zones(wh.fact, wh.dim_location)


def daily_fare_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fare, tip and total sums and mean tip ratio per pickup date."""
    wh = reporting_warehouse(spark, source_dir)
    return reports.daily_fare_summary(wh.fact, wh.dim_datetime, wh.calendar.rows)


def tip_ratio_by_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean tip ratio per payment type."""
    wh = reporting_warehouse(spark, source_dir)
    return reports.tip_ratio_by_payment(wh.fact, wh.code_dims["dim_payment_type"])


def duration_by_pickup_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean duration and distance per hour of pickup."""
    wh = reporting_warehouse(spark, source_dir)
    return reports.duration_by_pickup_hour(wh.fact, wh.dim_datetime, wh.calendar.rows)


def service_zone_trip_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact trips per service zone of the pickup."""
    wh = reporting_warehouse(spark, source_dir)
    return reports.service_zone_trip_counts(wh.fact, wh.dim_location)


def store_and_forward_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor, trips stored and forwarded and their share."""
    wh = reporting_warehouse(spark, source_dir)
    return reports.store_and_forward_share(
        wh.fact, wh.code_dims["dim_vendor"], wh.code_dims["dim_store_and_fwd_flag"]
    )


def long_duration_trips(spark: SparkSession, source_dir: str, min_minutes: int = 1440) -> DataFrame:
    """Fact trips lasting at least ``min_minutes`` (a day by default), longest first."""
    return reports.long_duration_trips(reporting_warehouse(spark, source_dir).fact, min_minutes)


def negative_duration_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact trips whose dropoff precedes their pickup."""
    return reports.negative_duration_trips(reporting_warehouse(spark, source_dir).fact)


__all__ = [
    "build_dim_datetime_hourly",
    "first_calendar_hours",
    "build_dim_location",
    "build_fact_trips_v2",
    "fact_v2_dropoff_calendar",
    "quarantine_rejected_trips",
    "reject_counts_by_reason",
    "not_null_violations",
    "reporting_trip_view",
    "daily_trip_counts",
    "daily_trip_counts_in_window",
    "trips_by_borough",
    "payment_distribution",
    "hour_weekday_density",
    "hourly_trip_series",
    "daily_trips_by_borough",
    "monthly_payment_mix",
    "trips_by_ratecode",
    "vendor_daily_counts",
    "zone_pair_trip_counts",
    "top_pickup_zones",
    "daily_fare_summary",
    "tip_ratio_by_payment",
    "duration_by_pickup_hour",
    "service_zone_trip_counts",
    "store_and_forward_share",
    "negative_duration_trips",
    "long_duration_trips",
    "rejects_by_source_file",
    "load_quality_by_source_file",
    "borough_pair_trip_counts",
    "zone_pair_travel_times",
    "zone_hour_balance",
]
