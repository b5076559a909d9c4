"""Staging jobs: the cleaned, deduplicated and zone-checked trips.

The stages are exposed as session views, evaluated lazily like the
database views they stand for: ``clean_trips``, ``clean_trips_dedup`` and
``clean_trips_valid_locations``.  The curated trip table, which merges
reloaded versions of a trip, is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar import schemas
from tripstar.operators import cleaning, locations
from tripstar.sources.tables import PartitionedTable, TableStore, TripSources, input_fingerprint

CLEAN_VIEW = "clean_trips"
DEDUP_VIEW = "clean_trips_dedup"
VALID_LOCATIONS_VIEW = "clean_trips_valid_locations"
CURATED_TRIPS = "curated/trips_merged"
MERGED_MONTHS = "curated/merged_months"
CURATED_BY_MONTH = "curated/trips_by_month"

PICKUP_MONTH = "trunc(to_date(tpep_pickup_datetime), 'month')"
TRIPS_BY_MONTH = T.StructType([*schemas.RAW_TRIPS.fields, T.StructField("pickup_month", T.DateType())])


def _expose(df: DataFrame, view: str) -> DataFrame:
    df.createOrReplaceTempView(view)
    return df


def clean_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips with the required values, no negative fare or distance, 1-6 passengers."""
    return _expose(cleaning.clean_trips(TripSources(spark, source_dir).raw_trips()), CLEAN_VIEW)


def dedup_latest_by_trip_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recently loaded version of each trip id among the clean trips."""
    clean = cleaning.clean_trips(TripSources(spark, source_dir).raw_trips())
    return _expose(cleaning.dedup_latest_checked(clean).withColumn("rn", F.lit(1)), DEDUP_VIEW)


def invalid_location_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated clean trips whose pickup or dropoff zone is unknown."""
    sources = TripSources(spark, source_dir)
    deduped = cleaning.dedup_latest_checked(cleaning.clean_trips(sources.raw_trips()))
    return locations.invalid_location_counts(deduped, sources.zones())


def valid_location_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated clean trips whose pickup and dropoff zones both exist."""
    sources = TripSources(spark, source_dir)
    deduped = cleaning.dedup_latest_checked(cleaning.clean_trips(sources.raw_trips()))
    return _expose(locations.keep_valid_locations(deduped, sources.zones()), VALID_LOCATIONS_VIEW)


def dedup_reloaded_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the raw trips into the curated trip table, newest version per trip.

    The curated table is stored by pickup month.  A checksum of each month's raw
    rows tells which months have changed since the last merge; only these are merged
    and rewritten, so running it again changes nothing.
    """
    store, raw = TableStore.for_source(spark, source_dir), TripSources(spark, source_dir).raw_trips()
    raw = raw.withColumn("pickup_month", F.expr(PICKUP_MONTH))
    curated = PartitionedTable(store, CURATED_TRIPS, TRIPS_BY_MONTH, "pickup_month")
    digest = F.sum(F.xxhash64(*schemas.RAW_COLUMNS).cast("decimal(20,0)")).alias("digest")
    months = raw.groupBy("pickup_month").agg(F.count(F.lit(1)).alias("rows"), digest).collect()
    merged = store.read(MERGED_MONTHS).collect() if store.exists(MERGED_MONTHS) else []
    changed = [row["pickup_month"] for row in months if row not in merged]
    if changed:
        curated.replace(cleaning.upsert_latest(curated.read(changed), raw.where(curated.within(changed))))
        schema = "pickup_month date, rows long, digest decimal(30,0)"
        store.replace(MERGED_MONTHS, spark.createDataFrame(months, schema).coalesce(1))
    return curated.read().select(*schemas.RAW_COLUMNS)


def reload_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trip loaded more than once: which values the newest version changed, and how tip and total moved."""
    return cleaning.reload_corrections(TripSources(spark, source_dir).raw_trips())


def curated_trips_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the reloaded trips into the curated trips, rewriting only the months they touch.

    The curated trips start from the raw trips and start anew when those
    change.  ``rewritten`` marks the months that the reloaded trips have rows in.
    """
    sources = TripSources(spark, source_dir)
    curated = curated_months(spark, source_dir)
    if not curated.exists():
        curated.replace(cleaning.merge_reloaded_trips(sources.raw_trips()).withColumn("pickup_month", F.expr(PICKUP_MONTH)))
    reloaded = sources.reloaded_trips()
    touched = [row[0] for row in reloaded.selectExpr(PICKUP_MONTH).distinct().collect()]
    stored = curated.read(touched).drop("pickup_month")
    curated.replace(cleaning.upsert_latest(stored, reloaded).withColumn("pickup_month", F.expr(PICKUP_MONTH)))
    return curated.read().withColumn("rewritten", curated.within(touched))


def curated_months(spark: SparkSession, source_dir: str) -> PartitionedTable:
    """The curated trips by pickup month that were started from the present raw trips."""
    source = input_fingerprint(spark, [TripSources(spark, source_dir).path("taxi_trips")])
    return PartitionedTable(TableStore.for_source(spark, source_dir), f"{CURATED_BY_MONTH}/{source[:12]}", TRIPS_BY_MONTH, "pickup_month")


__all__ = [
    "curated_trips_by_month",
    "reload_corrections",
    "clean_trips",
    "dedup_latest_by_trip_id",
    "invalid_location_counts",
    "valid_location_trips",
    "dedup_reloaded_trips",
]
