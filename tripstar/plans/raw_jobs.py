"""Jobs over the raw trips of an input folder: profiles and the lineage backfill.

Each job takes a Spark session and the folder holding ``taxi_trips.parquet``
(and, where needed, the other input tables) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstar.operators import dimensions, profiling
from tripstar.sources.tables import TableStore, TripSources, input_fingerprint


def raw_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count all rows of the raw trips table."""
    return profiling.row_count(TripSources(spark, source_dir).raw_trips())


def trips_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count raw trips by pickup month, null pickups as one more row."""
    return profiling.trips_per_month(TripSources(spark, source_dir).raw_trips())


def rows_per_source_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count raw rows by lineage label after missing labels are backfilled."""
    return profiling.rows_per_source_file(TripSources(spark, source_dir).raw_trips())


def backfilled_table(spark: SparkSession, source_dir: str) -> str:
    """Name of the stored raw trips with all lineage labels, for the present input file."""
    digest = input_fingerprint(spark, [TripSources(spark, source_dir).path("taxi_trips")])
    return f"raw/yellow_taxi_trips-{digest[:12]}"


def backfill_source_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill missing lineage labels from the pickup month and store the raw table.

    Loads and refreshes read the stored version from then on, until the input
    file changes; the job returns (trip_id, source_file) read back from it.
    """
    store = TableStore.for_source(spark, source_dir)
    filled = profiling.backfill_source_file(TripSources(spark, source_dir).raw_trips())
    return store.replace(backfilled_table(spark, source_dir), filled).select("trip_id", "source_file")


def pickup_time_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest pickup time in the raw trips."""
    return profiling.pickup_time_bounds(TripSources(spark, source_dir).raw_trips())


def null_timestamp_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count raw rows missing a pickup or dropoff time."""
    return profiling.null_timestamp_count(TripSources(spark, source_dir).raw_trips())


def earliest_pickups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five earliest pickups with their dropoffs."""
    return profiling.earliest_pickups(TripSources(spark, source_dir).raw_trips())


def out_of_window_pickups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips picked up outside January to March 2025."""
    return profiling.out_of_window_pickups(TripSources(spark, source_dir).raw_trips())


def late_arriving_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per monthly file, rows picked up before the file's month."""
    return profiling.late_arriving_rows(TripSources(spark, source_dir).raw_trips())


def flag_length_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count store-and-forward flags that are not exactly one character."""
    return profiling.flag_length_violations(TripSources(spark, source_dir).raw_trips())


def observed_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct pickup or dropoff time in the raw trips."""
    return dimensions.observed_timestamps(TripSources(spark, source_dir).raw_trips())


__all__ = [
    "raw_row_count",
    "trips_per_month",
    "rows_per_source_file",
    "backfill_source_file",
    "pickup_time_bounds",
    "null_timestamp_count",
    "earliest_pickups",
    "out_of_window_pickups",
    "late_arriving_rows",
    "flag_length_violations",
    "observed_timestamps",
]
