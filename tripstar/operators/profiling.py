"""Profiles of the raw trips table: counts, time range, lineage and stray rows.

All are single-scan aggregates or filters; counts are combined map-side
before any shuffle, and every report groups on a handful of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.lineage import backfilled_source_file, in_loaded_period, monthly_file_start
from tripstar.functions.time import month_start

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def row_count(raw: DataFrame) -> DataFrame:
    """Every row, whatever its nulls; reloaded copies count separately."""
    return raw.agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def trips_per_month(raw: DataFrame) -> DataFrame:
    """Rows per pickup month (first instant of the month); null pickups form one row."""
    return (
        raw.groupBy(month_start(PICKUP).alias("month"))
        .agg(F.count(F.lit(1)).cast("long").alias("trips"))
        .orderBy(F.col("month").asc_nulls_last())
    )


def backfill_source_file(raw: DataFrame) -> DataFrame:
    """The raw rows with missing lineage labels guessed from the pickup month."""
    return raw.withColumn("source_file", backfilled_source_file())


def rows_per_source_file(raw: DataFrame) -> DataFrame:
    """Rows per lineage label after the backfill, ascending by label."""
    return (
        raw.groupBy(backfilled_source_file().alias("source_file"))
        .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        .orderBy(F.col("source_file").asc_nulls_last())
    )


def pickup_time_bounds(raw: DataFrame) -> DataFrame:
    """Smallest and largest non-null pickup."""
    return raw.agg(F.min(PICKUP).alias("min_pickup"), F.max(PICKUP).alias("max_pickup"))


def null_timestamp_count(raw: DataFrame) -> DataFrame:
    """Rows missing a pickup or a dropoff time (both missing counts once)."""
    missing = F.col(PICKUP).isNull() | F.col(DROPOFF).isNull()
    return raw.agg(F.count_if(missing).cast("long").alias("null_timestamp_rows"))


def earliest_pickups(raw: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` earliest pickups with their dropoffs; null pickups sort last.

    Spark plans this as a top-k (``TakeOrderedAndProject``): each task keeps
    its own ``k`` rows, so no full sort happens.
    """
    return (
        raw.select(PICKUP, DROPOFF, "trip_id")
        .orderBy(F.col(PICKUP).asc_nulls_last(), F.col("trip_id").asc_nulls_last())
        .limit(k)
        .select(PICKUP, DROPOFF)
    )


def out_of_window_pickups(raw: DataFrame) -> DataFrame:
    """Rows with a non-null pickup outside the loaded period, lineage as stored."""
    return raw.where(F.col(PICKUP).isNotNull() & ~in_loaded_period(PICKUP)).select(
        "trip_id", PICKUP, "source_file"
    )


def late_arriving_rows(raw: DataFrame) -> DataFrame:
    """Per monthly file: rows, rows picked up before the file's month, earliest pickup.

    Only labels of the form ``yellow_tripdata_YYYY-MM.parquet`` take part.
    """
    start = monthly_file_start("source_file")
    labelled = raw.select("source_file", PICKUP, start.alias("__month")).where(F.col("__month").isNotNull())
    return labelled.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        F.count_if(F.col(PICKUP) < F.col("__month")).cast("long").alias("late_rows"),
        F.min(PICKUP).alias("earliest_pickup"),
    )


class FlagLengthError(ValueError):
    pass


def retype_store_and_fwd_flag(raw: DataFrame) -> DataFrame:
    """The raw trips, once every flag is known to fit a one-character column.

    Fails when any non-null flag is not exactly one character (counted in
    characters, case unchanged), as a one-character column would refuse it;
    values are not changed, so ``y`` stays ``y``.
    """
    violations = flag_length_violations(raw).first()["flag_violations"]
    if violations:
        raise FlagLengthError(f"{violations} store-and-forward flags are not one character long")
    return raw


def flag_length_violations(raw: DataFrame) -> DataFrame:
    """Non-null store-and-forward flags whose length in characters is not 1."""
    flag = F.col("store_and_fwd_flag")
    return raw.agg(
        F.count_if(flag.isNotNull() & (F.char_length(flag) != 1)).cast("long").alias("flag_violations")
    )
