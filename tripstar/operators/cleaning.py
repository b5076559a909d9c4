"""Cleaning and deduplication of raw trips.

Cleaning is a pure filter, so Catalyst pushes it into the Parquet scan.
Deduplication ranks versions with ``row_number() = 1`` over a window; Spark
plans that as a ``WindowGroupLimit`` on both sides of the shuffle, so each
map task already keeps one row per key and a hot key cannot pile its
copies into one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar import codes

# Columns a clean trip must have, in the order the rules name them.
REQUIRED_VALUES = [
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "fare_amount",
    "trip_distance",
    "passenger_count",
]

# Columns that identify one trip across reloads.
TRIP_IDENTITY = [
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pulocationid",
    "dolocationid",
]


def has_required_values() -> Column:
    condition = F.col(REQUIRED_VALUES[0]).isNotNull()
    for c in REQUIRED_VALUES[1:]:
        condition = condition & F.col(c).isNotNull()
    return condition


def non_negative_fare_and_distance() -> Column:
    """Fare and distance at least 0; a NaN distance fails."""
    return (
        (F.col("fare_amount") >= 0)
        & (F.col("trip_distance") >= 0)
        & ~F.isnan(F.col("trip_distance"))
    )


def passenger_count_in_range(
    lo: int = codes.MIN_PASSENGERS, hi: int = codes.MAX_PASSENGERS
) -> Column:
    return F.col("passenger_count").between(lo, hi)


def clean_trips(
    raw: DataFrame, min_passengers: int = codes.MIN_PASSENGERS, max_passengers: int = codes.MAX_PASSENGERS
) -> DataFrame:
    """Trips with the required values, no negative fare or distance, 1-6 passengers.

    Nothing else is tested: negative durations, stray years, other negative
    amounts and unknown codes or zones pass.
    """
    return raw.where(
        has_required_values()
        & non_negative_fare_and_distance()
        & passenger_count_in_range(min_passengers, max_passengers)
    )


def newest_first(order: str = "load_date", tie_breaker: str = "trip_id") -> list[Column]:
    """Version order: latest ``order`` first, a null counting as the latest."""
    return [F.col(order).desc_nulls_first(), F.col(tie_breaker).desc_nulls_last()]


def dedup_latest(
    df: DataFrame,
    keys: list[str] | None = None,
    order: str = "load_date",
    tie_breaker: str = "trip_id",
    rank_column: str | None = "rn",
) -> DataFrame:
    """Keep the newest version of each key.

    Versions are ranked by ``order`` descending with nulls first, then by
    ``tie_breaker`` descending.  Null key values group together.  The rank
    column (always 1) stays in the output unless ``rank_column`` is None.
    """
    keys = keys or ["trip_id"]
    window = Window.partitionBy(*keys).orderBy(*newest_first(order, tie_breaker))
    name = rank_column or "__rank"
    ranked = df.withColumn(name, F.row_number().over(window)).where(F.col(name) == 1)
    return ranked if rank_column else ranked.drop(name)


def repeated_keys(df: DataFrame, keys: list[str] | None = None) -> int:
    """How many key values occur on more than one row (null is a value here).

    Shuffles only the key columns, a small fraction of the rows' width.
    """
    keys = keys or ["trip_id"]
    return df.groupBy(*keys).count().where(F.col("count") > 1).count()


def dedup_latest_checked(df: DataFrame, keys: list[str] | None = None, order: str = "load_date",
                         tie_breaker: str = "trip_id") -> DataFrame:
    """``dedup_latest`` without ``rn``, skipping the window when the keys are already unique.

    The window shuffles whole rows; proving the keys unique first shuffles
    only the key columns, and load keys are unique by construction, so the
    whole-row shuffle runs only when some key really repeats.
    """
    if repeated_keys(df, keys) == 0:
        return df
    return dedup_latest(df, keys, order, tie_breaker, rank_column=None)


def reload_corrections(df: DataFrame, identity: list[str] | None = None) -> DataFrame:
    """What reloads changed: each trip's newest version against its oldest, for trips loaded more than once.

    ``changed_columns`` names the columns that differ, leaving out the load
    key, the lineage and the trip's identity; null equals null and NaN equals
    NaN.  Both versions come from one aggregation, combined before the shuffle.
    """
    identity = identity or TRIP_IDENTITY
    skipped = {"trip_id", "source_file", "load_date", *identity}
    compared = [c for c in df.columns if c not in skipped]
    version = F.struct(F.col("load_date").isNull().alias("undated"), "load_date", "trip_id", *compared)
    trips = df.groupBy(*identity).agg(
        F.count(F.lit(1)).alias("versions"), F.max(version).alias("newest"), F.min(version).alias("oldest")
    )
    changed = [F.when(~F.col(f"newest.{c}").eqNullSafe(F.col(f"oldest.{c}")), F.lit(c)) for c in compared]
    return trips.where("versions > 1").select(
        F.col("newest.trip_id").alias("trip_id"),
        F.col("oldest.trip_id").alias("first_trip_id"),
        "versions",
        (F.col("newest.tip_amount") - F.col("oldest.tip_amount")).alias("tip_change"),
        (F.col("newest.total_amount") - F.col("oldest.total_amount")).alias("total_change"),
        F.array_compact(F.array(*changed)).alias("changed_columns"),
    )


def merge_reloaded_trips(df: DataFrame, identity: list[str] | None = None) -> DataFrame:
    """One row per trip identity: the newest loaded version, all columns unchanged.

    Rows describe the same trip when they agree on vendor, both times and
    both zones, nulls equal to nulls.  Merging twice gives the same rows.
    """
    return dedup_latest(df, keys=identity or TRIP_IDENTITY, rank_column=None)


def upsert_latest(current: DataFrame, incoming: DataFrame, identity: list[str] | None = None) -> DataFrame:
    """The curated table after merging ``incoming`` versions into ``current``; between equals the incoming one stays."""
    both = current.withColumn("__arrival", F.lit(0)).unionByName(incoming.withColumn("__arrival", F.lit(1)))
    versions = Window.partitionBy(*(identity or TRIP_IDENTITY)).orderBy(*newest_first(), F.desc("__arrival"))
    return both.withColumn("__rank", F.row_number().over(versions)).where("__rank = 1").drop("__rank", "__arrival")
