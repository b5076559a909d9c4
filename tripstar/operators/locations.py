"""Zone validation of trips against the zone lookup.

The lookup is a few hundred zones; it is broadcast after a size check, so
validating billions of trips costs no shuffle.  Joins use the distinct ids
so that a lookup with a repeated id can never multiply trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.operators.keys import bounded_broadcast


def zone_ids(zones: DataFrame) -> DataFrame:
    """Distinct non-null location ids of the lookup, column ``__zone_id``."""
    ids = zones.select(F.col("locationid").alias("__zone_id")).where("__zone_id IS NOT NULL").distinct()
    return bounded_broadcast(ids)


def keep_valid_locations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips whose pickup and dropoff zones are both in the lookup."""
    ids = zone_ids(zones)
    kept = trips.join(ids, trips["pulocationid"] == ids["__zone_id"], "left_semi")
    return kept.join(ids, kept["dolocationid"] == ids["__zone_id"], "left_semi")


def flag_known_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add booleans ``pickup_zone_known`` and ``dropoff_zone_known``."""
    ids = zone_ids(zones)
    pu = ids.select(F.col("__zone_id").alias("__pu"), F.lit(True).alias("pickup_zone_known"))
    do = ids.select(F.col("__zone_id").alias("__do"), F.lit(True).alias("dropoff_zone_known"))
    flagged = trips.join(pu, trips["pulocationid"] == pu["__pu"], "left").drop("__pu")
    flagged = flagged.join(do, flagged["dolocationid"] == do["__do"], "left").drop("__do")
    return flagged.fillna(False, subset=["pickup_zone_known", "dropoff_zone_known"])


def invalid_location_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips (not distinct ids) whose pickup or dropoff zone is null or unknown."""
    flagged = flag_known_zones(trips.select("pulocationid", "dolocationid"), zones)
    return flagged.agg(
        F.count_if(~F.col("pickup_zone_known")).alias("invalid_pickup_ids"),
        F.count_if(~F.col("dropoff_zone_known")).alias("invalid_dropoff_ids"),
    )
