"""Pairs of trips that agree but for seconds and cents, by a join with tolerances."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.functions.time import epoch_micros

SAME = ["vendorid", "pulocationid", "dolocationid"]
TIMES = {"pickup": "tpep_pickup_datetime", "dropoff": "tpep_dropoff_datetime"}


def near_matches(reloaded: DataFrame, stored: DataFrame, seconds: float = 120, amount: Decimal = Decimal("1.00")) -> DataFrame:
    """Every reloaded and stored trip of the same vendor and zones, both times and the total within the limits.

    Time is cut into buckets of four tolerances.  A stored trip is in one bucket for
    its pickup and one for its dropoff; a reloaded one is put into each bucket that its
    tolerance reaches, two at most per time.  Pairs then meet in exactly one bucket, so
    the join is on equal keys and none is found twice, also across a bucket's edge.  A
    busy zone pair is spread over the buckets of its times.

    Pairs with both times equal are one trip to the merge and are left out, as are rows
    with a null in a compared column.
    """
    reach = round(seconds * 1_000_000)
    width = 4 * reach or 1

    def compared(trips: DataFrame, side: str) -> DataFrame:
        times = [epoch_micros(column).alias(f"{side}_{name}") for name, column in TIMES.items()]
        trips = trips.dropna(subset=[*SAME, *TIMES.values(), "total_amount"])
        return trips.select(*SAME, F.col("trip_id").alias(f"{side}_trip_id"), *times, F.col("total_amount").alias(f"{side}_total"))

    def bucket(micros: Column) -> Column:
        return micros - F.pmod(micros, F.lit(width))

    old, new = compared(stored, "stored"), compared(reloaded, "reloaded")
    for name in TIMES:
        old = old.withColumn(f"{name}_bucket", bucket(F.col(f"stored_{name}")))
        time = F.col(f"reloaded_{name}")
        reached = F.sequence(bucket(time - reach), bucket(time + reach), F.lit(width).cast("long"))
        new = new.withColumn(f"{name}_bucket", F.explode(reached))
    pairs = new.join(old, [*SAME, *[f"{name}_bucket" for name in TIMES]])
    changes = {name: F.col(f"reloaded_{name}") - F.col(f"stored_{name}") for name in [*TIMES, "total"]}
    near = (F.abs(changes["pickup"]) <= reach) & (F.abs(changes["dropoff"]) <= reach) & (F.abs(changes["total"]) <= amount)
    moved = (changes["pickup"] != 0) | (changes["dropoff"] != 0)
    return pairs.where(near & moved).select(
        "reloaded_trip_id",
        "stored_trip_id",
        *[(changes[name] / F.lit(Decimal(1_000_000))).cast("decimal(12,6)").alias(f"{name}_change_s") for name in TIMES],
        changes["total"].cast("decimal(11,2)").alias("total_change"),
    )
