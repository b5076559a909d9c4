"""Reproducible sampling of fact trips.

Whether a trip is kept depends only on its id, the fraction and the seed:
a seeded 64-bit hash of the id is mapped to [0, 1) and compared with the
fraction.  Unlike ``DataFrame.sample`` the choice does not depend on
partitioning or task order, so reruns on any cluster give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.operators.keys import bounded_broadcast

DEFAULT_FRACTION = 0.1
DEFAULT_SEED = 17

_UNIT = float(2**53)


def keep(key: Column | str, fraction: float, seed: int) -> Column:
    """True for a key in the sample: its seeded hash falls below ``fraction``."""
    key = F.col(key) if isinstance(key, str) else key
    bits = F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit(2**53 - 1))
    return (bits.cast("double") / F.lit(_UNIT)) < F.lit(fraction)


def sampled_trips(fact: DataFrame, dim_datetime: DataFrame, fraction: float = DEFAULT_FRACTION,
                  seed: int = DEFAULT_SEED, calendar_rows: int | None = None) -> DataFrame:
    """Kept fact trips with the calendar date of their pickup."""
    kept = fact.where(keep("trip_id", fraction, seed)).select("trip_id", "datetime_pickup_sk")
    cal = bounded_broadcast(dim_datetime.select("datetime_sk", F.col("date").alias("trip_date")), calendar_rows)
    return kept.join(cal, kept["datetime_pickup_sk"] == cal["datetime_sk"], "inner").select("trip_id", "trip_date")


def daily_counts(sample: DataFrame) -> DataFrame:
    """Sampled trips per date, ascending."""
    return (
        sample.groupBy("trip_date")
        .agg(F.count(F.lit(1)).cast("long").alias("trip_count"))
        .orderBy("trip_date")
    )


def equal_samples(trips: DataFrame, groups: list[str], k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``k`` trips of each group, or all if there are fewer.

    The trips with the smallest seeded hashes of their ids are taken, so the choice
    depends on the ids, ``k`` and the seed alone, and a larger ``k`` keeps those of a
    smaller one.  Every task passes on ``k`` trips per group at most.
    """
    order = Window.partitionBy(*groups).orderBy(F.xxhash64("trip_id", F.lit(seed)), "trip_id")
    return trips.withColumn("__place", F.row_number().over(order)).where(F.col("__place") <= k).drop("__place")
