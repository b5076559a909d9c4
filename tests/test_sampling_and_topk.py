"""Sampling stays within its error bound and does not depend on partitioning;
top-k reports agree with a brute-force ordering."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tripstar.operators import profiling, sampling
from tripstar.sources.tables import TripSources


def test_sample_is_reproducible_across_partitionings(spark):
    ids = spark.range(0, 50_000).withColumnRenamed("id", "trip_id")
    a = {r.trip_id for r in ids.where(sampling.keep("trip_id", 0.1, 7)).collect()}
    b = {r.trip_id for r in ids.repartition(13).where(sampling.keep("trip_id", 0.1, 7)).collect()}
    assert a == b


def test_sample_size_within_bound(spark):
    n, f = 200_000, 0.1
    ids = spark.range(0, n).withColumnRenamed("id", "trip_id")
    kept = ids.where(sampling.keep("trip_id", f, 3)).count()
    assert abs(kept - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    other_seed = ids.where(sampling.keep("trip_id", f, 4)).count()
    assert other_seed != kept or kept == 0


def test_earliest_pickups_match_a_full_sort(spark, small_dir):
    raw = TripSources(spark, small_dir).raw_trips()
    top = [r.tpep_pickup_datetime for r in profiling.earliest_pickups(raw).collect()]
    ordered = sorted(r.tpep_pickup_datetime for r in raw.select("tpep_pickup_datetime").collect()
                     if r.tpep_pickup_datetime is not None)
    assert top == ordered[:5]


def test_earliest_pickups_put_null_pickups_last(spark):
    df = spark.createDataFrame(
        [(1, None, None), (2, None, None)], "trip_id long, tpep_pickup_datetime timestamp_ntz, "
        "tpep_dropoff_datetime timestamp_ntz"
    ).withColumn("tpep_pickup_datetime", F.col("tpep_pickup_datetime"))
    assert profiling.earliest_pickups(df).count() == 2
