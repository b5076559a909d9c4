"""A stopped or failed load leaves the published warehouse as it was."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tripstar.operators.dimensions import code_dimensions
from tripstar.operators.quality import QualityCheckFailed
from tripstar.plans import hourly_jobs
from tripstar.plans.warehouse import V2, hourly_warehouse, load_hourly_warehouse, store_hourly_warehouse
from tripstar.sources.tables import TableStore, TripSources


def test_unpublished_versions_are_invisible(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.replace("t", spark.range(3))
    store.stage("t", spark.range(10))
    assert store.read("t").count() == 3


def test_a_failed_check_publishes_nothing(spark, small_dir, tmp_path):
    sources = TripSources(spark, small_dir)
    store = TableStore(spark, str(tmp_path / "store"))
    good = store_hourly_warehouse(store, hourly_warehouse(spark, sources.raw_trips(), sources.zones()), V2, "f1")
    dims = code_dimensions(spark)
    # A vendor list with a repeated key, which would multiply fact rows.
    dims["dim_vendor"] = dims["dim_vendor"].unionByName(dims["dim_vendor"].limit(1))
    bad = hourly_warehouse(spark, sources.raw_trips(), sources.zones(), code_dims=dims)
    with pytest.raises(QualityCheckFailed):
        store_hourly_warehouse(store, bad, V2, "f2")
    assert load_hourly_warehouse(store, "f2", V2) is None
    kept = load_hourly_warehouse(store, "f1", V2)
    assert kept is not None and kept.fact.count() == good.fact.count()
    assert store.read(f"{V2}/dim_vendor").count() == 4


def test_a_null_in_a_required_column_publishes_nothing(spark, small_dir, tmp_path):
    sources, store = TripSources(spark, small_dir), TableStore(spark, str(tmp_path / "store"))
    built = hourly_warehouse(spark, sources.raw_trips(), sources.zones())
    one = built.fact.agg(F.min("trip_sk")).first()[0]
    bad = replace(built, fact=built.fact.withColumn("vendor_sk", F.when(F.col("trip_sk") != one, F.col("vendor_sk"))))
    with pytest.raises(QualityCheckFailed, match="fact_taxi_trips.vendor_sk"):
        store_hourly_warehouse(store, bad, V2, "f1")
    assert not store.exists(f"{V2}/fact_taxi_trips")
    # Without any trip there is nothing to object to.
    none = hourly_warehouse(spark, sources.raw_trips().where("fare_amount < -1000000"), sources.zones())
    assert store_hourly_warehouse(store, none, V2, "f2").fact.count() == 0


def test_reports_rebuild_after_a_stop_between_tables(spark, small_dir):
    built = hourly_jobs.reporting_warehouse(spark, small_dir)
    store = TableStore.for_source(spark, small_dir)
    # A newer fact staged by a stopped build is never read by reports.
    store.stage(f"{V2}/fact_taxi_trips", built.fact.limit(1))
    again = hourly_jobs.reporting_warehouse(spark, small_dir)
    assert again.fact.count() == built.fact.count()
