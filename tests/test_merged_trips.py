"""Trips merged into a stored hourly build give what one build over all trips gives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripstar.operators import reports
from tripstar.plans import ingest_jobs, streaming_jobs
from tripstar.plans.warehouse import hourly_warehouse, store_hourly_warehouse
from tripstar.sources.tables import TableStore, TripSources
from tripstar.streaming.merged import MergedWarehouse


def values(wh):
    return reports.fact_values(wh.fact, wh.dim_datetime, wh.dim_location, wh.code_dims, wh.calendar.rows)


def test_batches_of_any_cut_equal_one_build(spark, small_dir, tmp_path):
    raw, zones = TripSources(spark, small_dir).raw_trips(), TripSources(spark, small_dir).zones()
    middle = F.col("tpep_pickup_datetime").between(dt.datetime(2025, 2, 1), dt.datetime(2025, 2, 14, 12))
    base, arriving = raw.where(middle), raw.where(~middle | F.col("tpep_pickup_datetime").isNull())
    expected = values(hourly_warehouse(spark, raw, zones)).collect()
    for parts in (1, 3):
        store = TableStore(spark, str(tmp_path / f"store{parts}"))
        built = store_hourly_warehouse(store, hourly_warehouse(spark, base, zones))
        merged = MergedWarehouse(store, "merged", built, base, zones)
        for part in range(parts):
            batch = arriving.where(F.col("trip_id") % parts == part)
            merged.merge(batch, part)
            merged.merge(batch, part)  # replayed after a failure
        assert_same_rows(values(merged.read()).collect(), expected)


def test_reports_over_merged_trips_equal_the_monthly_refresh(spark, small_dir):
    refreshed = ingest_jobs.monthly_refresh_daily_counts(spark, small_dir).collect()
    for _ in range(2):
        wh = streaming_jobs.merged_warehouse(spark, small_dir)
        assert reports.daily_trip_counts(wh.fact, wh.dim_datetime, wh.calendar.rows).collect() == refreshed
    trips = streaming_jobs.merge_streamed_trips(spark, small_dir)
    assert trips.count() == trips.select("trip_id").distinct().count() == sum(r.trip_count for r in refreshed)
