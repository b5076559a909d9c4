"""Reports reuse a stored hourly build only while its inputs and code are unchanged."""

from __future__ import annotations

import os
import shutil

from tripstar.operators import reports
from tripstar.plans import hourly_jobs
from tripstar.plans.warehouse import V2, load_hourly_warehouse
from tripstar.sources.tables import TableStore


def test_stored_build_is_reused_and_invalidated(spark, small_dir, tmp_path):
    folder = tmp_path / "inputs"
    folder.mkdir()
    for name in ["taxi_trips", "taxi_zones"]:
        shutil.copy(f"{small_dir}/{name}.parquet", folder / f"{name}.parquet")
    source = str(folder)
    store = TableStore.for_source(spark, source)

    first = hourly_jobs.reporting_warehouse(spark, source)
    fingerprint = hourly_jobs.inputs_fingerprint(spark, source)
    again = load_hourly_warehouse(store, fingerprint, V2)
    assert again is not None and again.calendar == first.calendar
    assert sorted(again.fact.collect()) == sorted(first.fact.collect())

    # A replaced input file changes the fingerprint, so the stored build is stale.
    (folder / "taxi_zones.parquet").unlink()
    shutil.copy(f"{small_dir}/taxi_zones.parquet", folder / "taxi_zones.parquet")
    os.utime(folder / "taxi_zones.parquet", (1, 1))
    changed = hourly_jobs.inputs_fingerprint(spark, source)
    assert changed != fingerprint
    assert load_hourly_warehouse(store, changed, V2) is None
    hourly_jobs.reporting_warehouse(spark, source)
    assert load_hourly_warehouse(store, changed, V2) is not None


def test_reports_match_with_and_without_a_stored_build(spark, small_dir):
    lazy = hourly_jobs.lazy_warehouse(spark, small_dir)
    direct = sorted(reports.daily_trip_counts(lazy.fact, lazy.dim_datetime, lazy.calendar.rows).collect())
    stored = sorted(hourly_jobs.daily_trip_counts(spark, small_dir).collect())
    assert direct == stored


def test_stored_build_as_sql_views(spark, small_dir):
    from tripstar.plans.warehouse import register_views

    built = hourly_jobs.reporting_warehouse(spark, small_dir)
    names = register_views({**built.dimensions(), "fact_taxi_trips": built.fact}, "dw_v2")
    assert "dw_v2_fact_taxi_trips" in names and "dw_v2_dim_datetime" in names
    by_sql = spark.sql(
        "SELECT d.date AS trip_date, count(*) AS trip_count FROM dw_v2_fact_taxi_trips f "
        "JOIN dw_v2_dim_datetime d ON d.datetime_sk = f.datetime_pickup_sk GROUP BY d.date"
    ).collect()
    direct = hourly_jobs.daily_trip_counts(spark, small_dir).collect()
    assert sorted(tuple(r) for r in by_sql) == sorted(tuple(r) for r in direct)
