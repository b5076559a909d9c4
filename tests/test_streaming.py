"""Streaming jobs match their batch counterparts and resume without double counting."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tripstar import schemas
from tripstar.operators.dimensions import code_dimensions, location_dimension
from tripstar.operators.facts import HourlyCalendar
from tripstar.plans import hourly_jobs, ingest_jobs, streaming_jobs
from tripstar.plans.ingest_jobs import raw_table
from tripstar.plans.warehouse import V2_REFRESHED
from tripstar.sources.tables import LOAD_LOG_SCHEMA, RawTripsTable, TableStore
from tripstar.streaming import live


def test_live_daily_counts_survive_a_restart(spark, small_dir):
    first = sorted(streaming_jobs.streaming_daily_counts(spark, small_dir).collect())
    again = sorted(streaming_jobs.streaming_daily_counts(spark, small_dir).collect())
    assert first == again
    assert sum(r.trip_count for r in first) >= hourly_jobs.build_fact_trips_v2(spark, small_dir).count()


def test_live_heat_map_has_at_most_168_cells(spark, small_dir):
    cells = streaming_jobs.streaming_hour_weekday_density(spark, small_dir).collect()
    assert 0 < len(cells) <= 168
    assert all(0 <= r.day_of_week <= 6 and 0 <= r.hour <= 23 for r in cells)


def test_resumable_ingest_loads_each_file_once(spark, small_dir):
    first = streaming_jobs.ingest_files_resumable(spark, small_dir).count()
    second = streaming_jobs.ingest_files_resumable(spark, small_dir).count()
    assert first == second == spark.read.parquet(f"{small_dir}/landing_trips.parquet").count()


def test_streamed_fact_rows_are_keyed_like_the_batch_fact(spark, small_dir):
    streamed = streaming_jobs.streaming_fact_v2_append(spark, small_dir)
    assert streamed.columns == hourly_jobs.build_fact_trips_v2(spark, small_dir).columns
    again = streaming_jobs.streaming_fact_v2_append(spark, small_dir)
    assert again.count() == streamed.count() > 0
    assert streamed.select("trip_id").distinct().count() == streamed.count()
    calendar = hourly_jobs.reporting_warehouse(spark, small_dir).calendar
    pickups = {r.trip_id: r.tpep_pickup_datetime for r in raw_table(spark, small_dir).read().collect()}
    for row in streamed.collect():
        hour = pickups[row.trip_id].replace(minute=0, second=0, microsecond=0)
        assert row.datetime_pickup_sk == (hour - calendar.lo) // dt.timedelta(hours=1) + 1


def test_a_report_leaves_the_refreshed_fact_stored(spark, small_dir):
    ingest_jobs.monthly_refresh_daily_counts(spark, small_dir).count()
    store = TableStore.for_source(spark, small_dir)
    refreshed = store.read(f"{V2_REFRESHED}/fact_taxi_trips").count()
    reported = sum(r.trip_count for r in hourly_jobs.daily_trip_counts(spark, small_dir).collect())
    assert store.read(f"{V2_REFRESHED}/fact_taxi_trips").count() == refreshed > reported


def test_streamed_facts_do_not_depend_on_the_batches(spark, tmp_path):
    start = dt.datetime(2025, 4, 1)
    zones = spark.createDataFrame([(1, "B", "Z", "S"), (2, "B", "Y", "S")], schemas.ZONES)
    base = dict.fromkeys(schemas.RAW_COLUMNS) | {
        "vendorid": 1, "passenger_count": 1, "trip_distance": 1.0, "ratecodeid": 1, "store_and_fwd_flag": "N",
        "pulocationid": 1, "dolocationid": 2, "payment_type": 1, "fare_amount": Decimal(5), "total_amount": Decimal(6),
    }
    raw = RawTripsTable(spark, [], str(tmp_path / "raw"))
    for load in range(3):  # each trip ends five hours after it starts, past the pickups of its own load
        pickup = start + dt.timedelta(hours=4 * load + 1)
        row = base | {"trip_id": load, "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": pickup + dt.timedelta(hours=5)}
        rows = spark.createDataFrame([tuple(row[c] for c in schemas.RAW_COLUMNS)], schemas.RAW_TRIPS)
        raw.append(rows, f"{load}.parquet", str(load), load)
    facts = []
    for files in (1, 100):
        store = TableStore(spark, str(tmp_path / f"store{files}"))
        live.append_fact(
            live.read_arriving(spark, raw.log_path, LOAD_LOG_SCHEMA, files), zones, HourlyCalendar(start, start),
            location_dimension(zones), code_dimensions(spark), store, "hours", store.table_path("fact"),
            store.stream_checkpoint("fact"),
            trips_of=lambda loads: raw.read_loads([r["folder"] for r in loads.collect()]),
        ).awaitTermination()
        facts.append(sorted(live.read_appended_fact(spark, store.table_path("fact")).collect()))
    assert facts[0] == facts[1]
    assert [r.trip_id for r in facts[0]] == [0]  # the others end after the last pickup hour, 09:00
