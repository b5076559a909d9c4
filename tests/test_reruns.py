"""Reruns and repeated merges leave stored tables as they were."""

from __future__ import annotations

import datetime as dt

from tripstar import schemas
from tripstar.operators import cleaning
from tripstar.operators.dimensions import add_observed_timestamps, location_dimension
from tripstar.plans import code_list_jobs, hourly_jobs, staging_jobs
from tripstar.sources.tables import TripSources


def test_code_list_changes_apply_once(spark, small_dir):
    first = sorted(code_list_jobs.apply_code_list_changes(spark, small_dir).collect())
    second = sorted(code_list_jobs.apply_code_list_changes(spark, small_dir).collect())
    assert first == second
    codes = {(r.dimension, r.code): (r.sk, r.description) for r in first}
    assert codes[("dim_ratecode", "99")] == (7, "Unknown")
    assert codes[("dim_payment_type", "2")] == (2, "Cash")
    assert codes[("dim_vendor", "1")] == (1, "Creative Mobile Technologies, LLC")
    assert ("dim_store_and_fwd_flag", "YES") not in codes


def test_reloaded_versions_merge_to_the_newest(spark):
    t = dt.datetime(2025, 1, 2, 3, 4)
    base = {c: None for c in schemas.RAW_COLUMNS}
    rows = [
        dict(base, trip_id=1, vendorid=1, tpep_pickup_datetime=t, load_date=dt.date(2025, 2, 1)),
        dict(base, trip_id=2, vendorid=1, tpep_pickup_datetime=t, load_date=dt.date(2025, 3, 1)),
        dict(base, trip_id=3, vendorid=1, tpep_pickup_datetime=t, load_date=None),
        dict(base, trip_id=4, vendorid=2, tpep_pickup_datetime=t, load_date=dt.date(2025, 3, 1)),
        dict(base, trip_id=5, vendorid=2, tpep_pickup_datetime=t, load_date=dt.date(2025, 3, 1)),
    ]
    df = spark.createDataFrame([tuple(r[c] for c in schemas.RAW_COLUMNS) for r in rows], schemas.RAW_TRIPS)
    merged = cleaning.merge_reloaded_trips(df)
    assert sorted(r.trip_id for r in merged.collect()) == [3, 5]
    twice = cleaning.upsert_latest(merged, df)
    assert sorted(twice.collect()) == sorted(merged.collect())


def test_curated_table_rerun_changes_nothing(spark, small_dir):
    first = sorted(staging_jobs.dedup_reloaded_trips(spark, small_dir).collect())
    second = sorted(staging_jobs.dedup_reloaded_trips(spark, small_dir).collect())
    assert first == second


def test_location_dimension_rerun_keeps_keys(spark, small_dir):
    first = {r.location_id: r.location_sk for r in hourly_jobs.build_dim_location(spark, small_dir).collect()}
    second = {r.location_id: r.location_sk for r in hourly_jobs.build_dim_location(spark, small_dir).collect()}
    assert first == second and len(first) == 265


def test_location_dimension_adds_only_new_ids(spark):
    old = location_dimension(spark.createDataFrame([(5, "B", "Z", "S")], schemas.ZONES))
    new = location_dimension(
        spark.createDataFrame([(5, "B2", "Z2", "S2"), (1, "A", "Y", "S")], schemas.ZONES), old
    )
    rows = {r.location_id: (r.location_sk, r.borough) for r in new.collect()}
    assert rows == {5: (1, "B"), 1: (2, "A")}


def test_observed_time_dimension_keeps_existing_keys(spark, small_dir):
    raw = TripSources(spark, small_dir).raw_trips()
    half = raw.where("trip_id % 2 = 0")
    first = add_observed_timestamps(None, half)
    full = add_observed_timestamps(first, raw)
    keys = {r.datetime_value: r.datetime_sk for r in first.collect()}
    after = {r.datetime_value: r.datetime_sk for r in full.collect()}
    assert all(after[v] == k for v, k in keys.items())
    assert len(after) == full.count() == len(set(after.values()))


def test_backfill_writes_a_raw_version_without_missing_labels(spark, small_dir):
    from tripstar.plans import raw_jobs
    from tripstar.plans.ingest_jobs import raw_table
    from tripstar.sources.tables import TableStore

    labels = raw_jobs.backfill_source_file(spark, small_dir)
    stored = TableStore.for_source(spark, small_dir).read(raw_jobs.backfilled_table(spark, small_dir))
    assert raw_table(spark, small_dir).read().where("source_file IS NULL").count() == 0
    raw = TripSources(spark, small_dir).raw_trips()
    assert stored.count() == raw.count() == labels.count()
    assert stored.where("source_file IS NULL").count() == 0
    assert stored.columns == raw.columns
    assert stored.drop("source_file").exceptAll(raw.drop("source_file")).count() == 0
