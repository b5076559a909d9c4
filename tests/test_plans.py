"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import datetime as dt

from tripstar import schemas
from tripstar.operators import cleaning, reports
from tripstar.plans import hourly_jobs
from tripstar.sources.tables import TripSources


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def test_fact_build_joins_only_by_broadcast(spark, small_dir):
    plan = physical(hourly_jobs.lazy_warehouse(spark, small_dir).fact)
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan
    assert plan.count("BroadcastHashJoin") >= 8


def test_fact_build_prunes_columns_and_pushes_filters(spark, small_dir):
    plan = physical(hourly_jobs.lazy_warehouse(spark, small_dir).fact)
    trip_scan = next(s for s in scans(plan) if "taxi_trips" in s)
    assert "IsNotNull(tpep_pickup_datetime)" in trip_scan
    read_schema = trip_scan.split("ReadSchema:")[1]
    for unused in ("airport_fee", "cbd_congestion_fee", "source_file"):
        assert unused not in read_schema


def test_dedup_limits_each_group_before_the_shuffle(spark, small_dir):
    raw = TripSources(spark, small_dir).raw_trips()
    plan = physical(cleaning.dedup_latest(cleaning.clean_trips(raw)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_fact_build_skips_the_row_shuffle_when_trip_ids_are_unique(spark, small_dir):
    plan = physical(hourly_jobs.lazy_warehouse(spark, small_dir).fact)
    assert "hashpartitioning(trip_id" not in plan
    assert "windowspecdefinition(trip_id" not in plan


def test_checked_dedup_still_merges_repeated_ids(spark):
    base = {c: None for c in schemas.RAW_COLUMNS}
    rows = [dict(base, trip_id=1, load_date=dt.date(2025, 1, 1)), dict(base, trip_id=1, load_date=dt.date(2025, 2, 1)),
            dict(base, trip_id=2, load_date=dt.date(2025, 1, 1))]
    df = spark.createDataFrame([tuple(r[c] for c in schemas.RAW_COLUMNS) for r in rows], schemas.RAW_TRIPS)
    kept = sorted((r.trip_id, r.load_date) for r in cleaning.dedup_latest_checked(df).collect())
    assert kept == [(1, dt.date(2025, 2, 1)), (2, dt.date(2025, 1, 1))]
    assert cleaning.repeated_keys(df) == 1


def test_reports_on_the_stored_fact_read_only_key_columns(spark, small_dir):
    built = hourly_jobs.reporting_warehouse(spark, small_dir)
    plan = physical(reports.daily_trip_counts(built.fact, built.dim_datetime, built.calendar.rows))
    fact_scan = next(s for s in scans(plan) if "datetime_pickup_sk" in s and "dim_datetime" not in s)
    assert fact_scan.split("ReadSchema:")[1].strip().startswith("struct<datetime_pickup_sk:bigint>")
    assert "SortMergeJoin" not in plan


def test_dedup_keeps_the_newest_copy_of_a_hot_key(spark):
    base = {c: None for c in schemas.RAW_COLUMNS}
    hot = [dict(base, trip_id=7, load_date=dt.date(2025, 1, 1) + dt.timedelta(days=i % 300)) for i in range(3000)]
    hot.append(dict(base, trip_id=7, load_date=None))
    cold = [dict(base, trip_id=1000 + i, load_date=dt.date(2025, 2, 1)) for i in range(6000)]
    rows = [tuple(r[c] for c in schemas.RAW_COLUMNS) for r in hot + cold]
    df = spark.createDataFrame(rows, schemas.RAW_TRIPS).repartition(8)
    kept = cleaning.dedup_latest(df)
    assert kept.count() == 6001
    winner = kept.where("trip_id = 7").collect()
    assert len(winner) == 1 and winner[0].load_date is None and winner[0].rn == 1


def test_date_window_filters_the_fact_scan_on_its_key(spark, small_dir):
    built = hourly_jobs.reporting_warehouse(spark, small_dir)
    keys = built.calendar.key_range(dt.date(2025, 2, 1), dt.date(2025, 2, 3))
    plan = physical(reports.daily_trip_counts(built.fact, built.dim_datetime, built.calendar.rows,
                                              dt.date(2025, 2, 1), dt.date(2025, 2, 3), key_range=keys))
    fact_scan = next(s for s in scans(plan) if "datetime_pickup_sk" in s and "dim_datetime" not in s)
    assert "GreaterThanOrEqual(datetime_pickup_sk" in fact_scan
    rows = hourly_jobs.daily_trip_counts_in_window(spark, small_dir, dt.date(2025, 2, 1), dt.date(2025, 2, 3))
    assert [r.trip_date for r in rows.collect()] == [dt.date(2025, 2, d) for d in (1, 2, 3)]
    empty = hourly_jobs.daily_trip_counts_in_window(spark, small_dir, dt.date(2025, 3, 5), dt.date(2025, 3, 1))
    assert empty.count() == 0


def test_calendar_key_range_clips_to_the_calendar(spark):
    from tripstar.operators.facts import HourlyCalendar

    cal = HourlyCalendar(dt.datetime(2025, 1, 1, 5), dt.datetime(2025, 1, 3, 2))
    assert cal.key_range(dt.date(2025, 1, 1), dt.date(2025, 1, 1)) == (1, 19)
    assert cal.key_range(dt.date(2025, 1, 2), None) == (20, cal.rows)
    assert cal.key_range(dt.date(2025, 2, 1), None) is None
