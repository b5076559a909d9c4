"""Published copies, samples and their error bounds."""

from __future__ import annotations

import math

from tripstar.plans import hourly_jobs, publish_jobs


def test_published_dimensions_widen_integers_and_convert_the_flag(spark, small_dir):
    rows = publish_jobs.publish_dimensions(spark, small_dir).collect()
    types = {(r.table_name, r.column_name): r.data_type for r in rows}
    assert types[("dim_location", "location_id")] == "bigint"
    assert types[("dim_datetime", "hour")] == "bigint"
    assert types[("dim_store_and_fwd_flag", "flag_value")] == "boolean"
    assert ("dim_store_and_fwd_flag", "store_and_fwd_flag_sk") in types
    assert ("dim_store_and_fwd_flag", "flag_description") in types
    assert not [t for t in types.values() if t == "int"]


def test_replication_counts_match_and_reruns_replace(spark, small_dir):
    first = {r.table_name: (r.source_rows, r.target_rows) for r in publish_jobs.replicate_warehouse(spark, small_dir).collect()}
    again = {r.table_name: (r.source_rows, r.target_rows) for r in publish_jobs.replicate_warehouse(spark, small_dir).collect()}
    assert first == again
    assert list(first)[-1] == "fact_taxi_trips"
    assert all(source == target for source, target in first.values())


def test_sampled_counts_stay_within_their_bound(spark, medium_dir):
    fraction = 0.1
    full = {r.trip_date: r.trip_count for r in hourly_jobs.daily_trip_counts(spark, medium_dir).collect()}
    sample = publish_jobs.build_sampled_trips(spark, medium_dir, fraction)
    n = sum(full.values())
    kept = sample.count()
    assert abs(kept - n * fraction) <= 4 * math.sqrt(n * fraction * (1 - fraction))
    assert sample.select("trip_id").distinct().count() == kept
    daily = {r.trip_date: r.trip_count for r in publish_jobs.sampled_daily_trip_counts(spark, medium_dir).collect()}
    assert set(daily) <= set(full)
    for day, count in daily.items():
        expected = full[day] * fraction
        assert abs(count - expected) <= 4 * math.sqrt(full[day] * fraction * (1 - fraction)) + 1
    assert sum(daily.values()) == kept


def test_copies_in_any_format_keep_rows_and_values(spark, tmp_path):
    from tripstar.sources.exports import copy_tables

    df = spark.createDataFrame([(1, "a", 1.5), (2, None, None)], "k long, s string, d double")
    for fmt in ["parquet", "orc", "json", "csv"]:
        report = copy_tables(spark, {"t": df}, str(tmp_path / fmt), fmt, version="v1")
        assert report == [("t", 2, 2)]
        back = spark.read.schema(df.schema).format(fmt).option("header", True).load(str(tmp_path / fmt / "t" / "v1"))
        assert sorted(back.collect()) == sorted(df.collect())


def test_replication_to_orc_counts_every_table(spark, small_dir):
    rows = publish_jobs.replicate_warehouse(spark, small_dir, fmt="orc").collect()
    assert [r.table_name for r in rows][-1] == "fact_taxi_trips" and len(rows) == 7
    assert all(r.source_rows == r.target_rows for r in rows)
