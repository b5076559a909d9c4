"""Reading monthly files and lookups, the flag retype, date windows and dense keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar import schemas
from tripstar.operators import keys, profiling, reports
from tripstar.sources import landing
from tripstar.sources.tables import ZoneIdError, checked_zones, read_zone_lookup_csv
from tests.test_ingest import FILE_COLUMNS, base_row, write_file


def test_monthly_files_with_drifting_types_union(spark, tmp_path):
    as_long = [(n, T.LongType()) if n == "passenger_count" else (n, t) for n, t in FILE_COLUMNS]
    write_file(spark, tmp_path, "yellow_tripdata_2025-01.parquet", [base_row(passenger_count=2)], as_long)
    write_file(spark, tmp_path, "yellow_tripdata_2025-02.parquet", [base_row(passenger_count=3.0)])
    rows = landing.scan_monthly(spark, str(tmp_path), 2025, [1, 2]).collect()
    assert sorted((r.source_file, r.passenger_count) for r in rows) == [
        ("yellow_tripdata_2025-01.parquet", 2), ("yellow_tripdata_2025-02.parquet", 3)]


def test_zone_lookup_csv_keeps_names_exactly(spark, tmp_path):
    path = tmp_path / "zones.csv"
    # Invented zone names for the test.
    path.write_text('LocationID,Borough,Zone,service_zone\n1,North, Upper Field ,Core Zone\n2,N/A,,\n')
    rows = checked_zones(read_zone_lookup_csv(spark, str(path))).orderBy("locationid").collect()
    assert rows[0].zone == " Upper Field " and rows[1].borough == "N/A" and rows[1].zone is None
    assert checked_zones(read_zone_lookup_csv(spark, str(path))).schema == schemas.ZONES


@pytest.mark.parametrize("ids", [["1", "1"], ["1", None], ["1", "1.5"], ["1", "x"]])
def test_zone_lookup_with_unusable_ids_is_refused(spark, ids):
    zones = spark.createDataFrame([(i, "b", "z", "s") for i in ids], "locationid string, borough string, zone string, service_zone string")
    with pytest.raises(ZoneIdError):
        checked_zones(zones)


def test_flag_retype_refuses_long_flags(spark):
    ok = spark.createDataFrame([("Y",), ("y",), (None,)], "store_and_fwd_flag string")
    assert profiling.retype_store_and_fwd_flag(ok).count() == 3
    bad = spark.createDataFrame([("YES",), ("N",)], "store_and_fwd_flag string")
    with pytest.raises(profiling.FlagLengthError):
        profiling.retype_store_and_fwd_flag(bad)


def test_filter_dates_is_inclusive_and_empty_when_reversed(spark):
    days = spark.createDataFrame([(dt.date(2025, 1, d),) for d in range(1, 11)], "trip_date date")
    assert reports.filter_dates(days, dt.date(2025, 1, 3), dt.date(2025, 1, 5)).count() == 3
    assert reports.filter_dates(days, dt.date(2025, 1, 5), dt.date(2025, 1, 3)).count() == 0
    assert reports.filter_dates(days, None, None).count() == 10


def test_dense_keys_follow_the_order_whatever_the_partitioning(spark):
    ids = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("value"))
    a = keys.assign_dense_keys(ids.repartition(7), ["value"], "sk", start=10)
    b = keys.assign_dense_keys(ids.repartition(3), ["value"], "sk", start=10)
    rows_a = {r.value: r.sk for r in a.collect()}
    rows_b = {r.value: r.sk for r in b.collect()}
    assert rows_a == rows_b
    assert sorted(rows_a.values()) == list(range(10, 5010))
    assert all(rows_a[v] == v + 10 for v in rows_a)
