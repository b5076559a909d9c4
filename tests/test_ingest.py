"""Loading delivered monthly files: conforming, failures and reloads.

The files are small invented trip files written by the tests.
"""

from __future__ import annotations

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar import schemas
from tripstar.sources import landing
from tripstar.sources.tables import RawTripsTable
from tripstar.streaming import live

FILE_COLUMNS = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
    ("cbd_congestion_fee", T.DoubleType()),
]
PICKUP = dt.datetime(2025, 4, 2, 8, 0)


def base_row(**changes):
    row = {
        "VendorID": 2, "tpep_pickup_datetime": PICKUP, "tpep_dropoff_datetime": PICKUP + dt.timedelta(minutes=9),
        "passenger_count": 1.0, "trip_distance": 1.2, "RatecodeID": 1.0, "store_and_fwd_flag": "N",
        "PULocationID": 1, "DOLocationID": 2, "payment_type": 1, "fare_amount": 10.0, "extra": 0.0,
        "mta_tax": 0.5, "tip_amount": 2.0, "tolls_amount": 0.0, "improvement_surcharge": 1.0,
        "total_amount": 13.5, "congestion_surcharge": 0.0, "Airport_fee": 1.75, "cbd_congestion_fee": 0.75,
    }
    row.update(changes)
    return row


def write_file(spark, folder, name, rows, columns=FILE_COLUMNS):
    schema = T.StructType([T.StructField(n, t) for n, t in columns])
    path = f"{folder}/{name}"
    spark.createDataFrame([tuple(r.get(n) for n, _ in columns) for r in rows], schema) \
        .coalesce(1).write.parquet(path)
    return path


@pytest.fixture
def raw(spark, tmp_path):
    seed = spark.createDataFrame([], schemas.RAW_TRIPS)
    base = str(tmp_path / "base")
    seed.write.parquet(base)
    return RawTripsTable(spark, [base], str(tmp_path / "appended"))


def test_conforms_names_types_and_lineage(spark, tmp_path, raw):
    path = write_file(spark, tmp_path, "yellow_tripdata_2025-04.parquet", [
        base_row(),
        base_row(passenger_count=float("nan"), trip_distance=float("nan"), tip_amount=float("nan")),
        base_row(fare_amount=1.005),
    ])
    rows = landing.ingest_file(spark, path, raw, load_date=dt.date(2025, 5, 1)).orderBy("trip_id").collect()
    assert [r.trip_id for r in rows] == [1, 2, 3]
    first, second, third = rows
    assert first.passenger_count == 1 and first.ratecodeid == 1 and first.payment_type == 1
    assert first.airport_fee == Decimal("1.75")
    assert first.source_file == "yellow_tripdata_2025-04.parquet"
    assert first.load_date == dt.date(2025, 5, 1)
    assert second.passenger_count is None and second.trip_distance is None and second.tip_amount is None
    assert third.fare_amount == Decimal("1.01")


def test_absent_fee_column_loads_zero_and_nulls_stay(spark, tmp_path, raw):
    no_cbd = [c for c in FILE_COLUMNS if c[0] != "cbd_congestion_fee"]
    a = write_file(spark, tmp_path, "a.parquet", [base_row()], no_cbd)
    b = write_file(spark, tmp_path, "b.parquet", [base_row(cbd_congestion_fee=None)])
    loaded = landing.ingest_files(spark, [a, b], raw).collect()
    by_file = {r.source_file: r for r in loaded}
    assert by_file["a.parquet"].cbd_congestion_fee == Decimal("0.00")
    assert by_file["b.parquet"].cbd_congestion_fee is None


def test_shuffled_and_extra_columns_give_the_twenty_in_order(spark, tmp_path, raw):
    columns = list(reversed(FILE_COLUMNS)) + [("note", T.StringType())]
    path = write_file(spark, tmp_path, "c.parquet", [dict(base_row(), note="x")], columns)
    df = landing.ingest_file(spark, path, raw)
    assert df.columns == schemas.RAW_COLUMNS
    assert df.count() == 1


def test_missing_column_names_column_and_file(spark, tmp_path, raw):
    columns = [c for c in FILE_COLUMNS if c[0] != "fare_amount"]
    path = write_file(spark, tmp_path, "d.parquet", [base_row()], columns)
    with pytest.raises(landing.MissingColumnError, match="fare_amount.*d.parquet"):
        landing.ingest_file(spark, path, raw)


@pytest.mark.parametrize("change", [{"passenger_count": 1.5}, {"RatecodeID": 2.5}, {"fare_amount": 1e9}])
def test_fraction_or_overflow_fails_and_commits_nothing(spark, tmp_path, raw, change):
    path = write_file(spark, tmp_path, "e.parquet", [base_row(), base_row(**change)])
    with pytest.raises(PySparkException):
        landing.ingest_file(spark, path, raw)
    assert raw.read().count() == 0


def test_reloading_a_file_appends_nothing(spark, tmp_path, raw):
    path = write_file(spark, tmp_path, "f.parquet", [base_row(), base_row()])
    first = landing.ingest_file(spark, path, raw).collect()
    again = landing.ingest_file(spark, path, raw).collect()
    assert len(first) == 2 and sorted(first) == sorted(again)
    assert raw.read().count() == 2


def test_new_keys_follow_the_largest_existing_key(spark, tmp_path, raw):
    a = write_file(spark, tmp_path, "g1.parquet", [base_row()] * 3)
    b = write_file(spark, tmp_path, "g2.parquet", [base_row()] * 2)
    landing.ingest_files(spark, [a, b], raw)
    ids = sorted(r.trip_id for r in raw.read().collect())
    assert ids == [1, 2, 3, 4, 5]


def test_type_check_counts_failed_values(spark, tmp_path):
    path = write_file(spark, tmp_path, "h.parquet", [
        base_row(passenger_count=1.5), base_row(passenger_count=float("nan")),
        base_row(fare_amount=99999999.995), base_row(store_and_fwd_flag="YES"), base_row(),
    ])
    report = {r.column_name: r for r in landing.column_type_check(spark.read.parquet(path)).collect()}
    assert len(report) == 20
    assert report["passenger_count"].failed_rows == 1
    assert report["fare_amount"].failed_rows == 1
    assert report["store_and_fwd_flag"].failed_rows == 1
    assert report["payment_type"].data_type == "bigint" and report["payment_type"].expected_type == "int"
    assert report["airport_fee"].expected_type == "decimal(10,2)"


def test_duplicate_report_treats_nan_and_null_as_equal(spark, tmp_path):
    nan = float("nan")
    path = write_file(spark, tmp_path, "i.parquet", [
        base_row(tip_amount=nan), base_row(tip_amount=nan), base_row(store_and_fwd_flag=None),
        base_row(store_and_fwd_flag=None), base_row(store_and_fwd_flag=None), base_row(),
    ])
    row = landing.duplicate_report(spark.read.parquet(path)).first()
    assert (row.total_rows, row.distinct_rows, row.repeated_rows) == (6, 3, 3)
    assert not math.isnan(row.total_rows)


def test_loaded_rows_are_lazy_and_keep_file_positions(spark, tmp_path):
    path = write_file(spark, tmp_path, "j.parquet", [base_row(PULocationID=i) for i in range(1, 6)])
    rows = landing.loaded_rows(spark.read.parquet(path), path, 100).orderBy("trip_id").collect()
    assert [(r.trip_id, r.pulocationid) for r in rows] == [(100 + i, i + 1) for i in range(5)]
    assert rows[0].load_date == spark.range(1).select(F.current_date()).first()[0]


def test_a_load_that_stopped_half_way_is_done_again(spark, tmp_path, raw):
    path = write_file(spark, tmp_path, "k.parquet", [base_row()] * 3)
    rows = landing.loaded_rows(spark.read.parquet(path), path, 1, source_name="k.parquet")
    rows.limit(2).write.parquet(f"{raw.append_path}/load-stopped")  # written, but not yet in the log
    assert raw.read().count() == 0
    assert landing.ingest_file(spark, path, raw).count() == raw.read().count() == 3
    other = write_file(spark, tmp_path, "l.parquet", [base_row()])
    landing.ingest_file(spark, other, raw)
    assert sorted(r.trip_id for r in raw.read().collect()) == [1, 2, 3, 4]


def test_a_new_month_under_an_old_name_is_loaded(spark, tmp_path, raw):
    (tmp_path / "april").mkdir()
    (tmp_path / "may").mkdir()
    april = write_file(spark, tmp_path / "april", "trips.parquet", [base_row()] * 2)
    may = write_file(spark, tmp_path / "may", "trips.parquet", [base_row(PULocationID=9)] * 3)
    assert landing.ingest_file(spark, april, raw).count() == 2
    assert {r.pulocationid for r in landing.ingest_file(spark, may, raw).collect()} == {9}
    assert raw.read().count() == 5


def test_a_file_that_the_base_holds_is_not_loaded_again(spark, tmp_path):
    path = write_file(spark, tmp_path, "m.parquet", [base_row(), base_row(), base_row(PULocationID=7)])
    rows = landing.loaded_rows(spark.read.parquet(path), path, 50, source_name="m.parquet")
    rows.write.parquet(str(tmp_path / "base"))
    raw = RawTripsTable(spark, [str(tmp_path / "base")], str(tmp_path / "appended"))
    assert sorted(r.trip_id for r in landing.ingest_file(spark, path, raw).collect()) == [50, 51, 52]
    assert raw.read().count() == 3


def test_keys_stay_new_when_the_base_grows(spark, tmp_path, raw):
    landing.ingest_file(spark, write_file(spark, tmp_path, "n.parquet", [base_row()]), raw)
    more = write_file(spark, tmp_path, "o.parquet", [base_row()] * 5)
    landing.loaded_rows(spark.read.parquet(more), more, 100).write.mode("append").parquet(raw.base_paths[0])
    new = landing.ingest_file(spark, write_file(spark, tmp_path, "p.parquet", [base_row(extra=1.0)] * 2), raw)
    assert sorted(r.trip_id for r in new.collect()) == [105, 106]


def test_streamed_deliveries_are_checked_one_by_one(spark, tmp_path, raw):
    folder, progress = tmp_path / "arriving", str(tmp_path / "progress")
    folder.mkdir()
    long_counts = [(n, T.LongType() if n == "passenger_count" else t) for n, t in FILE_COLUMNS if n != "Airport_fee"]
    write_file(spark, folder, "a.parquet", [base_row()])
    live.ingest_arriving_files(spark, f"{folder}/*.parquet", raw, progress).awaitTermination()
    write_file(spark, folder, "b.parquet", [base_row(passenger_count=3)], long_counts)
    live.ingest_arriving_files(spark, f"{folder}/*.parquet", raw, progress).awaitTermination()
    rows = {r.source_file: r for r in raw.read().collect()}
    assert len(rows) == raw.read().count() == 2
    assert (rows["b.parquet"].passenger_count, rows["b.parquet"].airport_fee) == (3, Decimal("0.00"))
    write_file(spark, folder, "c.parquet", [base_row()], [c for c in FILE_COLUMNS if c[0] != "fare_amount"])
    with pytest.raises(PySparkException, match="fare_amount.*c.parquet"):
        live.ingest_arriving_files(spark, f"{folder}/*.parquet", raw, progress).awaitTermination()


def test_a_delivery_copied_again_is_not_loaded_again(spark, tmp_path, raw):
    path = write_file(spark, tmp_path, "q.parquet", [base_row(), base_row(), base_row(PULocationID=7)])
    first = sorted(landing.ingest_file(spark, path, raw).collect())
    (tmp_path / "later").mkdir()
    rows = [base_row(PULocationID=7), base_row(), base_row()]
    copy = write_file(spark, tmp_path / "later", "q.parquet", rows)  # the same rows in another file
    assert sorted(landing.ingest_file(spark, copy, raw).collect()) == first
    assert raw.read().count() == 3
    (tmp_path / "changed").mkdir()
    changed = write_file(spark, tmp_path / "changed", "q.parquet", [*rows[:2], base_row(extra=2.5)])
    assert landing.ingest_file(spark, changed, raw).count() == 3
    assert raw.read().count() == raw.read().select("trip_id").distinct().count() == 6


def test_loads_at_the_same_time_get_different_keys(spark, tmp_path, raw):
    paths = [write_file(spark, tmp_path, f"r{i}.parquet", [base_row(PULocationID=i)] * (i + 2)) for i in range(5)]
    with ThreadPoolExecutor(len(paths)) as pool:
        list(pool.map(lambda path: landing.ingest_file(spark, path, raw), paths))
    ids = [r.trip_id for r in raw.read().collect()]
    assert len(ids) == len(set(ids)) == sum(i + 2 for i in range(5))
