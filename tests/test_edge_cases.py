"""Hand-written trips exercising every rule and measure of the hourly design.

Each case changes one thing from a base trip; the table lists whether the
hourly fact keeps it and, if so, its four derived measures.  The session
runs in New York time, so case 21 (the morning clocks spring forward) also
checks that all time arithmetic ignores the session zone.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tripstar import schemas
from tripstar.operators.facts import fact_v2, reject_reasons
from tripstar.plans.warehouse import hourly_warehouse

D = Decimal
T = dt.datetime

BASE = {
    "vendorid": 1,
    "tpep_pickup_datetime": T(2025, 1, 5, 10, 15),
    "tpep_dropoff_datetime": T(2025, 1, 5, 10, 35, 30),
    "passenger_count": 1,
    "trip_distance": 2.5,
    "ratecodeid": 1,
    "store_and_fwd_flag": "N",
    "pulocationid": 1,
    "dolocationid": 2,
    "payment_type": 1,
    "fare_amount": D("20.00"),
    "extra": D("1.00"),
    "mta_tax": D("0.50"),
    "tip_amount": D("4.00"),
    "tolls_amount": D("0.00"),
    "improvement_surcharge": D("1.00"),
    "total_amount": D("29.75"),
    "congestion_surcharge": D("2.50"),
    "airport_fee": D("0.00"),
    "cbd_congestion_fee": D("0.75"),
    "source_file": None,
    "load_date": dt.date(2025, 2, 1),
}

# case: (changes, reject reason or None, duration, tip ratio, extra charges, total less tax)
CASES = {
    1: ({}, None, "20.50", "0.2000", "4.00", "29.25"),
    2: ({"fare_amount": D("0")}, None, "20.50", None, "4.00", "29.25"),
    3: ({"fare_amount": D("-5")}, "negative_value"),
    4: ({"fare_amount": None}, "missing_value"),
    5: ({"trip_distance": 0.0}, None, "20.50", "0.2000", "4.00", "29.25"),
    6: ({"trip_distance": -0.1}, "negative_value"),
    7: ({"passenger_count": 0}, "passenger_count"),
    8: ({"passenger_count": 6}, None, "20.50", "0.2000", "4.00", "29.25"),
    9: ({"passenger_count": 7}, "passenger_count"),
    10: ({"passenger_count": None}, "missing_value"),
    11: ({"tpep_pickup_datetime": None}, "missing_value"),
    12: ({"tpep_dropoff_datetime": None}, "missing_value"),
    13: ({"tpep_dropoff_datetime": T(2025, 1, 5, 10, 5)}, None, "-10.00", "0.2000", "4.00", "29.25"),
    14: ({"mta_tax": None, "congestion_surcharge": None}, None, "20.50", "0.2000", "1.00", "29.75"),
    15: ({"tip_amount": None, "total_amount": None}, None, "20.50", None, "4.00", None),
    16: ({"fare_amount": D("32"), "tip_amount": D("1")}, None, "20.50", "0.0313", "4.00", "29.25"),
    17: ({"pulocationid": 999}, "unknown_zone"),
    18: ({"dolocationid": None}, "unknown_zone"),
    19: ({"payment_type": 0}, "unknown_code"),
    20: ({"store_and_fwd_flag": "y"}, "unknown_code"),
    21: (
        {"tpep_pickup_datetime": T(2025, 3, 9, 1, 50), "tpep_dropoff_datetime": T(2025, 3, 9, 3, 10)},
        None, "80.00", "0.2000", "4.00", "29.25",
    ),
    22: (
        {"tpep_pickup_datetime": T(2025, 3, 31, 23, 50), "tpep_dropoff_datetime": T(2025, 4, 1, 0, 10)},
        "outside_calendar",
    ),
    23: (
        {"tpep_pickup_datetime": T(2024, 12, 31, 23, 55), "tpep_dropoff_datetime": T(2025, 1, 1, 0, 5)},
        None, "10.00", "0.2000", "4.00", "29.25",
    ),
}


@pytest.fixture(scope="module")
def edge_trips(spark):
    rows = []
    for case, spec in CASES.items():
        row = {**BASE, **spec[0], "trip_id": case}
        rows.append(tuple(row[c] for c in schemas.RAW_COLUMNS))
    return spark.createDataFrame(rows, schemas.RAW_TRIPS)


@pytest.fixture(scope="module")
def edge_zones(spark):
    return spark.createDataFrame([(1, "Calloway", "A", "Core Zone"), (2, "Riverbend", "B", "Outer Zone")],
                                 schemas.ZONES)


@pytest.fixture(scope="module")
def built(spark, edge_trips, edge_zones):
    return hourly_warehouse(spark, edge_trips, edge_zones)


def test_calendar_spans_first_to_last_pickup_hour(built):
    assert built.calendar.rows == 2161
    assert built.dim_datetime.count() == 2161
    first = built.dim_datetime.orderBy("datetime_sk").first()
    assert (first.datetime_sk, first.datetime_ts) == (1, T(2024, 12, 31, 23, 0))


def test_calendar_has_every_wall_clock_hour_once_across_daylight_saving(built):
    day = built.dim_datetime.where("date = DATE'2025-03-09'").collect()
    assert sorted(r.hour for r in day) == list(range(24))


def test_kept_trips_and_measures(built):
    fact = {r.trip_id: r for r in built.fact.collect()}
    kept = {case for case, spec in CASES.items() if spec[1] is None}
    assert set(fact) == kept
    for case in kept:
        _, _, duration, ratio, extra, total = CASES[case]
        row = fact[case]
        assert row.trip_duration_min == D(duration), case
        assert row.tip_percent == (None if ratio is None else D(ratio)), case
        assert row.extra_charges == D(extra), case
        assert row.total_amount_no_mta_tax == (None if total is None else D(total)), case


def test_each_dropped_trip_has_its_first_failed_rule(spark, built, edge_trips, edge_zones):
    reasons = {r.trip_id: r.reason for r in reject_reasons(edge_trips, edge_zones, built.calendar,
                                                           built.code_dims).collect()}
    expected = {case: spec[1] for case, spec in CASES.items() if spec[1] is not None}
    assert reasons == expected


def test_fact_and_rejects_partition_the_raw_rows(spark, built, edge_trips, edge_zones):
    fact_ids = {r.trip_id for r in built.fact.select("trip_id").collect()}
    rejected = {r.trip_id for r in reject_reasons(edge_trips, edge_zones, built.calendar,
                                                  built.code_dims).collect()}
    assert not fact_ids & rejected
    assert fact_ids | rejected == set(CASES)


def test_calendar_keys_equal_a_join_on_the_truncated_hour(spark, built):
    fact = fact_v2(built.valid_trips, built.calendar, built.dim_location, built.code_dims)
    by_key = {r.datetime_sk: r.datetime_ts for r in built.dim_datetime.collect()}
    trips = {r.trip_id: r for r in built.valid_trips.collect()}
    for row in fact.collect():
        pickup = trips[row.trip_id].tpep_pickup_datetime.replace(minute=0, second=0, microsecond=0)
        assert by_key[row.datetime_pickup_sk] == pickup
