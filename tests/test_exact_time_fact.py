"""The exact-time fact of a few made-up trips: every row stays, and lookups that miss leave null keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tripstar import schemas
from tripstar.operators.dimensions import code_dimensions, location_dimension
from tripstar.operators.facts import fact_v1


def test_keys_of_known_unknown_and_missing_codes(spark):
    zones = spark.createDataFrame([(10, "B", "Z", "S"), (20, "B", "Y", "S")], schemas.ZONES)
    start = dt.datetime(1970, 1, 1, 0, 0, 2)
    rows = [
        (1, 1, start, start, 99, "Y", 10, 20, 6),
        (2, 7, start, None, 1, "y", 20, 30, 0),
        (3, None, None, start, None, None, None, None, None),
        (3, 5, start, start, 7, "N", 10, 10, 2),
    ]
    names = ["trip_id", "vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "ratecodeid", "store_and_fwd_flag",
             "pulocationid", "dolocationid", "payment_type"]
    known = [dict(zip(names, row, strict=True)) | {"fare_amount": Decimal("1.50")} for row in rows]
    raw = spark.createDataFrame([tuple(r.get(c) for c in schemas.RAW_COLUMNS) for r in known], schemas.RAW_TRIPS)
    fact = fact_v1(raw, location_dimension(zones), code_dimensions(spark))
    keys = ["trip_sk", "vendor_sk", "pickup_datetime_sk", "dropoff_datetime_sk", "ratecode_sk", "store_and_fwd_sk",
            "pu_location_sk", "do_location_sk", "payment_type_sk"]
    found = [tuple(r) for r in fact.select(*keys).collect()]
    assert sorted(found, key=repr) == sorted([
        (1, 1, 2_000_000, 2_000_000, 7, 1, 1, 2, 6),
        (2, 4, 2_000_000, None, 1, None, 2, None, None),
        (3, None, None, 2_000_000, None, None, None, None, None),
        (3, None, 2_000_000, 2_000_000, None, 2, 1, 1, 2),
    ], key=repr)
    assert {r.fare_amount for r in fact.collect()} == {Decimal("1.50")}
