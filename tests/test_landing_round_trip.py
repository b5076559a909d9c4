"""Loading the delivered file agrees, value by value, with a plain-Python conversion."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from tripstar import schemas
from tripstar.plans import ingest_jobs


def expected_value(name: str, value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    if name in schemas.INT_COLUMNS:
        assert float(value) == int(value)
        return int(value)
    if name in schemas.MONEY_COLUMNS:
        return Decimal(repr(float(value))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if name == "trip_distance":
        return float(value)
    return value


def test_loaded_rows_match_a_python_conversion(spark, small_dir):
    loaded = ingest_jobs.ingest_landing_file(spark, small_dir).collect()
    table = pq.read_table(f"{small_dir}/landing_trips.parquet").to_pylist()
    by_name = [{k.lower(): v for k, v in row.items()} for row in table]
    assert len(loaded) == len(by_name)
    first = min(r.trip_id for r in loaded)
    assert sorted(r.trip_id for r in loaded) == list(range(first, first + len(loaded)))
    for row in loaded:
        source = by_name[row.trip_id - first]
        for name in schemas.REQUIRED_FILE_COLUMNS:
            assert getattr(row, name) == expected_value(name, source[name]), (row.trip_id, name)
        assert row.source_file == "landing_trips.parquet"
