"""Helpers to compare Spark results with rows from another engine."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb


def duckdb_rows(source_dir: str, sql: str, tables: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the input tables registered as views."""
    con = duckdb.connect()
    for name in tables or ["taxi_trips", "taxi_zones", "landing_trips", "landing_trips_2024_12", "code_entries", "table_versions",
                           "reloaded_trips"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    return names, [tuple(r) for r in result.fetchall()]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, repr(v)) for v in r))


def assert_same_rows(actual, expected, float_tol: float = 1e-9) -> None:
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re in zip(a, e):
        assert len(ra) == len(re), f"widths differ: {ra} vs {re}"
        for va, ve in zip(ra, re):
            if isinstance(va, float) and isinstance(ve, float):
                assert abs(va - ve) <= float_tol * max(1.0, abs(ve)), f"{ra} vs {re}"
            else:
                assert va == ve, f"{ra} vs {re}"
