"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<query>.sql`` file states in plain SQL (DuckDB dialect) what the job
of the same name returns, over the input tables registered as views under
their own names.  Files may include shared fragments, written
``{fragment_name}``; ``_hourly_warehouse.sql`` defines the hourly design's
tables as common table expressions, and ``{hourly_warehouse:NAME}`` builds
them over the common table ``NAME`` instead of ``taxi_trips``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _fragment(name: str) -> str:
    return (_HERE / f"_{name}.sql").read_text().strip()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def load(name: str) -> str:
    """The reference SQL of one query, with its fragments filled in."""
    text = (_HERE / f"{name}.sql").read_text()
    if "{hourly_warehouse:refreshed_trips}" in text:
        text = text.replace(
            "{hourly_warehouse:refreshed_trips}",
            _fragment("hourly_warehouse").replace("FROM taxi_trips", "FROM refreshed_trips"),
        )
    if "{hourly_warehouse}" in text:
        text = text.replace("{hourly_warehouse}", _fragment("hourly_warehouse"))
    if "{hourly_warehouse_dropoffs}" in text:
        text = text.replace(
            "{hourly_warehouse_dropoffs}",
            _fragment("hourly_warehouse").replace(
                "min(tpep_pickup_datetime) AS lo, max(tpep_pickup_datetime) AS hi FROM taxi_trips",
                "least(min(tpep_pickup_datetime), min(tpep_dropoff_datetime)) AS lo, "
                "greatest(max(tpep_pickup_datetime), max(tpep_dropoff_datetime)) AS hi FROM taxi_trips",
            ),
        )
    return text.strip()
