"""An empty raw table gives an empty calendar and fact and a header-only export."""

from __future__ import annotations

from tripstar import schemas
from tripstar.operators import profiling, reports
from tripstar.plans.warehouse import hourly_warehouse
from tripstar.sources import exports


def test_empty_trips(spark, tmp_path):
    raw = spark.createDataFrame([], schemas.RAW_TRIPS)
    zones = spark.createDataFrame([(1, "A", "B", "C")], schemas.ZONES)
    wh = hourly_warehouse(spark, raw, zones)
    assert wh.calendar.rows == 0
    assert wh.dim_datetime.count() == 0
    assert wh.fact.count() == 0
    assert profiling.row_count(raw).first().row_count == 0
    daily = reports.daily_trip_counts(wh.fact, wh.dim_datetime, wh.calendar.rows)
    path = exports.export_single_csv(daily, str(tmp_path / "export"), "trip_summary.csv", ["trip_date"])
    assert open(path, "rb").read() == b"trip_date,trip_count\r\n"


def test_export_lines_end_with_crlf_and_sort_by_date(spark, tmp_path, small_dir):
    from tripstar.plans import hourly_jobs

    daily = hourly_jobs.daily_trip_counts(spark, small_dir)
    path = exports.export_single_csv(daily, str(tmp_path / "export"), "trip_summary.csv", ["trip_date"])
    data = open(path, "rb").read()
    lines = data.split(b"\r\n")
    assert lines[0] == b"trip_date,trip_count" and lines[-1] == b""
    assert b"\n" not in data.replace(b"\r\n", b"")
    dates = [line.split(b",")[0] for line in lines[1:-1]]
    assert dates == sorted(dates) and len(dates) == daily.count()
