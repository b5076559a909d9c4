"""Wall-clock time functions give the same results in every session time zone."""

from __future__ import annotations

import datetime as dt

import pytest

from tripstar.functions import time as wall
from tripstar.operators.dimensions import hourly_calendar

ZONES = ["UTC", "America/New_York", "Asia/Kolkata", "Pacific/Chatham", "Australia/Lord_Howe"]
ORIGIN = dt.datetime(2025, 3, 8, 22, 0)


def evaluate(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 3, 9, 2, 30, 15),), (dt.datetime(2025, 11, 2, 1, 59, 59, 500000),),
         (dt.datetime(2024, 12, 31, 23, 55),), (None,)],
        "ts timestamp_ntz",
    )
    rows = df.select(
        wall.hour_start("ts").alias("hour"),
        wall.month_start("ts").alias("month"),
        wall.weekday_sunday0("ts").alias("dow"),
        wall.hours_since("ts", ORIGIN).alias("since"),
        wall.epoch_micros("ts").alias("micros"),
        wall.add_hours(ORIGIN, wall.hours_since("ts", ORIGIN)).alias("back"),
    ).collect()
    calendar = hourly_calendar(spark, ORIGIN, dt.datetime(2025, 3, 9, 6, 0)).collect()
    return rows, calendar


@pytest.fixture
def restore_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    yield
    spark.conf.set("spark.sql.session.timeZone", zone)


def test_same_results_in_every_zone(spark, restore_zone):
    results = []
    for zone in ZONES:
        spark.conf.set("spark.sql.session.timeZone", zone)
        results.append(evaluate(spark))
    assert all(r == results[0] for r in results)
    rows, calendar = results[0]
    assert rows[0].hour == dt.datetime(2025, 3, 9, 2, 0)
    assert rows[0].since == 4 and rows[0].back == rows[0].hour
    assert rows[2].month == dt.datetime(2024, 12, 1) and rows[3].hour is None
    assert [c.hour for c in calendar] == [22, 23, 0, 1, 2, 3, 4, 5, 6]
