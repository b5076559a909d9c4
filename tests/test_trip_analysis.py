"""Operators on trips against plain Python over small made-up rows."""

from __future__ import annotations

import bisect
import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from tripstar import schemas
from tripstar.operators import activity, code_history, drift, near_matches, sampling, travel_times
from tripstar.operators.cleaning import TRIP_IDENTITY, merge_reloaded_trips, upsert_latest
from tripstar.operators.daily_totals import DailyTotals
from tripstar.operators.dimensions import code_dimensions
from tripstar.sources.tables import TableStore, file_stamps
from tripstar.streaming import distinct

DAY = dt.datetime(2025, 2, 3)


def trips(spark, rows: list[dict]):
    """Raw trips with the given values, all others null."""
    return spark.createDataFrame([tuple(row.get(c) for c in schemas.RAW_COLUMNS) for row in rows], schemas.RAW_TRIPS)


def random_trips(count: int, seed: int, first_id: int = 0) -> list[dict]:
    """Trips of few zones, minutes and amounts, so that many are equal or nearly so."""
    chance = random.Random(seed)
    rows = []
    for i in range(count):
        begun = DAY + dt.timedelta(minutes=chance.randrange(12), seconds=chance.choice([0, 0, 30]), days=chance.randrange(3))
        ended = begun + dt.timedelta(seconds=chance.choice([-60, 0, 120, 240, 241]))
        row = {"trip_id": first_id + i, "vendorid": chance.choice([1, 2, None]), "tpep_pickup_datetime": begun,
               "tpep_dropoff_datetime": ended, "pulocationid": chance.choice([1, 1, 1, 2]), "dolocationid": 5,
               "total_amount": chance.choice([None, Decimal("5.00"), Decimal("6.00"), Decimal("6.01")]),
               "load_date": chance.choice([None, dt.date(2025, 3, 1), dt.date(2025, 4, 1)])}
        if chance.random() < 0.05:
            row["tpep_pickup_datetime"] = None
        rows.append(row)
    return rows


@pytest.mark.parametrize("seconds, amount", [(120, "1.00"), (30, "0.01"), (0, "1.01"), (45, "0.00")])
def test_near_matches_equal_a_comparison_of_all_pairs(spark, seconds, amount):
    new, old = random_trips(150, 1, 1000), random_trips(150, 2)
    compared = ["vendorid", "pulocationid", "dolocationid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount"]
    expected = []
    for a in new:
        for b in old:
            if any(row[c] is None for row in (a, b) for c in compared) or any(a[c] != b[c] for c in compared[:3]):
                continue
            changes = [(a[c] - b[c]).total_seconds() for c in compared[3:5]]
            total = a["total_amount"] - b["total_amount"]
            if any(changes) and max(map(abs, changes)) <= seconds and abs(total) <= Decimal(amount):
                expected.append((a["trip_id"], b["trip_id"], *map(Decimal, changes), total))
    found = near_matches.near_matches(trips(spark, new), trips(spark, old), seconds, Decimal(amount)).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert expected or seconds == 0


def test_trips_under_way_are_those_between_their_ends(spark):
    rows = random_trips(300, 3)
    found = activity.trips_under_way(trips(spark, rows)).collect()
    ends = [(r["pulocationid"], *(t and t.replace(second=0) for t in (r["tpep_pickup_datetime"], r["tpep_dropoff_datetime"]))) for r in rows]
    ends = [(zone, a, b) for zone, a, b in ends if a and b > a]
    assert {(r.location_id, r.minute_start) for r in found} == {(zone, t) for zone, a, b in ends for t in (a, b)}
    for r in found:
        assert r.under_way == sum(zone == r.location_id and a <= r.minute_start < b for zone, a, b in ends)


def test_a_label_changes_at_the_moment_of_its_delivery(spark):
    noon = DAY.replace(hour=12)
    entries = [(1, "vendor", " 1 ", "Renamed", 1, noon), (2, "vendor", "1", "Renamed twice", 1, noon),
               (3, "vendor", "1", None, 2, noon + dt.timedelta(hours=1)), (4, "vendor", "55", "New", 2, noon)]
    history = code_history.label_history(code_dimensions(spark), spark.createDataFrame(entries, schemas.CODE_ENTRIES))
    times = [noon - dt.timedelta(microseconds=1), noon, noon + dt.timedelta(hours=1), None]
    rows = [{"trip_id": 10 * code + i, "vendorid": code, "tpep_pickup_datetime": t} for code in (1, 55, 77) for i, t in enumerate(times)]
    found = {r.trip_id: r.vendor_label for r in code_history.labels_at_pickup(trips(spark, rows), history).collect()}
    assert [found[10 + i] for i in range(4)] == ["Creative Mobile Technologies, LLC", "Renamed twice", None, None]
    assert [found[550 + i] for i in range(4)] == [None, "New", "New", None]
    assert [found[770 + i] for i in range(4)] == [None] * 4


def test_travel_times_of_any_window_are_near_their_ranks(spark):
    chance = random.Random(5)
    rows = [(DAY.date() + dt.timedelta(days=int(20 * chance.random() ** 2)), chance.choice([1, 1, 1, 1, 2]),
             Decimal(round(chance.choice([10, chance.lognormvariate(2, 1), -3, 1500]), 2)).quantize(Decimal("0.01"))) for _ in range(20_000)]
    table = spark.createDataFrame(rows, "trip_date date, location_id int, trip_duration_min decimal(10,2)")
    summaries = travel_times.daily_summaries(table).cache()
    for first, last in [(0, 19), (0, 0), (3, 11), (19, 19), (5, 4)]:
        start, end = (DAY.date() + dt.timedelta(days=d) for d in (first, last))
        inside = {zone: sorted(float(m) for day, z, m in rows if z == zone and start <= day <= end) for zone in (1, 2)}
        found = travel_times.travel_times(summaries, start, end).collect()
        assert {r.location_id: r.trip_count for r in found} == {zone: len(v) for zone, v in inside.items() if v}
        for r in found:
            values = inside[r.location_id]
            for value, share in ((r.median_min, 0.5), (r.slow_min, 0.9)):
                assert bisect.bisect_left(values, value) <= (share + 0.02) * len(values)
                assert bisect.bisect_right(values, value) >= (share - 0.02) * len(values)


def test_planted_peaks_and_gaps_are_unusual(spark):
    start, end = dt.date(2025, 1, 1), dt.date(2025, 3, 31)
    days = [start + dt.timedelta(days=i) for i in range(90)]
    rows = [(7, day, 8, 10 + day.day % 2) for day in days if day != dt.date(2025, 2, 5)]  # one gap
    rows += [(7, day, 9, 40 if day == dt.date(2025, 3, 4) else 2) for day in days] + [(8, dt.date(2025, 1, 9), 3, 3)]
    rows += [(9, dt.date(2025, 1, 9), 3, 4), (9, dt.date(2025, 4, 1), 3, 99)]
    hourly = spark.createDataFrame(rows, "location_id int, date date, hour int, n long")
    found = {(r.location_id, r.hour_start): r.trip_count for r in activity.unusual_zone_hours(hourly, start, end).collect()}
    assert found == {(7, dt.datetime(2025, 2, 5, 8)): 0, (7, dt.datetime(2025, 3, 4, 9)): 40, (9, dt.datetime(2025, 1, 9, 3)): 4}


def test_samples_are_exact_and_depend_on_ids_alone(spark):
    rows = [(i, 1 if i % 3 else i % 7) for i in range(2000)]
    table = spark.createDataFrame(rows, "trip_id long, zone int")

    def drawn(source, k, seed=1):
        return {tuple(r) for r in sampling.equal_samples(source, ["zone"], k, seed).collect()}

    five = drawn(table, 5)
    assert Counter(zone for _, zone in five) == {zone: min(5, n) for zone, n in Counter(z for _, z in rows).items()}
    assert five == drawn(table.repartition(9), 5) < drawn(table, 8)
    assert five != drawn(table, 5, seed=2)
    assert drawn(table, 5000) == set(rows)


def test_drift_is_the_largest_gap_between_the_distributions(spark):
    chance = random.Random(6)

    def rows(n, shift):
        return [(chance.choice([None, "Y", "N", " n", "é"]), chance.choice([None, *range(6)]), chance.gauss(shift, 1)) for _ in range(n)]

    schema, old, files = "flag string, code int, miles double", rows(300, 0), {"a": rows(200, 0.8), "b": rows(50, 0), "none": []}
    frames = {name: spark.createDataFrame(new, schema) for name, new in files.items()} | {"same": spark.createDataFrame(old * 2, schema)}
    found = {(r.source_file, r.column_name): r.drift for r in drift.drift(spark.createDataFrame(old, schema), frames, ["flag", "code", "miles"]).collect()}
    assert not [name for name, _ in found if name == "none"]
    for name, new in [("a", files["a"]), ("b", files["b"]), ("same", old)]:
        for i, column in enumerate(["flag", "code", "miles"]):
            low = (0,)
            sides = [[low if row[i] is None else (1, row[i]) for row in side] for side in (old, new)]
            gap = max(abs(sum(x <= v for x in sides[0]) / len(sides[0]) - sum(x <= v for x in sides[1]) / len(sides[1])) for v in sides[0] + sides[1])
            assert found[name, column] == pytest.approx(gap, abs=1e-12)
    assert drift.drift(spark.createDataFrame([], schema), frames, ["code"]).count() == 0


def test_daily_totals_equal_a_recount_after_any_loads(spark, tmp_path):
    rows = random_trips(400, 7)
    daily = DailyTotals(TableStore(spark, str(tmp_path)), "daily")
    parts = [rows[:150], rows[100:300], [r for r in rows[300:] if r["tpep_pickup_datetime"] and r["tpep_pickup_datetime"].day == 4]]
    for i, part in enumerate(parts):
        before = dict(file_stamps(spark, f"{daily.totals.path}/trip_date=*")) if i else {}
        daily.add(trips(spark, part))
    after = dict(file_stamps(spark, f"{daily.totals.path}/trip_date=*"))
    assert {path for path in before if "2025-02-04" not in path} <= set(after)  # other dates keep their files
    known, expected = [r for i, r in enumerate(rows) if i < 300 or r in parts[2]], []
    latest = dt.date.max
    for load, date in {(r["load_date"], r["tpep_pickup_datetime"] and r["tpep_pickup_datetime"].date()) for r in known}:
        newest = {}
        for r in sorted(known, key=lambda r: (r["load_date"] or latest, r["trip_id"])):
            if (r["load_date"] or latest) <= (load or latest) and (r["tpep_pickup_datetime"] and r["tpep_pickup_datetime"].date()) == date:
                newest[tuple(r[c] for c in TRIP_IDENTITY)] = r["total_amount"]
        amounts = [a for a in newest.values() if a is not None]
        expected.append((load, date, len(newest), sum(amounts) if amounts else None))
    found = sorted(map(tuple, daily.read().select("load_date", "trip_date", "trip_count", "total_amount_total").collect()), key=repr)
    assert found == sorted(expected, key=repr)
    daily.add(trips(spark, parts[1]))
    assert sorted(map(tuple, daily.read().select("load_date", "trip_date", "trip_count", "total_amount_total").collect()), key=repr) == found


def test_repeats_in_later_batches_are_counted_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(distinct, "MOST_FILES", 2)
    rows = random_trips(300, 8)
    counted = distinct.DistinctTrips(TableStore(spark, str(tmp_path)), "live")
    for batch in range(5):
        part = trips(spark, rows[60 * batch : 60 * batch + 60])
        counted.add(part, batch)
        counted.add(part, batch)  # replayed after a failure
    dates = {i: r["tpep_pickup_datetime"] and r["tpep_pickup_datetime"].date() for i, r in enumerate(rows)}
    different = {(dates[i], *(r[c] for c in TRIP_IDENTITY)) for i, r in enumerate(rows)}
    arrivals, trip_count = Counter(dates.values()), Counter(key[0] for key in different)
    assert {tuple(r) for r in counted.read().collect()} == {(day, n, trip_count[day]) for day, n in arrivals.items()}


def test_merging_later_trips_equals_merging_all_at_once(spark):
    rows = random_trips(200, 9)
    old, new = trips(spark, rows[:120]), trips(spark, rows[120:])
    assert sorted(upsert_latest(old, new).collect(), key=repr) == sorted(merge_reloaded_trips(old.unionByName(new)).collect(), key=repr)
