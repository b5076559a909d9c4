"""Set-based merges agree with the one-row-at-a-time definitions they replace."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tripstar import schemas
from tripstar.operators import cleaning
from tripstar.operators.dimensions import (
    CODE_DIMENSIONS,
    code_dimensions,
    code_list_rows,
    merge_code_entries,
)

LISTS = [d.list_name for d in CODE_DIMENSIONS] + ["zone_type"]
CODES = st.sampled_from([None, "", " 1", "2", "7 ", "07", "99", "x", "1.5", "Y", "y", " N", "YES", "8"])


def sequential_merge(start_rows, entries):
    """Apply deliveries one by one, in (batch_no, entry_no) order."""
    tables = {d.list_name: d.table for d in CODE_DIMENSIONS}
    integer = {d.list_name for d in CODE_DIMENSIONS if d.integer_codes}
    lists = {}
    for dimension, sk, code, description in start_rows:
        lists.setdefault(dimension, []).append((sk, code, description))
    for list_name, code, description, batch_no, entry_no in sorted(entries, key=lambda e: (e[3], e[4])):
        if list_name not in tables or code is None:
            continue
        code = code.strip(" ")
        if list_name in integer:
            try:
                code = str(int(code))
            except ValueError:
                continue
        elif len(code) != 1:
            continue
        rows = lists[tables[list_name]]
        if code and code not in {c for _, c, _ in rows}:
            rows.append((max(sk for sk, _, _ in rows) + 1, code, description))
    return sorted((d, sk, c, desc) for d, rows in lists.items() for sk, c, desc in rows)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(LISTS), CODES, st.sampled_from(["a", "b", None]),
                          st.integers(1, 3)), max_size=25))
def test_code_list_merge_matches_applying_entries_one_by_one(spark, raw_entries):
    entries = [(name, code, label, batch, i + 1) for i, (name, code, label, batch) in enumerate(raw_entries)]
    frame = spark.createDataFrame(
        [(i + 1, name, code, label, batch, dt.datetime(2025, 1, 1)) for i, (name, code, label, batch, _) in
         enumerate(entries)],
        schemas.CODE_ENTRIES,
    )
    start = code_list_rows(code_dimensions(spark))
    merged = sorted(tuple(r) for r in merge_code_entries(start, frame).collect())
    assert merged == sequential_merge([tuple(r) for r in start.collect()], entries)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6), st.one_of(st.none(), st.integers(0, 3))), min_size=1, max_size=40))
def test_dedup_keeps_the_version_a_full_sort_picks(spark, versions):
    base = {c: None for c in schemas.RAW_COLUMNS}
    rows = []
    for i, (trip, day) in enumerate(versions):
        load = None if day is None else dt.date(2025, 1, 1) + dt.timedelta(days=day)
        rows.append(dict(base, trip_id=trip, load_date=load, vendorid=i))
    df = spark.createDataFrame([tuple(r[c] for c in schemas.RAW_COLUMNS) for r in rows], schemas.RAW_TRIPS)
    kept = {r.trip_id: r.load_date for r in cleaning.dedup_latest(df).collect()}
    expected = {}
    for row in rows:
        best = expected.get(row["trip_id"], "unset")
        if best == "unset" or best is not None and (row["load_date"] is None or row["load_date"] > best):
            expected[row["trip_id"]] = row["load_date"]
    assert kept == expected
