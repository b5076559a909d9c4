"""The four derived measures agree with exact decimal arithmetic."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tripstar.functions import measures

CENTS = st.integers(min_value=-50_000, max_value=50_000)
row = st.tuples(
    CENTS, CENTS, st.one_of(st.none(), CENTS), st.one_of(st.none(), CENTS), st.one_of(st.none(), CENTS),
    st.one_of(st.none(), CENTS), st.integers(min_value=-3 * 86400, max_value=3 * 86400),
    st.integers(min_value=0, max_value=999_999),
)


def money(cents):
    return None if cents is None else Decimal(cents) / 100


def half_away(value: Decimal, places: str) -> Decimal:
    return value.quantize(Decimal(places), rounding=ROUND_HALF_UP)


@settings(max_examples=5, deadline=None)
@given(st.lists(row, min_size=1, max_size=200))
def test_measures_match_exact_arithmetic(spark, rows):
    start = dt.datetime(2025, 3, 9, 1, 30)
    data = [
        (money(tip), money(fare), money(mta), money(imp), money(cong), money(total),
         start, start + dt.timedelta(seconds=secs, microseconds=micros))
        for tip, fare, mta, imp, cong, total, secs, micros in rows
    ]
    df = spark.createDataFrame(
        data,
        "tip_amount decimal(10,2), fare_amount decimal(10,2), mta_tax decimal(10,2), "
        "improvement_surcharge decimal(10,2), congestion_surcharge decimal(10,2), total_amount decimal(10,2), "
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz",
    )
    out = df.select(
        measures.tip_percent().alias("tip_percent"),
        measures.extra_charges().alias("extra_charges"),
        measures.total_amount_no_mta_tax().alias("no_tax"),
        measures.trip_duration_min().alias("minutes"),
    ).collect()
    for (tip, fare, mta, imp, cong, total, pickup, dropoff), got in zip(data, out):
        ratio = half_away(tip / fare, "0.0001") if fare > 0 else None
        assert got.tip_percent == ratio
        extra = sum(v if v is not None else Decimal(0) for v in (mta, imp, cong))
        assert got.extra_charges == half_away(Decimal(extra), "0.01")
        assert got.no_tax == (None if total is None else total - (mta or Decimal(0)))
        delta = dropoff - pickup
        micro = (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
        assert got.minutes == half_away(Decimal(micro) / Decimal(60_000_000), "0.01")
