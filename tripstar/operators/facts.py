"""Fact builders of both warehouse designs and the reject list of the second.

The hourly design (v2) keys time by the hour.  Its calendar is gap-free, so
a trip's calendar key is the number of hours from the calendar's first
hour plus one; the fact computes it instead of joining the calendar, and a
time outside the calendar gets no key and drops the trip, exactly as the
inner join would.  The other six lookups are broadcast joins against
small, size-checked dimensions, so the whole fact is one map-only stage
after the deduplication shuffle.

The exact-time design (v1) keeps every raw row and leaves a lookup that
misses as a null key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar import schemas
from tripstar.functions.measures import (
    extra_charges,
    round_money,
    tip_percent,
    total_amount_no_mta_tax,
    trip_duration_min,
)
from tripstar.functions.time import epoch_micros, hour_start, hours_since, ntz_literal
from tripstar.operators.cleaning import (
    has_required_values,
    non_negative_fare_and_distance,
    passenger_count_in_range,
)
from tripstar.operators.dimensions import (
    PAYMENT_TYPE,
    RATECODE,
    STORE_AND_FWD_FLAG,
    VENDOR,
    calendar_hours,
    hour_bounds_and_rows,
    hourly_calendar,
)
from tripstar.operators.locations import flag_known_zones


@dataclass(frozen=True)
class HourlyCalendar:
    """A gap-free hourly calendar given by its first and last hour.

    ``source_rows`` is the row count of the table the bounds were taken
    from, counted in the same scan, when known.  ``first_key`` is the first
    hour's key: 1, or less once the calendar has grown towards earlier hours.
    """

    lo: dt.datetime | None
    hi: dt.datetime | None
    source_rows: int | None = field(default=None, compare=False)
    first_key: int = 1

    @classmethod
    def covering(cls, trips: DataFrame, columns: list[str]) -> "HourlyCalendar":
        lo, hi, rows = hour_bounds_and_rows(trips, columns)
        return cls(lo, hi, rows)

    def grown(self, other: "HourlyCalendar") -> "HourlyCalendar":
        """This calendar extended to another's hours; the keys of its own hours stay."""
        if self.lo is None or other.lo is None:
            return other if self.lo is None else self
        lo = min(self.lo, other.lo)
        earlier = (self.lo - lo) // dt.timedelta(hours=1)
        return HourlyCalendar(lo, max(self.hi, other.hi), first_key=self.first_key - earlier)

    @property
    def rows(self) -> int:
        return calendar_hours(self.lo, self.hi)

    def contains(self, ts: Column | str) -> Column:
        if self.lo is None:
            return F.lit(False)
        hour = hour_start(ts)
        return (hour >= ntz_literal(self.lo)) & (hour <= ntz_literal(self.hi))

    def key(self, ts: Column | str) -> Column:
        """``datetime_sk`` of the hour holding ``ts``; null outside the calendar."""
        if self.lo is None:
            return F.lit(None).cast("long")
        return F.when(self.contains(ts), hours_since(ts, self.lo) + self.first_key)

    def frame(self, spark: SparkSession) -> DataFrame:
        hours = hourly_calendar(spark, self.lo, self.hi)
        return hours.withColumn("datetime_sk", F.col("datetime_sk") + (self.first_key - 1)) if self.first_key != 1 else hours

    def key_range(self, start: dt.date | None, end: dt.date | None) -> tuple[int, int] | None:
        """Calendar keys of the hours of the dates [start, end], clipped; None if none.

        Lets a date window filter the fact on its pickup key, which the
        Parquet scan can use to skip row groups.
        """
        if self.lo is None:
            return None
        first, last = 1, self.rows
        if start is not None:
            first = max(first, (dt.datetime.combine(start, dt.time()) - self.lo) // dt.timedelta(hours=1) + 1)
        if end is not None:
            last_hour = dt.datetime.combine(end, dt.time(23))
            last = min(last, (last_hour - self.lo) // dt.timedelta(hours=1) + 1)
        return (first + self.first_key - 1, last + self.first_key - 1) if first <= last else None


def _lookup(dim: DataFrame, code_column: str, key_column: str, alias: str) -> DataFrame:
    return dim.select(F.col(code_column).alias(f"__{alias}_code"), F.col(key_column).alias(alias))


def _join_code(trips: DataFrame, dim: DataFrame, trip_column: str, code_column: str, key_column: str,
               alias: str, how: str) -> DataFrame:
    lookup = _lookup(dim, code_column, key_column, alias)
    joined = trips.join(lookup, trips[trip_column] == lookup[f"__{alias}_code"], how)
    return joined.drop(f"__{alias}_code")


def _join_location(trips: DataFrame, locations: DataFrame, trip_column: str, alias: str, how: str) -> DataFrame:
    return _join_code(trips, locations, trip_column, "location_id", "location_sk", alias, how)


def fact_v2(
    valid_trips: DataFrame,
    calendar: HourlyCalendar,
    locations: DataFrame,
    code_dims: dict[str, DataFrame],
    extra: list[str] | None = None,
) -> DataFrame:
    """The hourly design's fact: eight keys, amounts and four measures, and the trips' ``extra`` columns.

    ``valid_trips`` are the clean, deduplicated trips with known zones.  A
    trip whose pickup or dropoff hour is outside the calendar, or whose
    rate code, payment type, vendor or flag is not in its dimension, is
    dropped.  ``trip_sk`` is the trip's load key, unique in the raw table.
    """
    trips = valid_trips.select(
        "*",
        calendar.key("tpep_pickup_datetime").alias("datetime_pickup_sk"),
        calendar.key("tpep_dropoff_datetime").alias("datetime_dropoff_sk"),
    ).where(F.col("datetime_pickup_sk").isNotNull() & F.col("datetime_dropoff_sk").isNotNull())
    trips = _join_location(trips, locations, "pulocationid", "pickup_location_sk", "inner")
    trips = _join_location(trips, locations, "dolocationid", "dropoff_location_sk", "inner")
    for dim, column, alias in [
        (RATECODE, "ratecodeid", "ratecode_sk"),
        (PAYMENT_TYPE, "payment_type", "payment_type_sk"),
        (VENDOR, "vendorid", "vendor_sk"),
        (STORE_AND_FWD_FLAG, "store_and_fwd_flag", "store_and_fwd_flag_sk"),
    ]:
        trips = _join_code(trips, code_dims[dim.table], column, dim.code_column, dim.key_column, alias, "inner")
    return trips.select(
        F.col("trip_id").alias("trip_sk"),
        "trip_id",
        *schemas.FACT_V2_KEYS,
        "passenger_count",
        round_money("trip_distance").alias("trip_distance"),
        *[c for c in schemas.FACT_V2_AMOUNTS if c != "trip_distance"],
        trip_duration_min().alias("trip_duration_min"),
        tip_percent().alias("tip_percent"),
        extra_charges().alias("extra_charges"),
        total_amount_no_mta_tax().alias("total_amount_no_mta_tax"),
        *(extra or []),
    )


# Rules of the hourly design, in the order a rejected trip is judged.
REJECT_REASONS = [
    "missing_value",
    "negative_value",
    "passenger_count",
    "unknown_zone",
    "unknown_code",
    "outside_calendar",
]


def reject_reasons(
    raw: DataFrame,
    zones: DataFrame,
    calendar: HourlyCalendar,
    code_dims: dict[str, DataFrame],
    *columns: Column,
) -> DataFrame:
    """Every raw trip the hourly design drops, with the first rule it fails.

    ``columns`` of the raw trip can be added.

    Uses the same predicates as the cleaning, zone and lookup steps, so the
    fact and this list together hold every raw row once.
    """
    flagged = flag_known_zones(raw, zones)
    for dim, column, alias in [
        (RATECODE, "ratecodeid", "__rate"),
        (PAYMENT_TYPE, "payment_type", "__payment"),
        (VENDOR, "vendorid", "__vendor"),
        (STORE_AND_FWD_FLAG, "store_and_fwd_flag", "__flag"),
    ]:
        flagged = _join_code(flagged, code_dims[dim.table], column, dim.code_column, dim.key_column, alias, "left")
    known_codes = (
        F.col("__rate").isNotNull()
        & F.col("__payment").isNotNull()
        & F.col("__vendor").isNotNull()
        & F.col("__flag").isNotNull()
    )
    in_calendar = calendar.contains("tpep_pickup_datetime") & calendar.contains("tpep_dropoff_datetime")
    reason = (
        F.when(~has_required_values(), "missing_value")
        .when(~non_negative_fare_and_distance(), "negative_value")
        .when(~passenger_count_in_range(), "passenger_count")
        .when(~(F.col("pickup_zone_known") & F.col("dropoff_zone_known")), "unknown_zone")
        .when(~known_codes, "unknown_code")
        .when(~in_calendar, "outside_calendar")
    )
    return flagged.select("trip_id", reason.alias("reason"), *columns).where(F.col("reason").isNotNull())


def fact_v1(raw: DataFrame, locations: DataFrame, code_dims: dict[str, DataFrame]) -> DataFrame:
    """The exact-time design's fact: one row per raw row, misses left null.

    Time keys use the observed-time dimension's key rule (wall-clock epoch
    microseconds), which that dimension, built from the same rows, holds
    for every non-null time; other lookups are broadcast left joins.  Flags
    match case-sensitively.
    """
    trips = raw
    trips = _join_code(trips, code_dims[VENDOR.table], "vendorid", VENDOR.code_column, VENDOR.key_column,
                       "vendor_sk", "left")
    trips = _join_location(trips, locations, "pulocationid", "pu_location_sk", "left")
    trips = _join_location(trips, locations, "dolocationid", "do_location_sk", "left")
    for dim, column, alias in [
        (RATECODE, "ratecodeid", "ratecode_sk"),
        (PAYMENT_TYPE, "payment_type", "payment_type_sk"),
        (STORE_AND_FWD_FLAG, "store_and_fwd_flag", "store_and_fwd_sk"),
    ]:
        trips = _join_code(trips, code_dims[dim.table], column, dim.code_column, dim.key_column, alias, "left")
    return trips.select(
        F.col("trip_id").alias("trip_sk"),
        "vendor_sk",
        epoch_micros("tpep_pickup_datetime").alias("pickup_datetime_sk"),
        epoch_micros("tpep_dropoff_datetime").alias("dropoff_datetime_sk"),
        "pu_location_sk",
        "do_location_sk",
        "ratecode_sk",
        "payment_type_sk",
        "store_and_fwd_sk",
        "trip_distance",
        *schemas.MONEY_COLUMNS,
        "source_file",
        "load_date",
    )
