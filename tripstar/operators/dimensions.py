"""Dimension builders of both warehouse designs.

* code dimensions: rate code, payment type, vendor and flag, from the
  fixed lists in ``tripstar.codes`` and later code-list deliveries;
* ``location_dimension``: the zone lookup with a surrogate key;
* ``hourly_calendar``: every wall-clock hour between two bounds, generated
  with ``spark.range`` so it is spread over tasks however long the span;
* ``observed_calendar``: one row per distinct pickup or dropoff timestamp.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar import codes, schemas
from tripstar.functions.time import add_hours, calendar_parts, epoch_micros
from tripstar.operators.keys import bounded_broadcast, insert_if_absent

# Rows of a calendar task; a long calendar is split over several tasks.
CALENDAR_ROWS_PER_PARTITION = 250_000


@dataclass(frozen=True)
class CodeDimension:
    """A small code dimension: its table, columns and starting list."""

    list_name: str
    table: str
    key_column: str
    code_column: str
    label_column: str
    entries: tuple
    integer_codes: bool

    def start_rows(self) -> list[tuple]:
        return [(i + 1, code, label) for i, (code, label) in enumerate(self.entries)]

    def schema(self) -> T.StructType:
        code_type = T.IntegerType() if self.integer_codes else T.StringType()
        return T.StructType(
            [
                T.StructField(self.key_column, T.LongType(), False),
                T.StructField(self.code_column, code_type, False),
                T.StructField(self.label_column, T.StringType(), True),
            ]
        )

    def build(self, spark: SparkSession) -> DataFrame:
        """The starting list; its size is known, so joins broadcast it."""
        rows = self.start_rows()
        return bounded_broadcast(spark.createDataFrame(rows, self.schema()), rows=len(rows))


RATECODE = CodeDimension(
    "ratecode", "dim_ratecode", "ratecode_sk", "ratecode_id", "description", tuple(codes.RATE_CODES), True
)
PAYMENT_TYPE = CodeDimension(
    "payment_type",
    "dim_payment_type",
    "payment_type_sk",
    "payment_type_id",
    "description",
    tuple(codes.PAYMENT_TYPES),
    True,
)
VENDOR = CodeDimension(
    "vendor", "dim_vendor", "vendor_sk", "vendor_id", "vendor_name", tuple(codes.VENDORS), True
)
STORE_AND_FWD_FLAG = CodeDimension(
    "store_and_fwd_flag",
    "dim_store_and_fwd_flag",
    "flag_sk",
    "flag_value",
    "description",
    tuple(codes.STORE_AND_FWD_FLAGS),
    False,
)
CODE_DIMENSIONS = [RATECODE, PAYMENT_TYPE, VENDOR, STORE_AND_FWD_FLAG]


def code_dimensions(spark: SparkSession) -> dict[str, DataFrame]:
    """The four code dimensions at their starting lists, by table name."""
    return {d.table: d.build(spark) for d in CODE_DIMENSIONS}


# ---------------------------------------------------------------- code lists


def code_list_rows(dims: dict[str, DataFrame]) -> DataFrame:
    """The four dimensions as rows (dimension, sk, code, description)."""
    parts = []
    for d in CODE_DIMENSIONS:
        parts.append(
            dims[d.table].select(
                F.lit(d.table).alias("dimension"),
                F.col(d.key_column).cast("long").alias("sk"),
                F.col(d.code_column).cast("string").alias("code"),
                F.col(d.label_column).alias("description"),
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def normalized_code_entries(entries: DataFrame) -> DataFrame:
    """Deliveries that can apply: a supported list and a well-formed code.

    The code is trimmed of spaces; integer lists need an integer code,
    printed in plain form; a flag must be exactly one character.
    """
    table_of = F.create_map(*[x for d in CODE_DIMENSIONS for x in (F.lit(d.list_name), F.lit(d.table))])
    integer_lists = [d.list_name for d in CODE_DIMENSIONS if d.integer_codes]
    code = F.trim(F.col("code"))
    as_int = code.try_cast("int")
    normalized = (
        F.when(F.col("list_name").isin(integer_lists), as_int.cast("string"))
        .when(F.char_length(code) == 1, code)
    )
    return (
        entries.where(F.col("list_name").isin([d.list_name for d in CODE_DIMENSIONS]))
        .select(
            table_of[F.col("list_name")].alias("dimension"),
            normalized.alias("code"),
            "description",
            "batch_no",
            "entry_no",
            "delivered_at",
        )
        .where(F.col("code").isNotNull() & (F.col("code") != ""))
    )


def merge_code_entries(current: DataFrame, entries: DataFrame) -> DataFrame:
    """The code lists after applying deliveries in (batch_no, entry_no) order.

    ``current`` holds rows (dimension, sk, code, description).  A code
    already in its list, from the start or added by an earlier entry,
    changes nothing.  Each new code is appended once, with the description
    of its first entry and a key one above the list's largest, in the order
    the codes first arrived.  Applying the same entries again is a no-op.
    """
    candidates = normalized_code_entries(entries).join(
        current.select("dimension", "code"), ["dimension", "code"], "left_anti"
    )
    first_entry = Window.partitionBy("dimension", "code").orderBy("batch_no", "entry_no")
    arrivals = Window.partitionBy("dimension").orderBy("batch_no", "entry_no")
    new_codes = (
        candidates.withColumn("__first", F.row_number().over(first_entry))
        .where("__first = 1")
        .withColumn("__position", F.row_number().over(arrivals))
    )
    tops = current.groupBy("dimension").agg(F.max("sk").alias("__top"))
    added = new_codes.join(F.broadcast(tops), "dimension", "left").select(
        "dimension",
        (F.coalesce("__top", F.lit(0)) + F.col("__position")).cast("long").alias("sk"),
        "code",
        "description",
    )
    return current.unionByName(added)


def dimensions_from_code_rows(rows: DataFrame) -> dict[str, DataFrame]:
    """Split (dimension, sk, code, description) rows back into the four tables."""
    dims = {}
    for d in CODE_DIMENSIONS:
        code = F.col("code").cast("int") if d.integer_codes else F.col("code")
        dims[d.table] = rows.where(F.col("dimension") == d.table).select(
            F.col("sk").alias(d.key_column),
            code.alias(d.code_column),
            F.col("description").alias(d.label_column),
        )
    return dims


# ------------------------------------------------------------------ location


def location_dimension(zones: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per zone id, names copied exactly as stored, with ``location_sk``.

    With an ``existing`` dimension only new ids are added and keys stay.
    """
    incoming = zones.select(
        F.col("locationid").alias("location_id"), "borough", "zone", "service_zone"
    )
    return insert_if_absent(
        existing,
        incoming,
        "location_id",
        "location_sk",
        order=["location_id", "borough", "zone", "service_zone"],
    )


# ------------------------------------------------------------------ calendars


def hour_bounds(trips: DataFrame, columns: list[str]) -> tuple[dt.datetime | None, dt.datetime | None]:
    """First and last hour (truncated) of any non-null value of ``columns``."""
    lo, hi, _ = hour_bounds_and_rows(trips, columns)
    return lo, hi


def hour_bounds_and_rows(
    trips: DataFrame, columns: list[str]
) -> tuple[dt.datetime | None, dt.datetime | None, int]:
    """First and last hour of any non-null value of ``columns``, and the row count.

    One aggregate row reaches the driver; the two bounds parameterise the
    calendar that is then generated on the executors.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    row = trips.agg(*aggs).first()
    los = [row[f"lo_{c}"] for c in columns if row[f"lo_{c}"] is not None]
    his = [row[f"hi_{c}"] for c in columns if row[f"hi_{c}"] is not None]
    if not los:
        return None, None, row["rows"]

    def trunc(t: dt.datetime) -> dt.datetime:
        return t.replace(minute=0, second=0, microsecond=0)

    return trunc(min(los)), trunc(max(his)), row["rows"]


def calendar_hours(lo: dt.datetime | None, hi: dt.datetime | None) -> int:
    """Number of calendar rows between two hour bounds, both included."""
    if lo is None or hi is None:
        return 0
    return int((hi - lo) // dt.timedelta(hours=1)) + 1


def hourly_calendar(spark: SparkSession, lo: dt.datetime | None, hi: dt.datetime | None) -> DataFrame:
    """Every wall-clock hour from ``lo`` to ``hi`` inclusive, gap-free.

    ``datetime_sk`` is 1 for ``lo`` and rises by 1 per hour; every hour
    occurs once, daylight-saving changes included.  No bounds, no rows.
    """
    n = calendar_hours(lo, hi)
    if n == 0:
        return spark.createDataFrame([], schemas.DIM_DATETIME_HOURLY)
    partitions = max(1, -(-n // CALENDAR_ROWS_PER_PARTITION))
    hours = spark.range(0, n, numPartitions=partitions)
    stamped = hours.select(
        (F.col("id") + 1).alias("datetime_sk"), add_hours(lo, F.col("id")).alias("datetime_ts")
    )
    parts = calendar_parts("datetime_ts")
    return stamped.select("datetime_sk", "datetime_ts", *[v.alias(k) for k, v in parts.items()])


def observed_timestamps(trips: DataFrame) -> DataFrame:
    """Distinct non-null pickup or dropoff times, column ``datetime_value``.

    One scan emits both times of a row; the distinct is aggregated
    map-side before its shuffle.
    """
    both = F.explode(F.array("tpep_pickup_datetime", "tpep_dropoff_datetime"))
    return (
        trips.select(both.alias("datetime_value"))
        .where(F.col("datetime_value").isNotNull())
        .distinct()
    )


def observed_calendar(timestamps: DataFrame) -> DataFrame:
    """Calendar rows for observed timestamps, keyed by wall-clock epoch microseconds."""
    ts = F.col("datetime_value")
    dow = F.dayofweek(ts) - 1
    return timestamps.select(
        epoch_micros(ts).alias("datetime_sk"),
        ts.alias("datetime_value"),
        F.to_date(ts).alias("date_value"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
        dow.alias("dow"),
        dow.isin(0, 6).alias("is_weekend"),
    )


def add_observed_timestamps(existing: DataFrame | None, trips: DataFrame) -> DataFrame:
    """The observed-time dimension after adding timestamps not yet present.

    Keys derive from the timestamp, so existing rows keep theirs and a new
    timestamp can never collide with an old key.
    """
    incoming = observed_calendar(observed_timestamps(trips))
    if existing is None:
        return incoming
    fresh = incoming.join(existing.select("datetime_value"), "datetime_value", "left_anti")
    return existing.unionByName(fresh.select(*existing.columns))
