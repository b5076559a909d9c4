"""Explicit schemas of every table the warehouse reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
RATIO = T.DecimalType(10, 4)

# The ten money columns of a trip, in raw-table order.
MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
]

# Code and count columns that are integers in the raw table.
INT_COLUMNS = [
    "vendorid",
    "passenger_count",
    "ratecodeid",
    "pulocationid",
    "dolocationid",
    "payment_type",
]

# The twenty columns a monthly file must supply, lower case, in load order.
REQUIRED_FILE_COLUMNS = [
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "store_and_fwd_flag",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
]

# Money columns that a file may omit; they load as 0.00 when absent.
OPTIONAL_ZERO_COLUMNS = ["airport_fee", "cbd_congestion_fee"]


def _field(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


def _raw_type(name: str) -> T.DataType:
    if name in INT_COLUMNS:
        return T.IntegerType()
    if name in MONEY_COLUMNS:
        return MONEY
    if name in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
        return T.TimestampNTZType()
    if name == "trip_distance":
        return T.DoubleType()
    return T.StringType()


RAW_TRIPS = T.StructType(
    [_field("trip_id", T.LongType())]
    + [_field(c, _raw_type(c)) for c in REQUIRED_FILE_COLUMNS]
    + [_field("source_file", T.StringType()), _field("load_date", T.DateType())]
)
RAW_COLUMNS = RAW_TRIPS.fieldNames()

ZONES = T.StructType(
    [
        _field("locationid", T.IntegerType()),
        _field("borough", T.StringType()),
        _field("zone", T.StringType()),
        _field("service_zone", T.StringType()),
    ]
)

CODE_ENTRIES = T.StructType(
    [
        _field("entry_no", T.LongType()),
        _field("list_name", T.StringType()),
        _field("code", T.StringType()),
        _field("description", T.StringType()),
        _field("batch_no", T.IntegerType()),
        _field("delivered_at", T.TimestampNTZType()),
    ]
)

DIM_DATETIME_HOURLY = T.StructType(
    [
        _field("datetime_sk", T.LongType()),
        _field("datetime_ts", T.TimestampNTZType()),
        _field("date", T.DateType()),
        _field("year", T.IntegerType()),
        _field("quarter", T.IntegerType()),
        _field("month", T.IntegerType()),
        _field("day", T.IntegerType()),
        _field("day_of_week", T.IntegerType()),
        _field("hour", T.IntegerType()),
    ]
)

DIM_DATETIME_OBSERVED = T.StructType(
    [
        _field("datetime_sk", T.LongType()),
        _field("datetime_value", T.TimestampNTZType()),
        _field("date_value", T.DateType()),
        _field("year", T.IntegerType()),
        _field("month", T.IntegerType()),
        _field("day", T.IntegerType()),
        _field("hour", T.IntegerType()),
        _field("dow", T.IntegerType()),
        _field("is_weekend", T.BooleanType()),
    ]
)

DIM_LOCATION = T.StructType(
    [
        _field("location_sk", T.LongType()),
        _field("location_id", T.IntegerType()),
        _field("borough", T.StringType()),
        _field("zone", T.StringType()),
        _field("service_zone", T.StringType()),
    ]
)

FACT_V1 = T.StructType(
    [_field("trip_sk", T.LongType())]
    + [
        _field(c, T.LongType())
        for c in [
            "vendor_sk",
            "pickup_datetime_sk",
            "dropoff_datetime_sk",
            "pu_location_sk",
            "do_location_sk",
            "ratecode_sk",
            "payment_type_sk",
            "store_and_fwd_sk",
        ]
    ]
    + [_field("trip_distance", T.DoubleType())]
    + [_field(c, MONEY) for c in MONEY_COLUMNS]
    + [_field("source_file", T.StringType()), _field("load_date", T.DateType())]
)

FACT_V2_KEYS = [
    "datetime_pickup_sk",
    "datetime_dropoff_sk",
    "pickup_location_sk",
    "dropoff_location_sk",
    "ratecode_sk",
    "payment_type_sk",
    "vendor_sk",
    "store_and_fwd_flag_sk",
]
FACT_V2_AMOUNTS = [
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "total_amount",
]
FACT_V2 = T.StructType(
    [_field("trip_sk", T.LongType()), _field("trip_id", T.LongType())]
    + [_field(c, T.LongType()) for c in FACT_V2_KEYS]
    + [_field("passenger_count", T.IntegerType())]
    + [_field(c, MONEY) for c in FACT_V2_AMOUNTS]
    + [
        _field("trip_duration_min", MONEY),
        _field("tip_percent", RATIO),
        _field("extra_charges", MONEY),
        _field("total_amount_no_mta_tax", MONEY),
    ]
)


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL column list, for ``CREATE TABLE`` and readers."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
