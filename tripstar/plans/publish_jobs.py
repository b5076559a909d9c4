"""Jobs that publish the hourly design: copies, CSV files, samples and exports.

Published copies go to the ``published`` layer of the input folder's
``TableStore``; every copy replaces its target, so a rerun or a restart
after a stop leaves the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar import schemas
from tripstar.operators import reports, sampling
from tripstar.plans.hourly_jobs import reporting_warehouse
from tripstar.sources import exports
from tripstar.sources.tables import TableStore

PUBLISHED = "published"
SAMPLED_TRIPS = f"{PUBLISHED}/sampled_taxi_data"
DAILY_EXPORT = "exports/daily_trip_counts"
FACT_CSV = f"{PUBLISHED}/fact_taxi_trips_csv"
EXPORT_FILE = "trip_summary.csv"
CATALOG_DATABASE = "tripstar_published"

# Dimensions in the order they are copied; the fact follows them.
DIMENSION_ORDER = [
    "dim_datetime",
    "dim_location",
    "dim_ratecode",
    "dim_payment_type",
    "dim_vendor",
    "dim_store_and_fwd_flag",
]

DAILY_COUNTS = T.StructType(
    [T.StructField("trip_date", T.DateType()), T.StructField("trip_count", T.LongType())]
)


def published_dimension(name: str, dim: DataFrame) -> DataFrame:
    """A dimension in the published schema: integers widened to bigint.

    The flag dimension's key becomes ``store_and_fwd_flag_sk``, its value a
    boolean (``Y`` true, ``N`` false) and its label ``flag_description``.
    The hourly calendar's wall-clock time is published as a UTC timestamp.
    """
    cols = []
    for field in dim.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.IntegerType, T.ShortType, T.ByteType)):
            c = c.cast("long")
        if name == "dim_datetime" and field.name == "datetime_ts":
            c = F.make_timestamp(
                F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c), F.lit("UTC")
            )
        cols.append(c.alias(field.name))
    published = dim.select(*cols)
    if name == "dim_store_and_fwd_flag":
        published = published.select(
            F.col("flag_sk").alias("store_and_fwd_flag_sk"),
            F.when(F.col("flag_value") == "Y", True).when(F.col("flag_value") == "N", False).alias("flag_value"),
            F.col("description").alias("flag_description"),
        )
    return published


def publish_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the hourly design's dimensions in the published schema.

    Returns one row per published column: table_name, column_name, data_type.
    """
    store = TableStore.for_source(spark, source_dir)
    tables = reporting_warehouse(spark, source_dir).dimensions()
    rows = []
    for name in DIMENSION_ORDER:
        written = store.replace(f"{PUBLISHED}/{name}", published_dimension(name, tables[name]))
        rows += [(name, f.name, f.dataType.simpleString()) for f in written.schema.fields]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string")


def replicate_warehouse(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Copy the six dimensions, then the fact, to a target; count both sides.

    By default the target is the store's ``published`` layer (Parquet, new
    versions replace old ones); another ``fmt`` (``orc``, ``json``,
    ``csv``) writes a new version folder per table under
    ``published_<fmt>``.
    """
    store = TableStore.for_source(spark, source_dir)
    built = reporting_warehouse(spark, source_dir)
    tables = {**built.dimensions(), "fact_taxi_trips": built.fact}
    ordered = {
        name: tables[name] if name == "fact_taxi_trips" else published_dimension(name, tables[name])
        for name in DIMENSION_ORDER + ["fact_taxi_trips"]
    }
    if fmt != "parquet":
        rows = exports.copy_tables(spark, ordered, store.table_path(f"{PUBLISHED}_{fmt}"), fmt)
    else:
        rows = []
        for name, copy in ordered.items():
            target = store.replace(f"{PUBLISHED}/{name}", copy)
            rows.append((name, tables[name].count(), target.count()))
    return spark.createDataFrame(rows, "table_name string, source_rows long, target_rows long")


def export_daily_trip_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the daily trip counts as trip_summary.csv and return the file parsed back."""
    store = TableStore.for_source(spark, source_dir)
    wh = reporting_warehouse(spark, source_dir)
    daily = reports.daily_trip_counts(wh.fact, wh.dim_datetime, wh.calendar.rows)
    path = exports.export_single_csv(daily, store.new_location(DAILY_EXPORT, kind="export"), EXPORT_FILE,
                                     ["trip_date"])
    return exports.read_csv(spark, path, DAILY_COUNTS)


def fact_csv_external_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the fact as CSV files and read it through a table defined over them."""
    store = TableStore.for_source(spark, source_dir)
    folder = store.new_location(FACT_CSV, kind="csv")
    exports.write_csv_folder(reporting_warehouse(spark, source_dir).fact, folder)
    database = f"{CATALOG_DATABASE}_{store.root.rsplit('-', 1)[-1]}"  # one for each input folder
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return exports.external_csv_table(spark, f"{database}.fact_taxi_trips_csv", schemas.FACT_V2, folder)


def build_sampled_trips(spark: SparkSession, source_dir: str, fraction: float = sampling.DEFAULT_FRACTION,
                        seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """A reproducible sample of fact trips with their pickup date; stored."""
    store = TableStore.for_source(spark, source_dir)
    wh = reporting_warehouse(spark, source_dir)
    sample = sampling.sampled_trips(wh.fact, wh.dim_datetime, fraction, seed, wh.calendar.rows)
    return store.replace(SAMPLED_TRIPS, sample)


def sampled_daily_trip_counts(spark: SparkSession, source_dir: str, fraction: float = sampling.DEFAULT_FRACTION,
                              seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Sampled trips per pickup date, as the served export counts them."""
    wh = reporting_warehouse(spark, source_dir)
    sample = sampling.sampled_trips(wh.fact, wh.dim_datetime, fraction, seed, wh.calendar.rows)
    return sampling.daily_counts(sample)


__all__ = [
    "publish_dimensions",
    "replicate_warehouse",
    "export_daily_trip_csv",
    "fact_csv_external_table",
    "build_sampled_trips",
    "sampled_daily_trip_counts",
]
