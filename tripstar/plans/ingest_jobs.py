"""Jobs that load delivered monthly files and refresh the warehouse with them.

The raw trips table of an input folder is its ``taxi_trips`` file, read in
place, plus the loads appended to the folder's ``TableStore``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar import schemas
from tripstar.operators import drift, reports
from tripstar.operators.dimensions import CODE_DIMENSIONS, code_dimensions, code_list_rows, normalized_code_entries
from tripstar.operators.profiling import retype_store_and_fwd_flag
from tripstar.plans.raw_jobs import backfilled_table
from tripstar.plans.warehouse import (
    DROPOFF,
    PICKUP,
    V2,
    V2_ALL_MONTHS,
    V2_REFRESHED,
    HourlyWarehouse,
    hourly_warehouse,
    store_hourly_warehouse,
    stored_locations,
)
from tripstar.sources import exports, landing
from tripstar.sources.tables import (
    ZONE_LOOKUP,
    RawTripsTable,
    TableStore,
    TripSources,
    checked_zones,
    glob_names,
    input_fingerprint,
    read_zone_lookup_csv,
)

DAILY_EXPORT = "exports/daily_trip_counts"
EXPORT_FILE = "trip_summary.csv"

#: Name of the delivery with the newest month.
DELIVERY = "landing_trips.parquet"

#: The raw column checked against each list of codes or zones.
CHECKED_CODES = {
    "vendor": "vendorid",
    "ratecode": "ratecodeid",
    "payment_type": "payment_type",
    "store_and_fwd_flag": "store_and_fwd_flag",
    "pickup_zone": "pulocationid",
    "dropoff_zone": "dolocationid",
}


def raw_table(spark: SparkSession, source_dir: str) -> RawTripsTable:
    """The raw trips of an input folder: its loaded trips plus later loads.

    If missing lineage labels were filled in, the loaded trips are read with them.
    """
    store = TableStore.for_source(spark, source_dir)
    base = TripSources(spark, source_dir).path("taxi_trips")
    labelled = store.current_location(backfilled_table(spark, source_dir))
    return RawTripsTable.in_store(store, labelled or base)


def ingest_landing_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the delivered monthly file into the raw trips; returns its raw rows."""
    sources = TripSources(spark, source_dir)
    return landing.ingest_file(spark, sources.landing_file(), raw_table(spark, source_dir))


def delivered_files(spark: SparkSession, source_dir: str) -> list[str]:
    """Paths of all delivered monthly files of an input folder."""
    folder, pattern = TripSources(spark, source_dir).landing_glob().rsplit("/", 1)
    return [f"{folder}/{name}" for name in glob_names(spark, f"{folder}/{pattern}")]


def load_monthly_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all delivered monthly files into the raw trips, each with its own columns and types."""
    return landing.ingest_files(spark, delivered_files(spark, source_dir), raw_table(spark, source_dir))


def landing_column_type_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per required column of the delivered file: its type, the raw type, failed values."""
    path = TripSources(spark, source_dir).landing_file()
    return landing.column_type_check(spark.read.parquet(path), path)


def landing_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of the delivered file."""
    path = TripSources(spark, source_dir).landing_file()
    return landing.duplicate_report(spark.read.parquet(path))


def load_zone_lookup(spark: SparkSession, source_dir: str, path: str) -> DataFrame:
    """Load the zone lookup from its delivered CSV file, replacing the stored one, once its ids are checked."""
    store = TableStore.for_source(spark, source_dir)
    return store.replace(ZONE_LOOKUP, checked_zones(read_zone_lookup_csv(spark, path)))


def retype_flag_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Give the raw trips' store-and-forward flag a single-character type; return the flags read back.

    Fails, changing nothing, if a flag has another length.  The files already
    hold valid values, so only the table's definition changes, not its data: all
    jobs read the column with its new type from then on, and later loads with longer
    flags fail.
    """
    raw = raw_table(spark, source_dir)
    retype_store_and_fwd_flag(raw.read())
    raw.set_single_character_flag()
    return TripSources(spark, source_dir).raw_trips().select("trip_id", "store_and_fwd_flag")


def unknown_codes_in_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes and zones of the delivered file whose trips the hourly design would drop.

    ``in_code_entries`` tells which of them the delivered code lists would add.
    """
    sources = TripSources(spark, source_dir)
    path = sources.landing_file()
    list_names = F.create_map(*[F.lit(x) for d in CODE_DIMENSIONS for x in (d.table, d.list_name)])
    codes = code_list_rows(code_dimensions(spark)).select(list_names[F.col("dimension")].alias("list_name"), "code")
    zones = sources.zones().select(
        F.explode(F.array(F.lit("pickup_zone"), F.lit("dropoff_zone"))).alias("list_name"),
        F.col("locationid").cast("string").alias("code"),
    )
    unknown = landing.unknown_codes(spark.read.parquet(path), path, CHECKED_CODES, codes.unionByName(zones))
    delivered = normalized_code_entries(sources.code_entries()).select(
        list_names[F.col("dimension")].alias("list_name"), "code", F.lit(True).alias("delivered")
    )
    return unknown.join(delivered.distinct(), ["list_name", "code"], "left").select(
        "list_name", "code", "row_count", F.coalesce("delivered", F.lit(False)).alias("in_code_entries")
    )


def refreshed_warehouse(spark: SparkSession, source_dir: str, delivery: str | None = None) -> HourlyWarehouse:
    """Load delivered files and rebuild the hourly design over the loaded trips and all deliveries, or one file's.

    Calendar and fact are rebuilt together and replace those of the last refresh of
    the same deliveries; any report runs over the tables returned.  Reports over the
    loaded trips alone keep a build of their own, so neither overwrites the other.
    """
    store, sources, raw = TableStore.for_source(spark, source_dir), TripSources(spark, source_dir), raw_table(spark, source_dir)
    if delivery is None:
        load_monthly_files(spark, source_dir)
    else:
        landing.ingest_file(spark, f"{sources.root}/{delivery}", raw)
    inputs = input_fingerprint(spark, [*raw.base_paths, raw.log_path, sources.zones_path()])
    refreshed = hourly_warehouse(spark, raw.read(delivery), sources.zones(), known_locations=stored_locations(store, V2))
    return store_hourly_warehouse(store, refreshed, V2_ALL_MONTHS if delivery is None else V2_REFRESHED, inputs)


def _export(spark: SparkSession, source_dir: str, daily: DataFrame) -> DataFrame:
    """Write a daily report as the served CSV file and return it."""
    folder = TableStore.for_source(spark, source_dir).new_location(DAILY_EXPORT, kind="export")
    exports.export_single_csv(daily, folder, EXPORT_FILE, ["trip_date"])
    return daily


def monthly_refresh_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the new month, rebuild the hourly design with it, and serve the daily counts as CSV."""
    built = refreshed_warehouse(spark, source_dir, DELIVERY)
    return _export(spark, source_dir, reports.daily_trip_counts(built.fact, built.dim_datetime, built.calendar.rows))


def refresh_all_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every delivered month, rebuild the hourly design over all, and serve daily counts and revenue as CSV."""
    built = refreshed_warehouse(spark, source_dir)
    daily = reports.daily_fare_summary(built.fact, built.dim_datetime, built.calendar.rows)
    return _export(spark, source_dir, daily.select("trip_date", "trip_count", "total_amount_total"))


def delivery_drift(spark: SparkSession, source_dir: str, limit: float = 0.1) -> DataFrame:
    """Per delivered file and column: how far its values are distributed from those of the loaded trips."""
    names = schemas.REQUIRED_FILE_COLUMNS
    loaded = landing.conformed_values(TripSources(spark, source_dir).raw_trips())
    files = {path.rsplit("/", 1)[-1]: landing.conform_file(spark.read.parquet(path), path).select(*names)
             for path in delivered_files(spark, source_dir)}
    columns = [name for name in names if name not in (PICKUP, DROPOFF)]
    return drift.drift(loaded, files, columns).withColumn("flagged", F.col("drift") > limit)


__all__ = [
    "delivery_drift",
    "refresh_all_months",
    "ingest_landing_file",
    "load_monthly_files",
    "landing_column_type_check",
    "landing_duplicate_report",
    "unknown_codes_in_delivery",
    "retype_flag_column",
    "monthly_refresh_daily_counts",
]
