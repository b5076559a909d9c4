"""Building and storing the two warehouse designs.

``hourly_warehouse`` assembles the hourly design (v2) as one lazy plan:
raw trips are cleaned, deduplicated and zone-checked, the calendar is
generated from the pickup bounds, and the fact is keyed against the
dimensions.  ``exact_time_warehouse`` does the same for the exact-time
design (v1).  The ``store_*`` functions write dimensions before facts to a
``TableStore``, the v1 and v2 tables under separate layers, and return the
tables read back from storage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripstar.operators.cleaning import clean_trips, dedup_latest_checked
from tripstar.operators.dimensions import (
    CODE_DIMENSIONS,
    add_observed_timestamps,
    code_dimensions,
    location_dimension,
)
from tripstar.operators.facts import HourlyCalendar, fact_v1, fact_v2
from tripstar.operators.locations import keep_valid_locations
from tripstar.operators.quality import (
    count_nulls,
    foreign_key_violations,
    require_no_nulls,
    require_no_violations,
    unique_key_violations,
)
from tripstar.sources.tables import TableStore

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

V1 = "dw_v1"
V2 = "dw_v2"
V2_REFRESHED = "dw_v2_refreshed"  # over the loaded trips and the newest month
V2_ALL_MONTHS = "dw_v2_all_months"  # over the loaded trips and all deliveries
V2_NEWEST = "dw_v2_newest_versions"  # over the newest version of each trip
V2_WIDE = "dw_v2_dropoff_calendar"


@dataclass
class HourlyWarehouse:
    """The hourly design's tables as lazy DataFrames."""

    calendar: HourlyCalendar
    dim_datetime: DataFrame
    dim_location: DataFrame
    code_dims: dict[str, DataFrame]
    valid_trips: DataFrame | None
    fact: DataFrame
    zones: DataFrame | None = None

    def dimensions(self) -> dict[str, DataFrame]:
        return {"dim_datetime": self.dim_datetime, "dim_location": self.dim_location, **self.code_dims}


def staged_trips(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Clean, deduplicated trips whose zones are both known (23 columns).

    Deduplication keeps the newest version per trip id; when the ids are
    already unique (the usual case) it costs one key-only shuffle instead
    of a shuffle of the whole rows.
    """
    return keep_valid_locations(dedup_latest_checked(clean_trips(raw)), zones)


def hourly_warehouse(
    spark: SparkSession,
    raw: DataFrame,
    zones: DataFrame,
    code_dims: dict[str, DataFrame] | None = None,
    cover_dropoffs: bool = False,
    known_locations: DataFrame | None = None,
) -> HourlyWarehouse:
    """The hourly design over ``raw`` and ``zones``.

    The calendar spans the first to the last raw pickup hour; with
    ``cover_dropoffs`` it also covers every dropoff, so trips ending after
    the last pickup hour are kept.  Zones in ``known_locations``, a stored
    location dimension, keep their keys.
    """
    # The calendar bounds and the trip-id check are independent scalar jobs;
    # running them side by side shortens the time before the fact can start.
    with ThreadPoolExecutor(max_workers=2) as pool:
        bounds = pool.submit(HourlyCalendar.covering, raw, [PICKUP, DROPOFF] if cover_dropoffs else [PICKUP])
        staged = pool.submit(staged_trips, raw, zones)
        calendar, valid = bounds.result(), staged.result()
    code_dims = code_dims or code_dimensions(spark)
    locations = location_dimension(zones, known_locations)
    fact = fact_v2(valid, calendar, locations, code_dims)
    return HourlyWarehouse(calendar, calendar.frame(spark), locations, code_dims, valid, fact, zones)


@dataclass
class ExactTimeWarehouse:
    """The exact-time design's tables as lazy DataFrames."""

    dim_datetime: DataFrame
    dim_location: DataFrame
    code_dims: dict[str, DataFrame]
    fact: DataFrame

    def dimensions(self) -> dict[str, DataFrame]:
        return {"dim_datetime": self.dim_datetime, "dim_location": self.dim_location, **self.code_dims}


def exact_time_warehouse(
    spark: SparkSession,
    raw: DataFrame,
    zones: DataFrame,
    existing_datetime: DataFrame | None = None,
    known_locations: DataFrame | None = None,
) -> ExactTimeWarehouse:
    """The exact-time design over ``raw`` and ``zones``; all raw rows kept."""
    dim_datetime = add_observed_timestamps(existing_datetime, raw)
    locations = location_dimension(zones, known_locations)
    code_dims = code_dimensions(spark)
    return ExactTimeWarehouse(dim_datetime, locations, code_dims, fact_v1(raw, locations, code_dims))


# Required (never null) columns of the hourly design.
CALENDAR_REQUIRED = [
    "datetime_sk", "datetime_ts", "date", "year", "quarter", "month", "day", "day_of_week", "hour",
]
FACT_V2_REQUIRED = [
    "trip_sk",
    "datetime_pickup_sk",
    "datetime_dropoff_sk",
    "pickup_location_sk",
    "dropoff_location_sk",
    "ratecode_sk",
    "payment_type_sk",
    "vendor_sk",
    "store_and_fwd_flag_sk",
]


def dimension_key_checks(tables: dict[str, DataFrame]) -> list[tuple[str, DataFrame, str]]:
    """Primary and natural keys of the location and code dimensions."""
    checks = [
        ("dim_location", tables["dim_location"], "location_sk"),
        ("dim_location", tables["dim_location"], "location_id"),
    ]
    for d in CODE_DIMENSIONS:
        checks.append((d.table, tables[d.table], d.key_column))
        checks.append((d.table, tables[d.table], d.code_column))
    return checks


def hourly_key_checks(tables: dict[str, DataFrame]) -> list[tuple[str, DataFrame, str]]:
    """Keys checked before the hourly design is published."""
    return dimension_key_checks(tables) + [
        ("dim_datetime_v2", tables["dim_datetime"], "datetime_sk"),
        ("fact_taxi_trips_v2", tables["fact_taxi_trips"], "trip_sk"),
    ]


def hourly_not_null_checks(tables: dict[str, DataFrame]) -> list[tuple[str, DataFrame, list[str]]]:
    return [
        ("dim_datetime", tables["dim_datetime"], CALENDAR_REQUIRED),
        ("fact_taxi_trips", tables["fact_taxi_trips"], FACT_V2_REQUIRED),
    ]


def exact_time_key_checks(tables: dict[str, DataFrame]) -> list[tuple[str, DataFrame, str]]:
    """Keys checked before the exact-time design is published."""
    return dimension_key_checks(tables) + [
        ("dim_datetime_v1", tables["dim_datetime"], "datetime_sk"),
        ("dim_datetime_v1", tables["dim_datetime"], "datetime_value"),
        ("fact_taxi_trips_v1", tables["fact_taxi_trips"], "trip_sk"),
    ]


def _zone_key(zones: DataFrame | None) -> list[tuple[str, DataFrame, str]]:
    return [] if zones is None else [("taxi_zones", zones, "locationid")]


def stored_locations(store: TableStore, layer: str) -> DataFrame | None:
    """The location dimension last stored in a layer, whose keys a new build keeps."""
    return store.read(f"{layer}/dim_location") if store.exists(f"{layer}/dim_location") else None


def exact_time_references(tables: dict[str, DataFrame]) -> list[tuple[str, DataFrame, str, bool]]:
    """(fact column, dimension, dimension key, dimension is small) of the v1 fact."""
    dim = tables
    return [
        ("vendor_sk", dim["dim_vendor"], "vendor_sk", True),
        ("pickup_datetime_sk", dim["dim_datetime"], "datetime_sk", False),
        ("dropoff_datetime_sk", dim["dim_datetime"], "datetime_sk", False),
        ("pu_location_sk", dim["dim_location"], "location_sk", True),
        ("do_location_sk", dim["dim_location"], "location_sk", True),
        ("ratecode_sk", dim["dim_ratecode"], "ratecode_sk", True),
        ("payment_type_sk", dim["dim_payment_type"], "payment_type_sk", True),
        ("store_and_fwd_sk", dim["dim_store_and_fwd_flag"], "flag_sk", True),
    ]


def _stage_all(store: TableStore, layer: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write every table as an unpublished version, as concurrent Spark jobs.

    The tables are independent, so their jobs share the cluster instead of
    queuing one after another.
    """
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(store.stage, f"{layer}/{name}", df) for name, df in tables.items()}
        return {name: future.result() for name, future in futures.items()}


def _run_checks(checks: list[tuple[DataFrame, str, str]]) -> None:
    """Run independent check reports as concurrent jobs; any violation raises."""
    with ThreadPoolExecutor(max_workers=len(checks)) as pool:
        futures = [pool.submit(require_no_violations, report, column, what) for report, column, what in checks]
        for future in futures:
            future.result()


def _publish_all(store: TableStore, layer: str, staged: dict[str, str]) -> dict[str, str]:
    """Publish dimensions before the fact; returns each table's published location."""
    order = [n for n in staged if n != "fact_taxi_trips"] + ["fact_taxi_trips"]
    published = {}
    for name in order:
        store.publish(f"{layer}/{name}", staged[name])
        published[name] = staged[name].replace("/stage-", "/snap-")
    return published


MANIFEST = "_manifest"
MANIFEST_SCHEMA = (
    "table_name string, location string, fingerprint string, "
    "calendar_lo timestamp_ntz, calendar_hi timestamp_ntz"
)


def _write_manifest(store: TableStore, layer: str, locations: dict[str, str], fingerprint: str | None,
                    calendar: HourlyCalendar | None = None) -> None:
    """Record a build's table versions; written last, it makes the build visible as a whole."""
    lo, hi = (calendar.lo, calendar.hi) if calendar is not None else (None, None)
    rows = [(name, location, fingerprint, lo, hi) for name, location in locations.items()]
    store.replace(f"{layer}/{MANIFEST}", store.spark.createDataFrame(rows, MANIFEST_SCHEMA))


def _from_locations(spark: SparkSession, calendar: HourlyCalendar, locations: dict[str, str]) -> HourlyWarehouse:
    tables = {name: spark.read.parquet(location) for name, location in locations.items()}
    return HourlyWarehouse(
        calendar,
        tables["dim_datetime"],
        tables["dim_location"],
        {d.table: tables[d.table] for d in CODE_DIMENSIONS},
        None,
        tables["fact_taxi_trips"],
    )


def _manifest_rows(store: TableStore, layer: str, fingerprint: str) -> list | None:
    name = f"{layer}/{MANIFEST}"
    if not store.exists(name):
        return None
    rows = store.read(name).collect()
    if not rows or any(r["fingerprint"] != fingerprint for r in rows):
        return None
    return rows


def load_hourly_warehouse(store: TableStore, fingerprint: str, layer: str = V2) -> HourlyWarehouse | None:
    """The stored hourly build made from inputs with this fingerprint, else None.

    The manifest pins each table's version, so a build that stopped half
    way through publishing is never mixed with an older one.
    """
    rows = _manifest_rows(store, layer, fingerprint)
    if rows is None:
        return None
    calendar = HourlyCalendar(rows[0]["calendar_lo"], rows[0]["calendar_hi"])
    return _from_locations(store.spark, calendar, {r["table_name"]: r["location"] for r in rows})


def load_exact_time_warehouse(store: TableStore, fingerprint: str) -> ExactTimeWarehouse | None:
    """The stored exact-time build made from inputs with this fingerprint, else None."""
    rows = _manifest_rows(store, V1, fingerprint)
    if rows is None:
        return None
    tables = {r["table_name"]: store.spark.read.parquet(r["location"]) for r in rows}
    return ExactTimeWarehouse(
        tables["dim_datetime"],
        tables["dim_location"],
        {d.table: tables[d.table] for d in CODE_DIMENSIONS},
        tables["fact_taxi_trips"],
    )


def store_hourly_warehouse(store: TableStore, warehouse: HourlyWarehouse, layer: str = V2,
                           fingerprint: str | None = None) -> HourlyWarehouse:
    """Write the dimensions and the fact, check keys, then publish them.

    Tables are staged first.  Nulls in required columns are counted while they
    are written, repeated keys on the staged files, and a violation stops the load
    before anything is published, leaving the previous version in place.  The manifest,
    written last, records the build's versions and the fingerprint of the
    inputs it was built from.
    """
    # Sorting each fact file by pickup hour (a local sort, no shuffle) keeps
    # row-group statistics of the key tight, so date windows skip row groups.
    fact = warehouse.fact.sortWithinPartitions("datetime_pickup_sk")
    written, nulls = {**warehouse.dimensions(), "fact_taxi_trips": fact}, {}
    for name, table, required in hourly_not_null_checks(written):
        written[name], nulls[name] = count_nulls(table, required)
    staged = _stage_all(store, layer, written)
    require_no_nulls(nulls)
    spark = store.spark
    tables = {name: spark.read.parquet(location) for name, location in staged.items()}
    keys = hourly_key_checks(tables) + _zone_key(warehouse.zones)
    require_no_violations(unique_key_violations(keys), "violations", "unique keys")
    locations = _publish_all(store, layer, staged)
    _write_manifest(store, layer, locations, fingerprint, warehouse.calendar)
    built = _from_locations(spark, warehouse.calendar, locations)
    built.valid_trips = warehouse.valid_trips
    return built


def store_exact_time_warehouse(store: TableStore, spark: SparkSession, raw: DataFrame,
                               zones: DataFrame, fingerprint: str | None = None) -> ExactTimeWarehouse:
    """Build, check and publish the exact-time design, dimensions first.

    The time dimension only gains timestamps not yet stored, keeping the
    keys of earlier loads; the fact is replaced, never appended twice.
    Unique-key and foreign-key violations stop the load before publishing.
    """
    existing = store.read(f"{V1}/dim_datetime") if store.exists(f"{V1}/dim_datetime") else None
    warehouse = exact_time_warehouse(spark, raw, zones, existing, stored_locations(store, V1))
    staged = _stage_all(store, V1, {**warehouse.dimensions(), "fact_taxi_trips": warehouse.fact})
    tables = {name: spark.read.parquet(location) for name, location in staged.items()}
    _run_checks([
        (unique_key_violations(exact_time_key_checks(tables) + _zone_key(zones)), "violations", "unique keys"),
        (foreign_key_violations(tables["fact_taxi_trips"], exact_time_references(tables)), "violations",
         "foreign keys"),
    ])
    locations = _publish_all(store, V1, staged)
    _write_manifest(store, V1, locations, fingerprint)
    written = {name: spark.read.parquet(location) for name, location in locations.items()}
    return ExactTimeWarehouse(
        written["dim_datetime"],
        written["dim_location"],
        {d.table: written[d.table] for d in CODE_DIMENSIONS},
        written["fact_taxi_trips"],
    )


def register_views(tables: dict[str, DataFrame], prefix: str) -> list[str]:
    """Expose tables as session views named ``<prefix>_<table>`` for SQL users.

    With a stored build the views read the build's pinned versions, so
    ``spark.sql`` queries see one consistent warehouse.  Returns the names.
    """
    names = []
    for name, df in tables.items():
        view = f"{prefix}_{name}"
        df.createOrReplaceTempView(view)
        names.append(view)
    return names
