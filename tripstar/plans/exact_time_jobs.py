"""Jobs of the exact-time warehouse design (v1) and the warehouse-wide checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.operators import reports
from tripstar.operators.dimensions import add_observed_timestamps
from tripstar.operators.quality import foreign_key_violations as missing_references
from tripstar.operators.quality import unique_key_violations as repeated_keys
from tripstar.operators.facts import reject_reasons
from tripstar.plans.hourly_jobs import inputs_fingerprint, reporting_warehouse
from tripstar.plans.warehouse import (
    V1,
    ExactTimeWarehouse,
    exact_time_references,
    load_exact_time_warehouse,
    store_exact_time_warehouse,
)
from tripstar.sources.tables import TableStore, TripSources


def build_dim_datetime_observed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The observed-time dimension; a rerun inserts only timestamps not yet present."""
    store = TableStore.for_source(spark, source_dir)
    name = f"{V1}/dim_datetime"
    existing = store.read(name) if store.exists(name) else None
    dim = add_observed_timestamps(existing, TripSources(spark, source_dir).raw_trips())
    return store.replace(name, dim)


def build_fact_trips_v1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, check and store the exact-time design; returns the stored fact."""
    sources = TripSources(spark, source_dir)
    store = TableStore.for_source(spark, source_dir)
    fingerprint = inputs_fingerprint(spark, source_dir)
    return store_exact_time_warehouse(store, spark, sources.raw_trips(), sources.zones(), fingerprint).fact


def stored_exact_time_warehouse(spark: SparkSession, source_dir: str) -> ExactTimeWarehouse:
    """The stored exact-time design of an input folder; built and stored first if missing or stale."""
    store = TableStore.for_source(spark, source_dir)
    fingerprint = inputs_fingerprint(spark, source_dir)
    stored = load_exact_time_warehouse(store, fingerprint)
    if stored is not None:
        return stored
    sources = TripSources(spark, source_dir)
    return store_exact_time_warehouse(store, spark, sources.raw_trips(), sources.zones(), fingerprint)


def weekend_trip_counts_v1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact-time fact rows by whether the pickup fell on a weekend."""
    wh = stored_exact_time_warehouse(spark, source_dir)
    return reports.weekend_trip_counts(wh.fact, wh.dim_datetime)


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per exact-time fact key: non-null keys missing from their dimension."""
    wh = stored_exact_time_warehouse(spark, source_dir)
    tables = {**wh.dimensions(), "fact_taxi_trips": wh.fact}
    return missing_references(wh.fact, exact_time_references(tables))


def unique_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated values of the lookup's and both designs' primary and natural keys."""
    zones = TripSources(spark, source_dir).zones()
    v1 = stored_exact_time_warehouse(spark, source_dir)
    v2 = reporting_warehouse(spark, source_dir)
    checks = [("taxi_zones", zones, "locationid")]
    checks += [
        ("dim_location", v2.dim_location, "location_sk"),
        ("dim_location", v2.dim_location, "location_id"),
    ]
    for table, key, natural in [
        ("dim_ratecode", "ratecode_sk", "ratecode_id"),
        ("dim_payment_type", "payment_type_sk", "payment_type_id"),
        ("dim_vendor", "vendor_sk", "vendor_id"),
        ("dim_store_and_fwd_flag", "flag_sk", "flag_value"),
    ]:
        checks += [(table, v2.code_dims[table], key), (table, v2.code_dims[table], natural)]
    checks += [
        ("dim_datetime_v1", v1.dim_datetime, "datetime_sk"),
        ("dim_datetime_v1", v1.dim_datetime, "datetime_value"),
        ("dim_datetime_v2", v2.dim_datetime, "datetime_sk"),
        ("fact_taxi_trips_v1", v1.fact, "trip_sk"),
        ("fact_taxi_trips_v2", v2.fact, "trip_sk"),
    ]
    return repeated_keys(checks)


class ReconciliationError(RuntimeError):
    pass


def warehouse_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that both facts and the reports reconcile with the raw trips.

    Rows (check_name, expected, actual); the run fails if any differs.  The
    hourly design is stored first, and the reports read the stored fact.
    """
    sources = TripSources(spark, source_dir)
    raw, zones = sources.raw_trips(), sources.zones()
    built = reporting_warehouse(spark, source_dir)
    v1 = stored_exact_time_warehouse(spark, source_dir)
    rejected = reject_reasons(raw, zones, built.calendar, built.code_dims)
    fact, cal, rows = built.fact, built.dim_datetime, built.calendar.rows
    sums = [
        ("daily_sum", reports.daily_trip_counts(fact, cal, rows)),
        ("borough_sum", reports.trips_by_borough(fact, built.dim_location)),
        ("payment_sum", reports.payment_distribution(fact, built.code_dims["dim_payment_type"])),
        ("density_sum", reports.hour_weekday_density(fact, cal, rows)),
    ]
    report_sums = None
    for name, report in sums:
        part = report.agg(F.coalesce(F.sum("trip_count"), F.lit(0)).cast("long").alias("actual")).select(
            F.lit(name).alias("check_name"), "actual"
        )
        report_sums = part if report_sums is None else report_sums.unionByName(part)
    raw_rows = raw.count()
    fact_rows = fact.count()
    checks = [
        ("fact_v1_rows", raw_rows, v1.fact.count()),
        ("fact_v2_plus_rejects", raw_rows, fact_rows + rejected.count()),
    ]
    checks += [(r["check_name"], fact_rows, r["actual"]) for r in report_sums.collect()]
    result = spark.createDataFrame(checks, "check_name string, expected long, actual long")
    differing = [c for c in checks if c[1] != c[2]]
    if differing:
        raise ReconciliationError(f"warehouse does not reconcile: {differing}")
    return result


__all__ = [
    "build_dim_datetime_observed",
    "build_fact_trips_v1",
    "weekend_trip_counts_v1",
    "foreign_key_violations",
    "unique_key_violations",
    "warehouse_reconciliation",
]
