"""A reload rewrites only the months it touches, and a retyped flag binds later loads."""

from __future__ import annotations

import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tripstar import schemas
from tripstar.operators.cleaning import merge_reloaded_trips
from tripstar.plans import hourly_jobs, ingest_jobs, retention_jobs, staging_jobs
from tripstar.sources.tables import PartitionedTable, RawTripsTable, TableStore, TripSources, file_stamps


def copied_folder(small_dir, tmp_path) -> str:
    for name in ["taxi_trips", "reloaded_trips", "taxi_zones"]:
        shutil.copyfile(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    return str(tmp_path)


def month_files(spark, table) -> dict[str, set]:
    """The files of each month, with their sizes and times."""
    files: dict[str, set] = {}
    for path, stamp in file_stamps(spark, f"{table.path}/pickup_month=*"):
        files.setdefault(path.split("pickup_month=")[1].split("/")[0], set()).add((path, stamp))
    return files


def test_months_without_reloaded_trips_keep_their_files(spark, small_dir, tmp_path):
    source = copied_folder(small_dir, tmp_path)
    first = staging_jobs.curated_trips_by_month(spark, source)
    curated = staging_jobs.curated_months(spark, source)
    rows, files = sorted(map(str, first.collect())), month_files(spark, curated)
    touched = {str(r.pickup_month or "__HIVE_DEFAULT_PARTITION__") for r in first.where("rewritten").collect()}
    assert touched and touched < set(files)
    assert sorted(map(str, staging_jobs.curated_trips_by_month(spark, source).collect())) == rows
    again = month_files(spark, curated)
    assert {m for m in files if files[m] != again[m]} == touched
    both = TripSources(spark, source).raw_trips().unionByName(spark.read.parquet(f"{source}/reloaded_trips.parquet"))
    assert len(rows) == merge_reloaded_trips(both).count()


def test_merging_raw_trips_rewrites_changed_months_only(spark, small_dir, tmp_path):
    source = copied_folder(small_dir, tmp_path)
    staging_jobs.dedup_reloaded_trips(spark, source)
    curated = PartitionedTable(
        TableStore.for_source(spark, source), staging_jobs.CURATED_TRIPS, staging_jobs.TRIPS_BY_MONTH, "pickup_month"
    )
    files = month_files(spark, curated)
    staging_jobs.dedup_reloaded_trips(spark, source)
    assert month_files(spark, curated) == files
    added = spark.read.parquet(f"{small_dir}/reloaded_trips.parquet")  # all picked up in February
    trips = spark.read.parquet(f"{small_dir}/taxi_trips.parquet").unionByName(added)
    trips.coalesce(1).write.parquet(f"{source}/more/taxi_trips.parquet")
    shutil.copy(next((tmp_path / "more" / "taxi_trips.parquet").glob("part-*")), f"{source}/taxi_trips.parquet")
    merged = staging_jobs.dedup_reloaded_trips(spark, source)
    after = month_files(spark, curated)
    assert {m for m in after if files.get(m) != after[m]} == {"2025-02-01"}
    assert merged.count() == merge_reloaded_trips(TripSources(spark, source).raw_trips()).count()


def test_jobs_read_the_loaded_zones_and_the_retyped_flag(spark, small_dir, tmp_path):
    source = copied_folder(small_dir, tmp_path)
    sources = TripSources(spark, source)
    delivered = tmp_path / "zones.csv"  # a made-up lookup with three of the zones
    delivered.write_text("LocationID,Borough,Zone,service_zone\n1,A,x,\n2,B,y,\n161,C,z,\n")
    before = staging_jobs.valid_location_trips(spark, source).count()
    ingest_jobs.load_zone_lookup(spark, source, str(delivered))
    assert sorted(r.locationid for r in sources.zones().collect()) == [1, 2, 161]
    assert 0 < staging_jobs.valid_location_trips(spark, source).count() < before
    assert {r.borough for r in hourly_jobs.trips_by_borough(spark, source).collect()} <= {"A", "B", "C"}

    assert "char(1)" not in str(sources.raw_trips().schema["store_and_fwd_flag"].metadata)
    ingest_jobs.retype_flag_column(spark, source)
    for trips in (TripSources(spark, source).raw_trips(), ingest_jobs.raw_table(spark.newSession(), source).read()):
        assert "char(1)" in str(trips.schema["store_and_fwd_flag"].metadata)


def test_the_warehouse_lists_its_own_old_versions(spark, tmp_path):
    source = str(tmp_path / "trips")
    store = TableStore.for_source(spark, source)
    for n in range(5):
        store.replace("layer/often", spark.range(n))
    store.replace("once", spark.range(3))
    old = retention_jobs.own_snapshot_retention(spark, source, keep=2).orderBy("newer_versions").collect()
    assert [(r.table_name, r.newer_versions) for r in old] == [("layer/often", n) for n in (2, 3, 4)]
    assert [r.version_id for r in old] == sorted((r.version_id for r in old), reverse=True)


def test_loads_with_longer_flags_fail_once_the_flag_is_retyped(spark, small_dir, tmp_path):
    raw = RawTripsTable(spark, [f"{small_dir}/taxi_trips.parquet"], str(tmp_path / "loads"))
    long_flag = spark.read.parquet(f"{small_dir}/taxi_trips.parquet").limit(1).withColumn("store_and_fwd_flag", F.lit("YES"))
    raw.append(long_flag, "made-up.parquet", "a", 1)
    raw.set_single_character_flag()
    with pytest.raises(PySparkException, match="one character"):
        raw.append(long_flag, "made-up.parquet", "b", 2)
    assert len(raw.load_log()) == 1 and raw.read_loads([raw.load_log()[0]["folder"]]).schema == schemas.RAW_TRIPS
