"""Streaming jobs of an input folder, run until the data present is processed.

Each job starts its stream with an ``availableNow`` trigger, waits for it
to finish and returns what it served or appended.  Progress is kept under
the folder's ``TableStore``, so running a job again resumes: files already
processed are not read again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.operators import reports
from tripstar.operators.dimensions import code_dimensions
from tripstar.plans.hourly_jobs import inputs_fingerprint, reporting_warehouse
from tripstar.plans.ingest_jobs import DELIVERY, ingest_landing_file, raw_table
from tripstar.plans.warehouse import V2, HourlyWarehouse
from tripstar.sources.landing import ingest_file
from tripstar.sources.tables import LOAD_LOG_SCHEMA, TableStore, TripSources, file_stamps
from tripstar.streaming import live
from tripstar.streaming.distinct import DistinctTrips
from tripstar.streaming.merged import MergedWarehouse

MERGED = f"{V2}_merged"
LIVE_DAILY = "served/live_daily_trip_counts"
LIVE_DENSITY = "served/live_hour_weekday_density"
STREAMED_FACT = f"{V2}/fact_taxi_trips_streamed"
INPUTS = "path string, stamp string, generation int"
CALENDAR_EXTENSION = f"{V2}/dim_datetime_streamed"


def _generation(store: TableStore, pattern: str, name: str) -> int:
    """How often a file that the stream had read was replaced or removed since.

    A stream never reads a path again, so the report starts anew then; files that
    are only added continue the stream.
    """
    table, now = f"served/{name}_inputs", file_stamps(store.spark, pattern)
    seen = store.read(table) if store.exists(table) else store.spark.createDataFrame([], INPUTS)
    current = store.spark.createDataFrame(now, "path string, stamp string")
    generation = seen.agg(F.max("generation")).first()[0] or 0
    if seen.join(current, ["path", "stamp"], "left_anti").limit(1).count():
        generation += 1
    store.replace(table, current.withColumn("generation", F.lit(generation)))
    return generation


def _live(spark: SparkSession, source_dir: str, cells, served: str, name: str) -> DataFrame:
    store = TableStore.for_source(spark, source_dir)
    sources = TripSources(spark, source_dir)
    schema = spark.read.parquet(sources.path("taxi_trips")).schema
    stream = live.read_arriving(spark, sources.arriving("taxi_trips"), schema)
    checkpoint = store.stream_checkpoint(f"{name}-{_generation(store, sources.arriving('taxi_trips'), name)}")
    query = live.live_counts(stream, sources.zones(), code_dimensions(spark), cells, store, served, checkpoint)
    query.awaitTermination()
    return store.read(served)


def streaming_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live daily trip counts of the raw trips as they arrive; returns the served table."""
    return _live(spark, source_dir, live.daily_cells, LIVE_DAILY, "live_daily_trip_counts")


def streaming_hour_weekday_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live weekday-by-hour counts of the raw trips as they arrive; returns the served table."""
    return _live(spark, source_dir, live.weekday_hour_cells, LIVE_DENSITY, "live_hour_weekday_density")


def streaming_fact_v2_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append newly loaded raw trips to the hourly fact without rebuilding it.

    The delivered file is loaded into the raw trips (once); the load log is
    streamed, and the rows of each load it names are keyed against the stored build's calendar
    (grown forward to the new pickups' hours, existing keys unchanged) and
    dimensions, and appended to the fact's streamed part.  Returns the
    appended fact rows.
    """
    store = TableStore.for_source(spark, source_dir)
    sources = TripSources(spark, source_dir)
    built = reporting_warehouse(spark, source_dir)
    ingest_landing_file(spark, source_dir)
    raw = raw_table(spark, source_dir)
    raw.next_trip_id()  # there is a log, then, even if nothing was loaded
    stream = live.read_arriving(spark, raw.log_path, LOAD_LOG_SCHEMA)
    fact_path = store.table_path(STREAMED_FACT)
    query = live.append_fact(
        stream,
        sources.zones(),
        built.calendar,
        built.dim_location,
        built.code_dims,
        store,
        CALENDAR_EXTENSION,
        fact_path,
        store.stream_checkpoint("fact_v2_append"),
        trips_of=lambda loads: raw.read_loads([r["folder"] for r in loads.where("folder IS NOT NULL").collect()]),
    )
    query.awaitTermination()
    return live.read_appended_fact(spark, fact_path)


def merged_warehouse(spark: SparkSession, source_dir: str) -> HourlyWarehouse:
    """The hourly design with the delivered trips merged in as they arrive; all reports run over it.

    The merge starts anew when the loaded trips, the zones or the code change.
    """
    store, sources = TableStore.for_source(spark, source_dir), TripSources(spark, source_dir)
    built, inputs = reporting_warehouse(spark, source_dir), inputs_fingerprint(spark, source_dir)
    table = f"{MERGED}/{hashlib.sha1(inputs.encode()).hexdigest()[:12]}"
    merged = MergedWarehouse(store, table, built, sources.raw_trips(), sources.zones())
    ingest_landing_file(spark, source_dir)
    raw = raw_table(spark, source_dir)
    raw.next_trip_id()  # there is a log, then, even if nothing was loaded

    def merge(loads: DataFrame, batch: int) -> None:
        named = loads.where((F.col("source_file") == DELIVERY) & F.col("folder").isNotNull())
        merged.merge(raw.read_loads([r["folder"] for r in named.collect()]), batch)

    stream = live.read_arriving(spark, raw.log_path, LOAD_LOG_SCHEMA)
    progress = stream.writeStream.option("checkpointLocation", store.stream_checkpoint(table))
    progress.foreachBatch(merge).trigger(availableNow=True).start().awaitTermination()
    return merged.read()


def merge_streamed_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge arriving trips into the hourly fact; return it with the values its keys stand for."""
    wh = merged_warehouse(spark, source_dir)
    return reports.fact_values(wh.fact, wh.dim_datetime, wh.dim_location, wh.code_dims, wh.calendar.rows)


def ingest_files_resumable(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every delivered file of the folder when it arrives, each once; returns the newest month's raw rows."""
    store, sources, raw = TableStore.for_source(spark, source_dir), TripSources(spark, source_dir), raw_table(spark, source_dir)
    live.ingest_arriving_files(spark, sources.landing_glob(), raw, store.stream_checkpoint("arrivals")).awaitTermination()
    # A stream reads a path once; this finds its load, or loads new content that has come under the same name.
    return ingest_file(spark, sources.landing_file(), raw)


def streaming_distinct_trips(spark: SparkSession, source_dir: str, files_per_batch: int = 10_000) -> DataFrame:
    """Daily rows and different trips of the raw and reloaded trips as they arrive, each trip counted once."""
    store, sources = TableStore.for_source(spark, source_dir), TripSources(spark, source_dir)
    pattern = sources.arriving("{taxi_trips,reloaded_trips}")
    name = f"distinct_trips-{_generation(store, pattern, 'distinct_trips')}"
    trips = DistinctTrips(store, f"served/{name}")
    stream = live.read_arriving(spark, pattern, spark.read.parquet(sources.path("taxi_trips")).schema, files_per_batch)
    progress = stream.writeStream.option("checkpointLocation", store.stream_checkpoint(name))
    progress.foreachBatch(trips.add).trigger(availableNow=True).start().awaitTermination()
    return trips.read()


__all__ = [
    "streaming_daily_counts",
    "streaming_distinct_trips",
    "streaming_hour_weekday_density",
    "streaming_fact_v2_append",
    "merge_streamed_trips",
    "ingest_files_resumable",
]
