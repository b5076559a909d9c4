"""Structured Streaming jobs over arriving raw trips.

* ``live_counts``: keeps a report (daily counts, the weekday-by-hour heat
  map) up to date as trips arrive.  The aggregate runs in complete mode
  with no watermark, so a trip whose pickup is long past still adds to its
  day; its state is one row per report cell (days, or 168 cells), which
  stays small however many trips arrive.  Each micro-batch writes the whole
  report as the served table's next snapshot, so a replayed batch writes
  the same content.
* ``append_fact``: keys arriving trips against the stored hourly calendar,
  grown forward as new hours arrive, and the dimensions, and appends each
  batch to its own folder, written once, so each batch lands exactly once.
  Trips that end after the calendar wait for it to grow.
* ``ingest_arriving_files``: the stream only names the files that arrive; each
  is then read with its own schema, checked and loaded like any delivery, and
  the load log keeps a batch replayed after a failure from loading it twice.

Progress lives in each job's checkpoint folder, so a stopped job resumes
where it stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar import schemas
from tripstar.functions.time import weekday_sunday0
from tripstar.operators.cleaning import clean_trips
from tripstar.operators.dimensions import PAYMENT_TYPE, RATECODE, STORE_AND_FWD_FLAG, VENDOR
from tripstar.operators.facts import HourlyCalendar, fact_v2
from tripstar.operators.locations import keep_valid_locations
from tripstar.sources import landing
from tripstar.sources.tables import RawTripsTable, TableStore, path_exists

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def read_arriving(spark: SparkSession, path: str, schema, files_per_batch: int = 10_000) -> DataFrame:
    """A stream of the Parquet files arriving at ``path`` (a folder or a glob)."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def countable_trips(trips: DataFrame, zones: DataFrame, code_dims: dict[str, DataFrame]) -> DataFrame:
    """Trips passing the hourly design's rules except the calendar.

    Clean values, one to six passengers, both zones known and every code in
    its dimension; the lookups are stream-static semi joins.
    """
    kept = keep_valid_locations(clean_trips(trips), zones)
    for dim, column in [
        (RATECODE, "ratecodeid"),
        (PAYMENT_TYPE, "payment_type"),
        (VENDOR, "vendorid"),
        (STORE_AND_FWD_FLAG, "store_and_fwd_flag"),
    ]:
        codes = code_dims[dim.table].select(F.col(dim.code_column).alias(f"__{dim.list_name}"))
        kept = kept.join(codes, kept[column] == codes[f"__{dim.list_name}"], "left_semi")
    return kept


def daily_cells(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.to_date(PICKUP).alias("trip_date")).agg(
        F.count(F.lit(1)).cast("long").alias("trip_count")
    )


def weekday_hour_cells(trips: DataFrame) -> DataFrame:
    return trips.groupBy(
        weekday_sunday0(PICKUP).alias("day_of_week"), F.hour(PICKUP).alias("hour")
    ).agg(F.count(F.lit(1)).cast("long").alias("trip_count"))


def live_counts(
    stream: DataFrame,
    zones: DataFrame,
    code_dims: dict[str, DataFrame],
    cells: Callable[[DataFrame], DataFrame],
    store: TableStore,
    served_table: str,
    checkpoint: str,
):
    """Start the live report; returns the running ``StreamingQuery``."""
    report = cells(countable_trips(stream, zones, code_dims))

    def serve(batch: DataFrame, batch_id: int) -> None:
        store.replace(served_table, batch)

    return (
        report.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(serve)
        .trigger(availableNow=True)
        .start()
    )


def append_fact(
    stream: DataFrame,
    zones: DataFrame,
    calendar: HourlyCalendar,
    locations: DataFrame,
    code_dims: dict[str, DataFrame],
    store: TableStore,
    extension_table: str,
    fact_path: str,
    checkpoint: str,
    trips_of: Callable[[DataFrame], DataFrame] = lambda batch: batch,
):
    """Start appending arriving trips to the fact at ``fact_path``; returns the query.

    Arriving rows (``trips_of`` a batch of the stream) are cleaned and
    zone-checked, then keyed exactly as the batch build keys them.  A calendar
    key is an hour's position after the first hour, so the calendar can grow
    forward without changing any key: each batch extends it to its latest pickup
    hour and stores the added hours in ``extension_table``.  Trips that end after
    it wait in a folder of their batch and are tried again with the next, so
    batches of any size give the same fact.  Trips before the first hour or with
    unknown codes are dropped.  Each batch's rows go to their own folder, written
    once, so a replayed batch adds nothing.  Rows are taken to be new trips (the
    load key is unique across loads), so no other state is kept.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        target = f"{fact_path}/batch={batch_id:012d}"
        if path_exists(store.spark, f"{target}/_SUCCESS"):
            return
        valid = keep_valid_locations(clean_trips(trips_of(batch)), zones)
        waiting = f"{fact_path}_waiting/batch={batch_id - 1:012d}"
        if path_exists(store.spark, f"{waiting}/_SUCCESS"):
            valid = valid.unionByName(store.spark.read.schema(valid.schema).parquet(waiting))
        grown = _extended_calendar(store, extension_table, calendar)
        latest = valid.agg(F.max(PICKUP)).first()[0]
        if latest is not None and grown.lo is not None:
            hour = latest.replace(minute=0, second=0, microsecond=0)
            if hour > grown.hi:
                grown = HourlyCalendar(grown.lo, hour)
                added = grown.frame(store.spark).where(F.col("datetime_ts") > F.lit(calendar.hi))
                store.replace(extension_table, added)
        ends_later = grown.contains(PICKUP) & ~grown.contains(DROPOFF) & (F.col(DROPOFF) > F.col(PICKUP))
        valid.where(ends_later).write.mode("overwrite").parquet(f"{fact_path}_waiting/batch={batch_id:012d}")
        fact_v2(valid, grown, locations, code_dims).write.mode("overwrite").parquet(target)

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(append)
        .trigger(availableNow=True)
        .start()
    )


def _extended_calendar(store: TableStore, extension_table: str, calendar: HourlyCalendar) -> HourlyCalendar:
    if not store.exists(extension_table):
        return calendar
    top = store.read(extension_table).agg(F.max("datetime_ts")).first()[0]
    return calendar if top is None or top <= calendar.hi else HourlyCalendar(calendar.lo, top)


def read_appended_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The fact rows appended so far (committed batches only)."""
    if not path_exists(spark, fact_path):
        return spark.createDataFrame([], schemas.FACT_V2)
    return spark.read.schema(schemas.FACT_V2).parquet(f"{fact_path}/batch=*").select(*schemas.FACT_V2.fieldNames())


def ingest_arriving_files(
    spark: SparkSession,
    landing_path: str,
    raw: RawTripsTable,
    checkpoint: str,
    load_date: dt.date | None = None,
    files_per_batch: int = 100,
):
    """Start loading the deliveries that arrive at ``landing_path``, one commit each; returns the query."""
    listed = "path string, modificationTime timestamp, length long, content binary"  # only paths are read
    names = spark.readStream.format("binaryFile").schema(listed).option("maxFilesPerTrigger", files_per_batch)
    # A delivery is a Parquet file or a folder of part files.
    delivery = F.regexp_extract("path", r"^(.*?\.parquet)(/|$)", 1)
    stream = names.load(landing_path).select(delivery.alias("delivery"))

    def load(batch: DataFrame, batch_id: int) -> None:
        for row in sorted(batch.distinct().collect()):
            landing.ingest_file(spark, row["delivery"], raw, load_date)

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(load)
        .trigger(availableNow=True)
        .start()
    )


__all__ = [
    "append_fact",
    "countable_trips",
    "daily_cells",
    "ingest_arriving_files",
    "live_counts",
    "read_appended_fact",
    "read_arriving",
    "weekday_hour_cells",
]
