"""Daily counts of different trips from a stream that repeats them.

A repeat can come any time after its first, so no trip may be forgotten.  The keys of
trips seen are therefore kept in stored files, not in the stream's memory, and each
batch is compared with the stored keys of its own dates only.

One small table names the files of keys and the daily totals.  It is replaced last, so
a batch counts whole or not at all, and one that is replayed after a failure changes
nothing.  After ``MOST_FILES`` batches their keys are written together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.operators.cleaning import TRIP_IDENTITY
from tripstar.sources.tables import TableStore

STATE = "batch long, seen array<string>, totals string"
TOTALS = "trip_date date, arrivals long, trip_count long"
MOST_FILES = 20


class DistinctTrips:
    """Stored totals per pickup date: rows that arrived, and different trips among them."""

    def __init__(self, store: TableStore, table: str):
        self.store, self.table = store, table

    def _state(self) -> tuple[int, list[str], str | None]:
        if not self.store.exists(f"{self.table}/state"):
            return -1, [], None
        return tuple(self.store.read(f"{self.table}/state").first())

    def _write(self, part: str, rows: DataFrame) -> str:
        location = self.store.new_location(f"{self.table}/{part}", kind="batch")
        rows.write.parquet(location)
        return location

    def add(self, trips: DataFrame, batch: int) -> None:
        """Count a batch of raw trips; batches come in order, a repeated one changes nothing."""
        last, seen, totals = self._state()
        if batch <= last:
            return
        spark, identity = self.store.spark, ["trip_date", *TRIP_IDENTITY]
        keys = trips.withColumn("trip_date", F.to_date("tpep_pickup_datetime")).groupBy(*identity)
        arrived = spark.read.parquet(self._write("arrived", keys.agg(F.count(F.lit(1)).alias("arrivals"))))
        new = arrived
        if seen:
            first, final = arrived.agg(F.min("trip_date"), F.max("trip_date")).first()
            of_dates = F.col("trip_date").isNull() | F.col("trip_date").between(F.lit(first), F.lit(final))
            known = spark.read.parquet(*seen).where(of_dates).select(*[F.col(c).alias(f"known_{c}") for c in identity])
            same = [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in identity]
            new = arrived.join(known, same, "left_anti")
        written = self._write("seen", new.select(*identity).sortWithinPartitions("trip_date"))
        seen = [*seen, written]
        if len(seen) > MOST_FILES:
            seen = [self._write("seen", spark.read.parquet(*seen).repartitionByRange("trip_date").sortWithinPartitions("trip_date"))]
        counted = arrived.groupBy("trip_date").agg(F.sum("arrivals").alias("arrivals"), F.lit(0).cast("long").alias("trip_count"))
        counted = counted.unionByName(
            spark.read.parquet(written).groupBy("trip_date").agg(F.lit(0).cast("long").alias("arrivals"), F.count(F.lit(1)).alias("trip_count"))
        )
        if totals:
            counted = counted.unionByName(spark.read.schema(TOTALS).parquet(totals))
        daily = counted.groupBy("trip_date").agg(F.sum("arrivals").alias("arrivals"), F.sum("trip_count").alias("trip_count"))
        state = (batch, seen, self._write("totals", daily.coalesce(1)))
        self.store.replace(f"{self.table}/state", spark.createDataFrame([state], STATE))

    def read(self) -> DataFrame:
        """The daily totals after the last whole batch."""
        totals = self._state()[2]
        spark = self.store.spark
        return spark.read.schema(TOTALS).parquet(totals) if totals else spark.createDataFrame([], TOTALS)
