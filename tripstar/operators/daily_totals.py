"""Daily totals as they stood after each load, kept up to date by the dates a load touches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar import schemas
from tripstar.operators.cleaning import TRIP_IDENTITY
from tripstar.sources.tables import PartitionedTable, TableStore

VERSION = ["trip_id", "precedence", "total_amount"]
VERSIONS = T.StructType(
    [T.StructField("trip_date", T.DateType())]
    + [schemas.RAW_TRIPS[name] for name in [*TRIP_IDENTITY, "load_date", "trip_id", "total_amount"]]
    + [T.StructField("precedence", T.IntegerType())]
)
TOTALS = T.StructType([
    T.StructField("load_date", T.DateType()),
    T.StructField("trip_date", T.DateType()),
    T.StructField("trip_count", T.LongType()),
    T.StructField("total_amount_total", T.DecimalType(20, 2)),
])


def newest_of_each_load(versions: DataFrame) -> DataFrame:
    """The version of each trip that counts after each load: the largest trip_id, then precedence."""
    newest = F.max(F.struct(*VERSION)).alias("newest")
    return versions.groupBy("trip_date", *TRIP_IDENTITY, "load_date").agg(newest).select(
        "trip_date", *TRIP_IDENTITY, "load_date", "newest.*"
    )


def totals_after_loads(versions: DataFrame) -> DataFrame:
    """Per load and pickup date in it: all trips of that date after the load, and their amounts.

    ``versions`` has the newest version of each trip in each load.  A load changes a date's
    totals by its new trips, and by what corrected trips now cost more or less; adding
    these changes up in the order of loads gives the totals after each.  Loads go by date,
    rows without one come last.
    """
    loads = F.col("load_date").asc_nulls_last()
    trip = Window.partitionBy("trip_date", *TRIP_IDENTITY).orderBy(loads)
    changes = versions.select(
        "load_date",
        "trip_date",
        F.when(F.row_number().over(trip) == 1, 1).otherwise(0).alias("trips"),
        (F.coalesce("total_amount", F.lit(0)) - F.coalesce(F.lag("total_amount").over(trip), F.lit(0))).alias("amount"),
        (F.col("total_amount").isNotNull().cast("int") - F.coalesce(F.lag(F.col("total_amount").isNotNull().cast("int")).over(trip), F.lit(0))).alias("priced"),
    )
    daily = changes.groupBy("load_date", "trip_date").agg(*[F.sum(c).alias(c) for c in ("trips", "amount", "priced")])
    so_far = Window.partitionBy("trip_date").orderBy(loads)
    total = F.when(F.sum("priced").over(so_far) > 0, F.sum("amount").over(so_far))
    return daily.select(
        "load_date", "trip_date", F.sum("trips").over(so_far).alias("trip_count"), total.cast("decimal(20,2)").alias("total_amount_total")
    )


class DailyTotals:
    """Stored daily totals, and the trip versions behind them, by pickup date."""

    def __init__(self, store: TableStore, name: str):
        self.versions = PartitionedTable(store, f"{name}/versions", VERSIONS, "trip_date")
        self.totals = PartitionedTable(store, f"{name}/totals", TOTALS, "trip_date")

    def add(self, trips: DataFrame, precedence: int = 0) -> None:
        """Take in raw trips of one or more loads; only the dates they touch are read and counted again.

        The same rows taken in again change nothing.  Between versions with equal load
        date and trip_id the higher ``precedence`` holds.
        """
        new = trips.withColumns({"trip_date": F.to_date("tpep_pickup_datetime"), "precedence": F.lit(precedence)})
        touched = [row[0] for row in new.select("trip_date").distinct().collect()]
        both = self.versions.read(touched).unionByName(new.select(*VERSIONS.names))
        self.versions.replace(newest_of_each_load(both))
        self.totals.replace(totals_after_loads(self.versions.read(touched)))

    def read(self) -> DataFrame:
        return self.totals.read()
