"""Merging arriving trips into a stored hourly build, without rebuilding it.

The merged fact is the stored fact plus a folder of rows for each merged batch.
The calendar grows to the earliest and latest pickup hour seen; its old keys stay,
so no stored row changes.  Valid trips with an hour outside the calendar wait and
enter once it has grown over them, so the result is the same however the trips
are cut into batches.

One small table names the batch folders, the waiting trips and the calendar.  It is
replaced last, so readers see a batch's rows and hours together or not at all, and
a batch that is replayed after a failure counts once.  After ``MOST_FILES`` batches
their rows are written together.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tripstar import schemas
from tripstar.operators.facts import HourlyCalendar, fact_v2
from tripstar.plans.warehouse import DROPOFF, PICKUP, HourlyWarehouse, staged_trips
from tripstar.sources.tables import TableStore

MOST_FILES = 20
STATE = "batch long, facts array<string>, waiting string, lo timestamp_ntz, hi timestamp_ntz, first_key int"


class MergedWarehouse:
    """A stored hourly build and the trips merged into it since, under ``table``."""

    def __init__(self, store: TableStore, table: str, built: HourlyWarehouse, raw: DataFrame, zones: DataFrame):
        self.store, self.table, self.built, self.raw, self.zones = store, table, built, raw, zones

    def _state(self) -> tuple[int, list[str], str | None, HourlyCalendar]:
        if not self.store.exists(f"{self.table}/state"):
            return -1, [], None, self.built.calendar
        row = self.store.read(f"{self.table}/state").first()
        return row["batch"], row["facts"], row["waiting"], HourlyCalendar(row["lo"], row["hi"], first_key=row["first_key"])

    def merge(self, trips: DataFrame, batch: int) -> None:
        """Merge a batch of new raw trips; batches come in order, a repeated one changes nothing."""
        last, facts, waiting, calendar = self._state()
        if batch <= last:
            return
        grown = calendar.grown(HourlyCalendar.covering(trips, [PICKUP]))
        if waiting is None:  # the first batch: what the stored build left out for its hours
            valid = staged_trips(self.raw, self.zones)
            left_out = valid.where(~(calendar.contains(PICKUP) & calendar.contains(DROPOFF)))
        else:
            left_out = self.store.spark.read.schema(schemas.RAW_TRIPS).parquet(waiting)
        pending = staged_trips(trips, self.zones).select(schemas.RAW_COLUMNS).unionByName(left_out.select(schemas.RAW_COLUMNS))
        rows, later = (self.store.new_location(f"{self.table}/{part}", kind="batch") for part in ("facts", "waiting"))
        fact_v2(pending, grown, self.built.dim_location, self.built.code_dims).write.parquet(rows)
        pending.where(~(grown.contains(PICKUP) & grown.contains(DROPOFF))).write.parquet(later)
        facts = [*facts, rows]
        if len(facts) > MOST_FILES:
            together = self.store.spark.read.parquet(*facts)
            facts = [self.store.new_location(f"{self.table}/facts", kind="batch")]
            together.repartitionByRange("datetime_pickup_sk").sortWithinPartitions("datetime_pickup_sk").write.parquet(facts[0])
        state = (batch, facts, later, grown.lo, grown.hi, grown.first_key)
        self.store.replace(f"{self.table}/state", self.store.spark.createDataFrame([state], STATE))

    def read(self) -> HourlyWarehouse:
        """The merged tables, for the same reports as any hourly build."""
        _, facts, _, calendar = self._state()
        fact = self.built.fact
        if facts:
            fact = fact.unionByName(self.store.spark.read.schema(fact.schema).parquet(*facts))
        return replace(self.built, calendar=calendar, dim_datetime=calendar.frame(self.store.spark), fact=fact)
