"""Travel times of any period from small daily summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the summaries; ranks are then off by about 0.3% of the trips, also after merging.
SKETCH_SIZE = 1000


def daily_summaries(trips: DataFrame) -> DataFrame:
    """Per date and pickup zone of ``trips`` (trip_date, location_id, trip_duration_min): their number and a sketch of the durations."""
    return trips.groupBy("trip_date", "location_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.kll_sketch_agg_double(F.col("trip_duration_min").cast("double"), SKETCH_SIZE).alias("durations"),
    )


def travel_times(summaries: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per pickup zone with trips on the dates [start, end]: their number, and typical and slow minutes.

    ``median_min`` is exceeded by about half of the trips, ``slow_min`` by a tenth.
    """
    merged = summaries.where(F.col("trip_date").between(F.lit(start), F.lit(end))).groupBy("location_id").agg(
        F.sum("trip_count").alias("trip_count"), F.kll_merge_agg_double("durations", SKETCH_SIZE).alias("durations")
    )

    def reaching(share: float) -> Column:
        return F.kll_sketch_get_quantile_double("durations", F.lit(share))

    return merged.select("location_id", "trip_count", reaching(0.5).alias("median_min"), reaching(0.9).alias("slow_min"))
