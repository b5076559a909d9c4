"""Dashboard and export reports over the hourly design's fact.

Each report first aggregates the fact on its surrogate keys (partial
aggregation happens map-side, so only one small row per key and task is
shuffled), then joins the small result to the dimensions it needs and
re-aggregates.  The fact itself is never joined row by row, so the cost is
one scan of the fact's key columns whatever its size.

``reporting_view`` gives the row-level view the dashboards read: one row
per fact trip with its pickup date, hour, weekday, boroughs and payment
label.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.operators.dimensions import PAYMENT_TYPE, RATECODE, STORE_AND_FWD_FLAG, VENDOR
from tripstar.operators.keys import bounded_broadcast


def _calendar(dim_datetime: DataFrame, rows: int | None = None) -> DataFrame:
    cal = dim_datetime.select(
        "datetime_sk",
        F.col("date").alias("trip_date"),
        "year",
        "month",
        "day_of_week",
        "hour",
    )
    return bounded_broadcast(cal, rows)


def _by_pickup_hour(fact: DataFrame, dim_datetime: DataFrame, extra_keys: list[str], aggs: list,
                    calendar_rows: int | None = None) -> DataFrame:
    """Aggregate on the pickup hour key (plus ``extra_keys``), then attach calendar parts.

    Aggregated on the hour key alone, the result has at most one row per
    calendar hour, so it is the side broadcast and the calendar streams
    past it; with more keys the planner and adaptive execution choose.
    """
    per_key = fact.groupBy("datetime_pickup_sk", *extra_keys).agg(*aggs)
    if not extra_keys:
        per_key = bounded_broadcast(per_key, calendar_rows)
    cal = dim_datetime.select(
        "datetime_sk", F.col("date").alias("trip_date"), "year", "month", "day_of_week", "hour"
    )
    return cal.join(per_key, per_key["datetime_pickup_sk"] == cal["datetime_sk"], "inner")


def reporting_view(fact: DataFrame, dim_datetime: DataFrame, dim_location: DataFrame,
                   dim_payment_type: DataFrame, calendar_rows: int | None = None) -> DataFrame:
    """One row per fact trip with pickup date, hour, weekday, boroughs and payment label."""
    cal = _calendar(dim_datetime, calendar_rows)
    pu = bounded_broadcast(dim_location.select(F.col("location_sk").alias("__pu"), F.col("borough")))
    do = bounded_broadcast(
        dim_location.select(F.col("location_sk").alias("__do"), F.col("borough").alias("dropoff_borough"))
    )
    pay = bounded_broadcast(
        dim_payment_type.select(F.col("payment_type_sk").alias("__pay"), F.col("description").alias("payment_type"))
    )
    view = fact.select("trip_id", "datetime_pickup_sk", "pickup_location_sk", "dropoff_location_sk", "payment_type_sk")
    view = view.join(cal, view["datetime_pickup_sk"] == cal["datetime_sk"], "left")
    view = view.join(pu, view["pickup_location_sk"] == pu["__pu"], "left")
    view = view.join(do, view["dropoff_location_sk"] == do["__do"], "left")
    view = view.join(pay, view["payment_type_sk"] == pay["__pay"], "left")
    return view.select(
        "trip_id",
        "trip_date",
        F.col("hour").alias("pickup_hour"),
        "day_of_week",
        "borough",
        "dropoff_borough",
        "payment_type",
    )


def fact_values(fact: DataFrame, dim_datetime: DataFrame, dim_location: DataFrame, code_dims: dict[str, DataFrame],
                calendar_rows: int | None = None) -> DataFrame:
    """Fact trips with the hours, zones, codes and flag that their keys stand for, and their measures."""
    hours = bounded_broadcast(dim_datetime.select("datetime_sk", "datetime_ts"), calendar_rows)
    zones = dim_location.select("location_sk", "location_id")
    lookups = [
        (hours, "datetime_pickup_sk", "pickup_hour"),
        (hours, "datetime_dropoff_sk", "dropoff_hour"),
        (zones, "pickup_location_sk", "pickup_location_id"),
        (zones, "dropoff_location_sk", "dropoff_location_id"),
        *[
            (code_dims[d.table].select(d.key_column, d.code_column), f"{d.list_name}_sk",
             f"{d.list_name}_id" if d.integer_codes else d.list_name)
            for d in (RATECODE, PAYMENT_TYPE, VENDOR, STORE_AND_FWD_FLAG)
        ],
    ]
    measures = [c for c in fact.columns if not c.endswith("_sk") and c != "trip_id"]
    for dim, key, value in lookups:
        fact = fact.join(dim.toDF(key, value), key)
    return fact.select("trip_id", *[value for _, _, value in lookups], *measures)


def filter_dates(view: DataFrame, start: dt.date | None, end: dt.date | None, column: str = "trip_date") -> DataFrame:
    """Rows whose date lies in [start, end], both ends inclusive; None leaves a side open."""
    if start is not None:
        view = view.where(F.col(column) >= F.lit(start))
    if end is not None:
        view = view.where(F.col(column) <= F.lit(end))
    return view


def daily_trip_counts(fact: DataFrame, dim_datetime: DataFrame, calendar_rows: int | None = None,
                      start: dt.date | None = None, end: dt.date | None = None,
                      key_range: tuple[int, int] | None = None) -> DataFrame:
    """Trips per pickup date, ascending; dates without trips are absent.

    ``start`` and ``end`` (both inclusive) restrict the dates, as the
    dashboard's date filter does.  ``key_range``, the calendar keys of those
    dates, lets the fact scan skip the other hours.
    """
    if key_range is not None:
        fact = fact.where(F.col("datetime_pickup_sk").between(*key_range))
    per_hour = filter_dates(
        _by_pickup_hour(fact, dim_datetime, [], [F.count(F.lit(1)).alias("n")], calendar_rows), start, end
    )
    return (
        per_hour.groupBy("trip_date")
        .agg(F.sum("n").cast("long").alias("trip_count"))
        .orderBy(F.col("trip_date").asc_nulls_last())
    )


def hourly_trip_series(fact: DataFrame, dim_datetime: DataFrame, calendar_rows: int | None = None) -> DataFrame:
    """Pickups per calendar hour, every hour included, 0 where none.

    The per-hour counts have at most one row per calendar hour and are
    broadcast to the calendar, which keeps all its hours (left join).
    """
    per_key = bounded_broadcast(
        fact.groupBy("datetime_pickup_sk").agg(F.count(F.lit(1)).alias("n")), calendar_rows
    )
    cal = dim_datetime.select("datetime_sk", "datetime_ts")
    joined = cal.join(per_key, cal["datetime_sk"] == per_key["datetime_pickup_sk"], "left")
    return joined.select("datetime_ts", F.coalesce("n", F.lit(0)).cast("long").alias("trip_count"))


def hour_weekday_density(fact: DataFrame, dim_datetime: DataFrame, calendar_rows: int | None = None) -> DataFrame:
    """Trips per (weekday, hour) of pickup; Sunday is 0; at most 168 cells."""
    per_hour = _by_pickup_hour(fact, dim_datetime, [], [F.count(F.lit(1)).alias("n")], calendar_rows)
    return per_hour.groupBy("day_of_week", "hour").agg(F.sum("n").cast("long").alias("trip_count"))


def trips_by_borough(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Trips per pickup borough, exactly as stored; a null borough is its own row."""
    per_zone = fact.groupBy("pickup_location_sk").agg(F.count(F.lit(1)).alias("n"))
    loc = bounded_broadcast(dim_location.select("location_sk", "borough"))
    joined = per_zone.join(loc, per_zone["pickup_location_sk"] == loc["location_sk"], "left")
    return joined.groupBy("borough").agg(F.sum("n").cast("long").alias("trip_count"))


def service_zone_trip_counts(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Trips per service zone of the pickup zone, exactly as stored."""
    per_zone = fact.groupBy("pickup_location_sk").agg(F.count(F.lit(1)).alias("n"))
    loc = bounded_broadcast(dim_location.select("location_sk", "service_zone"))
    joined = per_zone.join(loc, per_zone["pickup_location_sk"] == loc["location_sk"], "left")
    return joined.groupBy("service_zone").agg(F.sum("n").cast("long").alias("trip_count"))


def daily_trips_by_borough(fact: DataFrame, dim_datetime: DataFrame, dim_location: DataFrame,
                           calendar_rows: int | None = None) -> DataFrame:
    """Trips per (pickup date, pickup borough)."""
    per_key = _by_pickup_hour(
        fact, dim_datetime, ["pickup_location_sk"], [F.count(F.lit(1)).alias("n")], calendar_rows
    )
    loc = bounded_broadcast(dim_location.select("location_sk", "borough"))
    joined = per_key.join(loc, per_key["pickup_location_sk"] == loc["location_sk"], "left")
    return joined.groupBy("trip_date", "borough").agg(F.sum("n").cast("long").alias("trip_count"))


def _share(counts: DataFrame, count_column: str, partition: list[str]) -> DataFrame:
    total = F.sum(count_column).over(Window.partitionBy(*partition))
    return counts.withColumn("share", (F.col(count_column) / total).cast("double"))


def payment_distribution(fact: DataFrame, dim_payment_type: DataFrame) -> DataFrame:
    """Trips and share of all trips per payment type, with its label."""
    per_type = fact.groupBy("payment_type_sk").agg(F.count(F.lit(1)).alias("trip_count"))
    pay = bounded_broadcast(dim_payment_type)
    joined = per_type.join(pay, "payment_type_sk", "inner").select(
        "payment_type_id", "description", F.col("trip_count").cast("long").alias("trip_count")
    )
    return _share(joined, "trip_count", [])


def monthly_payment_mix(fact: DataFrame, dim_datetime: DataFrame, dim_payment_type: DataFrame,
                        calendar_rows: int | None = None) -> DataFrame:
    """Trips and within-month share per (pickup year, month, payment type)."""
    per_key = _by_pickup_hour(
        fact, dim_datetime, ["payment_type_sk"], [F.count(F.lit(1)).alias("n")], calendar_rows
    )
    pay = bounded_broadcast(dim_payment_type.select("payment_type_sk", "payment_type_id"))
    joined = per_key.join(pay, "payment_type_sk", "inner")
    counts = joined.groupBy("year", "month", "payment_type_id").agg(
        F.sum("n").cast("long").alias("trip_count")
    )
    return _share(counts, "trip_count", ["year", "month"])


def trips_by_ratecode(fact: DataFrame, dim_ratecode: DataFrame) -> DataFrame:
    """Trips per rate code with its description."""
    per_code = fact.groupBy("ratecode_sk").agg(F.count(F.lit(1)).alias("trip_count"))
    rate = bounded_broadcast(dim_ratecode)
    return per_code.join(rate, "ratecode_sk", "inner").select(
        "ratecode_id", "description", F.col("trip_count").cast("long").alias("trip_count")
    )


def vendor_daily_counts(fact: DataFrame, dim_datetime: DataFrame, dim_vendor: DataFrame,
                        calendar_rows: int | None = None) -> DataFrame:
    """Trips per (pickup date, vendor code)."""
    per_key = _by_pickup_hour(fact, dim_datetime, ["vendor_sk"], [F.count(F.lit(1)).alias("n")], calendar_rows)
    vendor = bounded_broadcast(dim_vendor.select("vendor_sk", "vendor_id"))
    joined = per_key.join(vendor, "vendor_sk", "inner")
    return joined.groupBy("trip_date", "vendor_id").agg(F.sum("n").cast("long").alias("trip_count"))


def zone_pair_trip_counts(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Trips per (pickup zone id, dropoff zone id); a pair and its reverse differ."""
    pairs = fact.groupBy("pickup_location_sk", "dropoff_location_sk").agg(F.count(F.lit(1)).alias("trip_count"))
    pu = bounded_broadcast(
        dim_location.select(F.col("location_sk").alias("__pu"), F.col("location_id").alias("pickup_location_id"))
    )
    do = bounded_broadcast(
        dim_location.select(F.col("location_sk").alias("__do"), F.col("location_id").alias("dropoff_location_id"))
    )
    joined = pairs.join(pu, pairs["pickup_location_sk"] == pu["__pu"], "inner")
    joined = joined.join(do, joined["dropoff_location_sk"] == do["__do"], "inner")
    return joined.select(
        "pickup_location_id", "dropoff_location_id", F.col("trip_count").cast("long").alias("trip_count")
    )


def borough_pair_trip_counts(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Trips per (pickup borough, dropoff borough), boroughs exactly as stored."""
    pairs = fact.groupBy("pickup_location_sk", "dropoff_location_sk").agg(F.count(F.lit(1)).alias("n"))
    pu = bounded_broadcast(
        dim_location.select(F.col("location_sk").alias("__pu"), F.col("borough").alias("pickup_borough"))
    )
    do = bounded_broadcast(
        dim_location.select(F.col("location_sk").alias("__do"), F.col("borough").alias("dropoff_borough"))
    )
    joined = pairs.join(pu, pairs["pickup_location_sk"] == pu["__pu"], "left")
    joined = joined.join(do, joined["dropoff_location_sk"] == do["__do"], "left")
    return joined.groupBy("pickup_borough", "dropoff_borough").agg(F.sum("n").cast("long").alias("trip_count"))


def top_pickup_zones(fact: DataFrame, dim_location: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zones with the most pickups, ranked; ties by smaller zone id."""
    per_zone = fact.groupBy("pickup_location_sk").agg(F.count(F.lit(1)).alias("trip_count"))
    loc = bounded_broadcast(dim_location.select("location_sk", "location_id", "zone", "borough"))
    joined = per_zone.join(loc, per_zone["pickup_location_sk"] == loc["location_sk"], "inner")
    order = [F.col("trip_count").desc(), F.col("location_id").asc()]
    top = joined.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "location_id",
        "zone",
        "borough",
        F.col("trip_count").cast("long").alias("trip_count"),
    )


def daily_fare_summary(fact: DataFrame, dim_datetime: DataFrame, calendar_rows: int | None = None) -> DataFrame:
    """Per pickup date: trips, exact fare, tip and total sums, mean tip ratio."""
    per_hour = _by_pickup_hour(
        fact,
        dim_datetime,
        [],
        [
            F.count(F.lit(1)).alias("n"),
            F.sum("fare_amount").alias("fare"),
            F.sum("tip_amount").alias("tip"),
            F.sum("total_amount").alias("total"),
            F.sum("tip_percent").alias("ratio_sum"),
            F.count("tip_percent").alias("ratio_n"),
        ],
        calendar_rows,
    )
    daily = per_hour.groupBy("trip_date").agg(
        F.sum("n").cast("long").alias("trip_count"),
        F.sum("fare").cast("decimal(20,2)").alias("fare_total"),
        F.sum("tip").cast("decimal(20,2)").alias("tip_total"),
        F.sum("total").cast("decimal(20,2)").alias("total_amount_total"),
        F.sum("ratio_sum").alias("__ratio_sum"),
        F.sum("ratio_n").alias("__ratio_n"),
    )
    avg = F.when(F.col("__ratio_n") > 0, F.col("__ratio_sum").cast("double") / F.col("__ratio_n"))
    return daily.select(
        "trip_date", "trip_count", "fare_total", "tip_total", "total_amount_total",
        avg.alias("avg_tip_percent"),
    )


def tip_ratio_by_payment(fact: DataFrame, dim_payment_type: DataFrame) -> DataFrame:
    """Per payment type: trips, trips with a tip ratio, and the mean ratio."""
    per_type = fact.groupBy("payment_type_sk").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count("tip_percent").alias("rated_trips"),
        F.sum("tip_percent").alias("__ratio_sum"),
    )
    pay = bounded_broadcast(dim_payment_type.select("payment_type_sk", "payment_type_id"))
    joined = per_type.join(pay, "payment_type_sk", "inner")
    avg = F.when(F.col("rated_trips") > 0, F.col("__ratio_sum").cast("double") / F.col("rated_trips"))
    return joined.select(
        "payment_type_id",
        F.col("trip_count").cast("long").alias("trip_count"),
        F.col("rated_trips").cast("long").alias("rated_trips"),
        avg.alias("avg_tip_percent"),
    )


def duration_by_pickup_hour(fact: DataFrame, dim_datetime: DataFrame, calendar_rows: int | None = None) -> DataFrame:
    """Per hour of day: trips, mean duration (negatives included), mean distance."""
    per_hour = _by_pickup_hour(
        fact,
        dim_datetime,
        [],
        [
            F.count(F.lit(1)).alias("n"),
            F.sum("trip_duration_min").alias("dur"),
            F.sum("trip_distance").alias("dist"),
            F.count("trip_duration_min").alias("dur_n"),
            F.count("trip_distance").alias("dist_n"),
        ],
        calendar_rows,
    )
    hourly = per_hour.groupBy("hour").agg(
        F.sum("n").cast("long").alias("trip_count"),
        F.sum("dur").alias("dur"),
        F.sum("dist").alias("dist"),
        F.sum("dur_n").alias("dur_n"),
        F.sum("dist_n").alias("dist_n"),
    )
    return hourly.select(
        F.col("hour").alias("pickup_hour"),
        "trip_count",
        F.when(F.col("dur_n") > 0, F.col("dur").cast("double") / F.col("dur_n")).alias("avg_duration_min"),
        F.when(F.col("dist_n") > 0, F.col("dist").cast("double") / F.col("dist_n")).alias("avg_distance"),
    )


def store_and_forward_share(fact: DataFrame, dim_vendor: DataFrame, dim_flag: DataFrame) -> DataFrame:
    """Per vendor: trips, trips stored and forwarded (flag Y), and their share."""
    per_key = fact.groupBy("vendor_sk", "store_and_fwd_flag_sk").agg(F.count(F.lit(1)).alias("n"))
    vendor = bounded_broadcast(dim_vendor.select("vendor_sk", "vendor_id"))
    flag = bounded_broadcast(dim_flag.select(F.col("flag_sk").alias("__flag_sk"), "flag_value"))
    joined = per_key.join(vendor, "vendor_sk", "inner")
    joined = joined.join(flag, joined["store_and_fwd_flag_sk"] == flag["__flag_sk"], "left")
    per_vendor = joined.groupBy("vendor_id").agg(
        F.sum("n").cast("long").alias("trip_count"),
        F.sum(F.when(F.col("flag_value") == "Y", F.col("n")).otherwise(0)).cast("long").alias("stored_trips"),
    )
    return per_vendor.withColumn("stored_share", (F.col("stored_trips") / F.col("trip_count")).cast("double"))


def negative_duration_trips(fact: DataFrame) -> DataFrame:
    """Trips whose dropoff precedes their pickup; zero durations are not listed."""
    return fact.where(F.col("trip_duration_min") < 0).select("trip_id", "trip_duration_min")


def long_duration_trips(fact: DataFrame, min_minutes: int = 1440) -> DataFrame:
    """Trips whose dropoff lies at least ``min_minutes`` after the pickup, longest first."""
    return (
        fact.where(F.col("trip_duration_min") >= min_minutes)
        .select("trip_id", "trip_duration_min", "trip_distance", "fare_amount")
        .orderBy(F.col("trip_duration_min").desc(), "trip_id")
    )


def weekend_trip_counts(fact_v1: DataFrame, dim_datetime_v1: DataFrame) -> DataFrame:
    """Exact-time fact rows per weekend flag of the pickup; no pickup key, null flag."""
    per_key = fact_v1.groupBy("pickup_datetime_sk").agg(F.count(F.lit(1)).alias("n"))
    dims = dim_datetime_v1.select(F.col("datetime_sk").alias("__sk"), "is_weekend")
    joined = per_key.join(dims, per_key["pickup_datetime_sk"] == dims["__sk"], "left")
    return joined.groupBy("is_weekend").agg(F.sum("n").cast("long").alias("trip_count"))


def zone_hour_balance(fact: DataFrame, dim_datetime: DataFrame, dim_location: DataFrame,
                      calendar_rows: int | None = None) -> DataFrame:
    """Departures, arrivals and the balance since midnight per zone and hour.

    Each trip counts as a departure in its pickup zone and hour and as an
    arrival in its dropoff zone and hour.  The running balance orders at most
    24 rows per zone and date.
    """
    def end(zone: str, hour: str, departures: int) -> Column:
        return F.struct(F.col(zone).alias("location_sk"), F.col(hour).alias("datetime_sk"),
                        F.lit(departures).alias("departure"))

    ends = F.array(end("pickup_location_sk", "datetime_pickup_sk", 1), end("dropoff_location_sk", "datetime_dropoff_sk", 0))
    per_hour = fact.select(F.inline(ends)).groupBy("location_sk", "datetime_sk").agg(
        F.sum("departure").cast("long").alias("departures"), F.sum(1 - F.col("departure")).cast("long").alias("arrivals")
    )
    hours = bounded_broadcast(dim_datetime.select("datetime_sk", "date", F.col("datetime_ts").alias("hour_start")),
                              calendar_rows)
    zones = bounded_broadcast(dim_location.select("location_sk", "location_id"))
    so_far = Window.partitionBy("location_id", "date").orderBy("hour_start")
    return per_hour.join(hours, "datetime_sk").join(zones, "location_sk").select(
        "location_id",
        "hour_start",
        "departures",
        "arrivals",
        F.sum(F.col("arrivals") - F.col("departures")).over(so_far).alias("day_balance"),
    )


def zone_pair_travel_times(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Median and 90th-percentile duration per pickup and dropoff zone, as values that occur.

    Equal durations of a pair are counted before they are ordered, so a busy
    pair is ordered by its distinct durations, not by its trips.
    """
    pair = ["pickup_location_sk", "dropoff_location_sk"]
    durations = fact.groupBy(*pair, "trip_duration_min").agg(F.count(F.lit(1)).alias("n"))
    up_to = F.sum("n").over(Window.partitionBy(*pair).orderBy("trip_duration_min"))
    ranked = durations.withColumn("up_to", up_to).withColumn("total", F.sum("n").over(Window.partitionBy(*pair)))

    def reaching(tenths: int) -> Column:
        return F.min(F.when(F.col("up_to") * 10 >= F.col("total") * tenths, F.col("trip_duration_min")))

    times = ranked.groupBy(*pair).agg(
        F.sum("n").alias("trip_count"), reaching(5).alias("median_min"), reaching(9).alias("slow_min")
    )
    zones = dim_location.select("location_sk", "location_id")
    pickup = bounded_broadcast(zones.toDF("pickup_location_sk", "pickup_location_id"))
    dropoff = bounded_broadcast(zones.toDF("dropoff_location_sk", "dropoff_location_id"))
    return times.join(pickup, "pickup_location_sk").join(dropoff, "dropoff_location_sk").select(
        "pickup_location_id", "dropoff_location_id", "trip_count", "median_min", "slow_min"
    )


def trip_subtotals(fact: DataFrame, dim_datetime: DataFrame, dim_location: DataFrame,
                   calendar_rows: int | None = None) -> DataFrame:
    """Trips and revenue by borough, zone and month, with subtotals and the grand total.

    ``level`` is the number of columns that a row is grouped by, so the group of
    zones without a borough differs from a subtotal.  The fact is first added up per
    zone and hour; only these sums are rolled up.
    """
    per_hour = fact.groupBy("pickup_location_sk", "datetime_pickup_sk").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("total")
    )
    months = bounded_broadcast(dim_datetime.select("datetime_sk", F.trunc("date", "month").alias("pickup_month")), calendar_rows)
    zones = bounded_broadcast(dim_location.select("location_sk", "location_id", "borough"))
    dated = per_hour.join(months, per_hour["datetime_pickup_sk"] == months["datetime_sk"])
    dated = dated.join(zones, dated["pickup_location_sk"] == zones["location_sk"])
    totals = dated.rollup("borough", "location_id", "pickup_month").agg(
        (3 - F.bit_count(F.grouping_id())).cast("int").alias("level"),
        F.sum("n").alias("trip_count"),
        F.sum("total").cast("decimal(20,2)").alias("total_amount_total"),
    )
    return totals.select("level", "borough", "location_id", "pickup_month", "trip_count", "total_amount_total")
