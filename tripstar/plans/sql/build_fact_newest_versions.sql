-- Rows that are no newest clean version lose their fare here: they then only count for the calendar.
WITH refreshed_trips AS (
    SELECT * REPLACE (CASE WHEN is_clean AND row_number() OVER (
            PARTITION BY is_clean, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
            ORDER BY load_date DESC NULLS FIRST, trip_id DESC, reloaded DESC) = 1 THEN fare_amount END AS fare_amount)
    FROM (
        SELECT *, coalesce(tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND fare_amount >= 0
                  AND trip_distance >= 0 AND NOT isnan(trip_distance) AND passenger_count BETWEEN 1 AND 6, false) AS is_clean
        FROM (SELECT *, 0 AS reloaded FROM taxi_trips UNION ALL BY NAME SELECT *, 1 AS reloaded FROM reloaded_trips)
    )
), {hourly_warehouse:refreshed_trips}
SELECT trip_id, t.vendorid, t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.pulocationid, t.dolocationid, t.ratecodeid,
       t.payment_type, t.store_and_fwd_flag, fact.passenger_count, fact.trip_distance, fact.fare_amount, fact.extra, fact.mta_tax,
       fact.tip_amount, fact.tolls_amount, fact.improvement_surcharge, fact.congestion_surcharge, fact.total_amount,
       trip_duration_min, tip_percent, extra_charges, total_amount_no_mta_tax
FROM fact JOIN refreshed_trips t USING (trip_id)
