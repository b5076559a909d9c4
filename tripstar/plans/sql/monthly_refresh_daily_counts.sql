WITH refreshed_trips AS (
    SELECT * FROM taxi_trips
    UNION ALL
    SELECT -row_number() OVER () AS trip_id, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END AS INTEGER),
           CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END,
           CAST(CASE WHEN isnan(RatecodeID) THEN NULL ELSE RatecodeID END AS INTEGER),
           store_and_fwd_flag, PULocationID, DOLocationID, CAST(payment_type AS INTEGER),
           CAST(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS DECIMAL(10,2)),
           CAST(CASE WHEN isnan(extra) THEN NULL ELSE extra END AS DECIMAL(10,2)),
           CAST(CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS DECIMAL(10,2)),
           CAST(CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS DECIMAL(10,2)),
           CAST(CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS DECIMAL(10,2)),
           CAST(CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END AS DECIMAL(10,2)),
           CAST(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS DECIMAL(10,2)),
           CAST(CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END AS DECIMAL(10,2)),
           CAST(CASE WHEN isnan(Airport_fee) THEN NULL ELSE Airport_fee END AS DECIMAL(10,2)),
           CAST(CASE WHEN isnan(cbd_congestion_fee) THEN NULL ELSE cbd_congestion_fee END AS DECIMAL(10,2)),
           'landing_trips.parquet', current_date
    FROM landing_trips
), {hourly_warehouse:refreshed_trips}
SELECT CAST(pickup_ts AS DATE) AS trip_date, CAST(count(*) AS BIGINT) AS trip_count
FROM fact GROUP BY 1 ORDER BY 1
