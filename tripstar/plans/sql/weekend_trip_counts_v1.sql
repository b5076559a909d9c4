SELECT CASE WHEN tpep_pickup_datetime IS NULL THEN NULL ELSE dayofweek(tpep_pickup_datetime) IN (0, 6) END AS is_weekend,
       CAST(count(*) AS BIGINT) AS trip_count
FROM taxi_trips GROUP BY 1
