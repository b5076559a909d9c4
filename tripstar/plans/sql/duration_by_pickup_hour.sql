WITH {hourly_warehouse}
SELECT CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(avg(trip_duration_min) AS DOUBLE) AS avg_duration_min, CAST(avg(trip_distance) AS DOUBLE) AS avg_distance
FROM fact GROUP BY 1
