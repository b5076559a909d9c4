WITH {hourly_warehouse}
SELECT CAST(dayofweek(pickup_ts) AS INTEGER) AS day_of_week, CAST(hour(pickup_ts) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS trip_count
FROM fact GROUP BY 1, 2
