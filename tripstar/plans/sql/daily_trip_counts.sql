WITH {hourly_warehouse}
SELECT CAST(pickup_ts AS DATE) AS trip_date, CAST(count(*) AS BIGINT) AS trip_count
FROM fact GROUP BY 1 ORDER BY 1
