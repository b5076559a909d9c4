WITH {hourly_warehouse}
SELECT CAST(pickup_ts AS DATE) AS trip_date, CAST(count(*) AS BIGINT) AS trip_count
FROM fact WHERE CAST(pickup_ts AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
GROUP BY 1 ORDER BY 1
