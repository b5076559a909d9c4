WITH {hourly_warehouse}
SELECT CAST(f.pickup_ts AS DATE) AS trip_date, l.borough, CAST(count(*) AS BIGINT) AS trip_count
FROM fact f JOIN loc l ON l.location_sk = f.pickup_location_sk GROUP BY 1, 2
