WITH {hourly_warehouse}
SELECT l.service_zone, CAST(count(*) AS BIGINT) AS trip_count
FROM fact f JOIN loc l ON l.location_sk = f.pickup_location_sk GROUP BY 1
