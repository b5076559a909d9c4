WITH {hourly_warehouse}, counts AS (
    SELECT l.location_id, l.zone, l.borough, CAST(count(*) AS BIGINT) AS trip_count
    FROM fact f JOIN loc l ON l.location_sk = f.pickup_location_sk GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, location_id) AS INTEGER) AS rank,
       location_id, zone, borough, trip_count
FROM counts ORDER BY trip_count DESC, location_id LIMIT 10
