WITH {hourly_warehouse}
SELECT trip_id, trip_duration_min, trip_distance, fare_amount
FROM fact WHERE trip_duration_min >= 1440
ORDER BY trip_duration_min DESC, trip_id
