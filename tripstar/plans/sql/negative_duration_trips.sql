WITH {hourly_warehouse}
SELECT trip_id, trip_duration_min FROM fact WHERE trip_duration_min < 0
