WITH {hourly_warehouse}
SELECT pl.location_id AS pickup_location_id, dl.location_id AS dropoff_location_id, count(*) AS trip_count,
       quantile_disc(trip_duration_min, 0.5) AS median_min,
       list_sort(list(trip_duration_min))[(9 * count(*) + 9) // 10] AS slow_min
FROM fact f JOIN loc pl ON pl.location_sk = f.pickup_location_sk
JOIN loc dl ON dl.location_sk = f.dropoff_location_sk GROUP BY 1, 2
