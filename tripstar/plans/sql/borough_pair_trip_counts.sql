WITH {hourly_warehouse}
SELECT pl.borough AS pickup_borough, dl.borough AS dropoff_borough, CAST(count(*) AS BIGINT) AS trip_count
FROM fact f
JOIN loc pl ON pl.location_sk = f.pickup_location_sk
JOIN loc dl ON dl.location_sk = f.dropoff_location_sk
GROUP BY 1, 2
