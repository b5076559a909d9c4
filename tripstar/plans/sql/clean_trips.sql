SELECT * FROM taxi_trips
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND fare_amount IS NOT NULL AND trip_distance IS NOT NULL AND passenger_count IS NOT NULL
  AND fare_amount >= 0 AND trip_distance >= 0 AND NOT isnan(trip_distance)
  AND passenger_count BETWEEN 1 AND 6
