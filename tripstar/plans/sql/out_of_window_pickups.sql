SELECT trip_id, tpep_pickup_datetime, source_file FROM taxi_trips
WHERE tpep_pickup_datetime < TIMESTAMP '2025-01-01 00:00:00' OR tpep_pickup_datetime >= TIMESTAMP '2025-04-01 00:00:00'
