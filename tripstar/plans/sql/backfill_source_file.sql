SELECT trip_id,
       coalesce(source_file, 'yellow_tripdata_2025-' || coalesce(lpad(CAST(month(tpep_pickup_datetime) AS VARCHAR), 2, '0'), '') || '.parquet') AS source_file
FROM taxi_trips
