SELECT coalesce(source_file, concat('yellow_tripdata_2025-', lpad(CAST(month(tpep_pickup_datetime) AS VARCHAR), 2, '0'), '.parquet')) AS source_file,
       CAST(count(*) AS BIGINT) AS row_count
FROM taxi_trips GROUP BY 1 ORDER BY 1 NULLS LAST
