SELECT CAST(count(*) FILTER (WHERE tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL) AS BIGINT) AS null_timestamp_rows
FROM taxi_trips
