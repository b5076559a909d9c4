WITH labelled AS (
    SELECT source_file, tpep_pickup_datetime,
           make_timestamp(CAST(substr(source_file, 17, 4) AS BIGINT), CAST(substr(source_file, 22, 2) AS BIGINT), 1, 0, 0, 0) AS month_start
    FROM taxi_trips
    WHERE regexp_full_match(source_file, 'yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet')
)
SELECT source_file, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE tpep_pickup_datetime < month_start) AS BIGINT) AS late_rows,
       min(tpep_pickup_datetime) AS earliest_pickup
FROM labelled GROUP BY source_file
