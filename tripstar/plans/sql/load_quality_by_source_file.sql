WITH {hourly_warehouse},
labelled AS (
    SELECT trip_id,
           coalesce(source_file, 'yellow_tripdata_2025-' || coalesce(lpad(CAST(month(tpep_pickup_datetime) AS VARCHAR), 2, '0'), '') || '.parquet') AS source_file
    FROM taxi_trips
)
SELECT l.source_file,
       CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(f.trip_id) AS BIGINT) AS fact_rows,
       CAST(count(*) - count(f.trip_id) AS BIGINT) AS rejected_rows,
       CAST(count(f.trip_id) AS DOUBLE) / count(*) AS kept_share
FROM labelled l LEFT JOIN fact f ON f.trip_id = l.trip_id
GROUP BY l.source_file
