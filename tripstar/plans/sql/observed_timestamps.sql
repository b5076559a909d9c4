SELECT DISTINCT dt AS datetime_value FROM (
    SELECT tpep_pickup_datetime AS dt FROM taxi_trips UNION ALL SELECT tpep_dropoff_datetime FROM taxi_trips)
WHERE dt IS NOT NULL
