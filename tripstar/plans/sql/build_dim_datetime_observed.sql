WITH ts AS (
    SELECT DISTINCT dt FROM (
        SELECT tpep_pickup_datetime AS dt FROM taxi_trips UNION ALL SELECT tpep_dropoff_datetime FROM taxi_trips)
    WHERE dt IS NOT NULL)
SELECT epoch_us(dt) AS datetime_sk, dt AS datetime_value, CAST(dt AS DATE) AS date_value,
       CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month, CAST(day(dt) AS INTEGER) AS day,
       CAST(hour(dt) AS INTEGER) AS hour, CAST(dayofweek(dt) AS INTEGER) AS dow, dayofweek(dt) IN (0, 6) AS is_weekend
FROM ts
