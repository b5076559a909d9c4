SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS TIMESTAMP) AS month, CAST(count(*) AS BIGINT) AS trips
FROM taxi_trips GROUP BY 1 ORDER BY 1 NULLS LAST
