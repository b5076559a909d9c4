WITH {hourly_warehouse}, per_hour AS (
    SELECT datetime_pickup_sk, count(*) AS n FROM fact GROUP BY 1)
SELECT c.datetime_ts, CAST(coalesce(n, 0) AS BIGINT) AS trip_count
FROM cal c LEFT JOIN per_hour h ON h.datetime_pickup_sk = c.datetime_sk
