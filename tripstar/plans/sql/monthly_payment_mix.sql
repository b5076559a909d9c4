WITH {hourly_warehouse}, counts AS (
    SELECT CAST(year(f.pickup_ts) AS INTEGER) AS year, CAST(month(f.pickup_ts) AS INTEGER) AS month,
           CAST(p.payment_type_id AS INTEGER) AS payment_type_id, CAST(count(*) AS BIGINT) AS trip_count
    FROM fact f JOIN pay p ON p.payment_type_sk = f.payment_type_sk GROUP BY 1, 2, 3)
SELECT year, month, payment_type_id, trip_count,
       CAST(trip_count AS DOUBLE) / sum(trip_count) OVER (PARTITION BY year, month) AS share
FROM counts
