WITH {hourly_warehouse}, counts AS (
    SELECT p.payment_type_id, p.description, CAST(count(*) AS BIGINT) AS trip_count
    FROM fact f JOIN pay p ON p.payment_type_sk = f.payment_type_sk GROUP BY 1, 2)
SELECT CAST(payment_type_id AS INTEGER) AS payment_type_id, description, trip_count,
       CAST(trip_count AS DOUBLE) / sum(trip_count) OVER () AS share
FROM counts
