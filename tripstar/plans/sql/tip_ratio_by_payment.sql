WITH {hourly_warehouse}
SELECT CAST(p.payment_type_id AS INTEGER) AS payment_type_id, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(count(f.tip_percent) AS BIGINT) AS rated_trips, CAST(avg(f.tip_percent) AS DOUBLE) AS avg_tip_percent
FROM fact f JOIN pay p ON p.payment_type_sk = f.payment_type_sk GROUP BY 1
