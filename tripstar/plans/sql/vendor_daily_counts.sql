WITH {hourly_warehouse}
SELECT CAST(f.pickup_ts AS DATE) AS trip_date, CAST(v.vendor_id AS INTEGER) AS vendor_id, CAST(count(*) AS BIGINT) AS trip_count
FROM fact f JOIN vendor v ON v.vendor_sk = f.vendor_sk GROUP BY 1, 2
