WITH {hourly_warehouse}
SELECT CAST(v.vendor_id AS INTEGER) AS vendor_id, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(count(*) FILTER (WHERE fl.flag_value = 'Y') AS BIGINT) AS stored_trips,
       CAST(count(*) FILTER (WHERE fl.flag_value = 'Y') AS DOUBLE) / count(*) AS stored_share
FROM fact f JOIN vendor v ON v.vendor_sk = f.vendor_sk
JOIN flag fl ON fl.flag_sk = f.store_and_fwd_flag_sk GROUP BY 1
