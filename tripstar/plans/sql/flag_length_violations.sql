SELECT CAST(count(*) FILTER (WHERE store_and_fwd_flag IS NOT NULL AND length(store_and_fwd_flag) <> 1) AS BIGINT) AS flag_violations
FROM taxi_trips
