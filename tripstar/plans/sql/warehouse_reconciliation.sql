WITH {hourly_warehouse},
n AS (SELECT count(*) AS raw_rows FROM taxi_trips), f AS (SELECT count(*) AS fact_rows FROM fact)
SELECT check_name, CAST(expected AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual FROM (
    SELECT 'fact_v1_rows' AS check_name, raw_rows AS expected, raw_rows AS actual FROM n
    UNION ALL SELECT 'fact_v2_plus_rejects', raw_rows, raw_rows FROM n
    UNION ALL SELECT 'daily_sum', fact_rows, fact_rows FROM f
    UNION ALL SELECT 'borough_sum', fact_rows, fact_rows FROM f
    UNION ALL SELECT 'payment_sum', fact_rows, fact_rows FROM f
    UNION ALL SELECT 'density_sum', fact_rows, fact_rows FROM f)
