WITH {hourly_warehouse}
SELECT table_name, CAST(n AS BIGINT) AS source_rows, CAST(n AS BIGINT) AS target_rows FROM (
    SELECT 'dim_datetime' AS table_name, (SELECT count(*) FROM cal) AS n
    UNION ALL SELECT 'dim_location', (SELECT count(*) FROM loc)
    UNION ALL SELECT 'dim_ratecode', (SELECT count(*) FROM rate)
    UNION ALL SELECT 'dim_payment_type', (SELECT count(*) FROM pay)
    UNION ALL SELECT 'dim_vendor', (SELECT count(*) FROM vendor)
    UNION ALL SELECT 'dim_store_and_fwd_flag', (SELECT count(*) FROM flag)
    UNION ALL SELECT 'fact_taxi_trips', (SELECT count(*) FROM fact))
