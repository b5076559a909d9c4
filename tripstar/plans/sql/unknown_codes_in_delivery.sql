WITH held AS (
    UNPIVOT (SELECT coalesce(CAST(TRY_CAST(VendorID AS BIGINT) AS VARCHAR), '-') AS vendor,
                    coalesce(CAST(TRY_CAST(RatecodeID AS BIGINT) AS VARCHAR), '-') AS ratecode,
                    coalesce(CAST(TRY_CAST(payment_type AS BIGINT) AS VARCHAR), '-') AS payment_type,
                    coalesce(store_and_fwd_flag, '-') AS store_and_fwd_flag,
                    coalesce(CAST(TRY_CAST(PULocationID AS BIGINT) AS VARCHAR), '-') AS pickup_zone,
                    coalesce(CAST(TRY_CAST(DOLocationID AS BIGINT) AS VARCHAR), '-') AS dropoff_zone
             FROM landing_trips)
    ON COLUMNS(*) INTO NAME list_name VALUE code
), counts AS (
    SELECT list_name, code, count(*) AS row_count FROM held GROUP BY ALL
)
SELECT list_name, nullif(code, '-') AS code, row_count,
       EXISTS (SELECT 1 FROM code_entries e WHERE e.list_name = c.list_name AND CASE e.list_name
               WHEN 'store_and_fwd_flag' THEN trim(e.code) ELSE CAST(TRY_CAST(trim(e.code) AS INTEGER) AS VARCHAR) END = c.code
       ) AS in_code_entries
FROM counts c
WHERE CASE list_name
    WHEN 'vendor' THEN code NOT IN ('1', '2', '6', '7')
    WHEN 'ratecode' THEN code NOT IN ('1', '2', '3', '4', '5', '6', '99')
    WHEN 'payment_type' THEN code NOT IN ('1', '2', '3', '4', '5', '6')
    WHEN 'store_and_fwd_flag' THEN code NOT IN ('Y', 'N')
    ELSE code NOT IN (SELECT CAST(locationid AS VARCHAR) FROM taxi_zones) END
