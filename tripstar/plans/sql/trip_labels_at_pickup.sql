WITH {hourly_warehouse},
changes AS (
    SELECT 'ratecode' AS list_name, CAST(ratecode_id AS VARCHAR) AS code, description AS label, NULL AS since, 0 AS entry_no FROM rate
    UNION ALL SELECT 'payment_type', CAST(payment_type_id AS VARCHAR), description, NULL, 0 FROM pay
    UNION ALL SELECT 'vendor', CAST(vendor_id AS VARCHAR), vendor_name, NULL, 0 FROM vendor
    UNION ALL SELECT 'store_and_fwd_flag', flag_value, description, NULL, 0 FROM flag
    UNION ALL SELECT list_name, trim(code), description, delivered_at, entry_no FROM code_entries
    WHERE list_name = 'store_and_fwd_flag' AND length(trim(code)) = 1
    UNION ALL SELECT list_name, CAST(TRY_CAST(trim(code) AS INTEGER) AS VARCHAR), description, delivered_at, entry_no
    FROM code_entries WHERE list_name IN ('ratecode', 'payment_type', 'vendor')
),
coded_trips AS (
    SELECT trip_id, tpep_pickup_datetime AS begun,
           unnest(['vendor', 'ratecode', 'payment_type', 'store_and_fwd_flag']) AS list_name,
           unnest([CAST(vendorid AS VARCHAR), CAST(ratecodeid AS VARCHAR), CAST(payment_type AS VARCHAR), store_and_fwd_flag]) AS code
    FROM taxi_trips
),
labelled AS (
    SELECT trip_id, list_name, label FROM coded_trips JOIN changes USING (list_name, code)
    WHERE begun IS NOT NULL AND (since IS NULL OR since <= begun)
    QUALIFY row_number() OVER (PARTITION BY trip_id, list_name ORDER BY since DESC NULLS LAST, entry_no DESC) = 1
)
SELECT trip_id, max(label) FILTER (list_name = 'vendor') AS vendor_label, max(label) FILTER (list_name = 'ratecode') AS ratecode_label,
       max(label) FILTER (list_name = 'payment_type') AS payment_label,
       max(label) FILTER (list_name = 'store_and_fwd_flag') AS flag_label
FROM taxi_trips LEFT JOIN labelled USING (trip_id)
GROUP BY trip_id
