WITH {hourly_warehouse},
obs AS (
    SELECT DISTINCT dt FROM (
        SELECT tpep_pickup_datetime AS dt FROM taxi_trips UNION ALL SELECT tpep_dropoff_datetime FROM taxi_trips)
    WHERE dt IS NOT NULL
)
SELECT table_name, key_column, CAST(n AS BIGINT) AS violations FROM (
    SELECT 'taxi_zones' AS table_name, 'locationid' AS key_column, (SELECT count(*) FROM (SELECT locationid FROM taxi_zones WHERE locationid IS NOT NULL GROUP BY locationid HAVING count(*) > 1)) AS n
    UNION ALL SELECT 'dim_location' AS table_name, 'location_sk' AS key_column, (SELECT count(*) FROM (SELECT location_sk FROM loc WHERE location_sk IS NOT NULL GROUP BY location_sk HAVING count(*) > 1)) AS n
    UNION ALL SELECT 'dim_location' AS table_name, 'location_id' AS key_column, (SELECT count(*) FROM (SELECT location_id FROM loc WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) > 1)) AS n
    UNION ALL SELECT 'dim_ratecode' AS table_name, 'ratecode_sk' AS key_column, (SELECT count(*) FROM (SELECT ratecode_sk FROM rate WHERE ratecode_sk IS NOT NULL GROUP BY ratecode_sk HAVING count(*) > 1)) AS n
    UNION ALL SELECT 'dim_ratecode' AS table_name, 'ratecode_id' AS key_column, (SELECT count(*) FROM (SELECT ratecode_id FROM rate WHERE ratecode_id IS NOT NULL GROUP BY ratecode_id HAVING count(*) > 1)) AS n
    UNION ALL SELECT 'dim_payment_type' AS table_name, 'payment_type_sk' AS key_column, (SELECT count(*) FROM (SELECT payment_type_sk FROM pay WHERE payment_type_sk IS NOT NULL GROUP BY payment_type_sk HAVING count(*) > 1)) AS n
    UNION ALL SELECT 'dim_payment_type' AS table_name, 'payment_type_id' AS key_column, (SELECT count(*) FROM (SELECT payment_type_id FROM pay WHERE payment_type_id IS NOT NULL GROUP BY payment_type_id HAVING count(*) > 1)) AS n
    UNION ALL SELECT 'dim_vendor' AS table_name, 'vendor_sk' AS key_column, (SELECT count(*) FROM (SELECT vendor_sk FROM vendor WHERE vendor_sk IS NOT NULL GROUP BY vendor_sk HAVING count(*) > 1)) AS n
    UNION ALL SELECT 'dim_vendor' AS table_name, 'vendor_id' AS key_column, (SELECT count(*) FROM (SELECT vendor_id FROM vendor WHERE vendor_id IS NOT NULL GROUP BY vendor_id HAVING count(*) > 1)) AS n
    UNION ALL SELECT 'dim_store_and_fwd_flag' AS table_name, 'flag_sk' AS key_column, (SELECT count(*) FROM (SELECT flag_sk FROM flag WHERE flag_sk IS NOT NULL GROUP BY flag_sk HAVING count(*) > 1)) AS n
    UNION ALL SELECT 'dim_store_and_fwd_flag' AS table_name, 'flag_value' AS key_column, (SELECT count(*) FROM (SELECT flag_value FROM flag WHERE flag_value IS NOT NULL GROUP BY flag_value HAVING count(*) > 1)) AS n
    UNION ALL SELECT 'dim_datetime_v1' AS table_name, 'datetime_sk' AS key_column, (SELECT count(*) FROM (SELECT epoch_us(dt) FROM obs WHERE epoch_us(dt) IS NOT NULL GROUP BY epoch_us(dt) HAVING count(*) > 1)) AS n
    UNION ALL SELECT 'dim_datetime_v1' AS table_name, 'datetime_value' AS key_column, (SELECT count(*) FROM (SELECT dt FROM obs WHERE dt IS NOT NULL GROUP BY dt HAVING count(*) > 1)) AS n
    UNION ALL SELECT 'dim_datetime_v2' AS table_name, 'datetime_sk' AS key_column, (SELECT count(*) FROM (SELECT datetime_sk FROM cal WHERE datetime_sk IS NOT NULL GROUP BY datetime_sk HAVING count(*) > 1)) AS n
    UNION ALL SELECT 'fact_taxi_trips_v1' AS table_name, 'trip_sk' AS key_column, (SELECT count(*) FROM (SELECT trip_id FROM taxi_trips WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1)) AS n
    UNION ALL SELECT 'fact_taxi_trips_v2' AS table_name, 'trip_sk' AS key_column, (SELECT count(*) FROM (SELECT trip_sk FROM fact WHERE trip_sk IS NOT NULL GROUP BY trip_sk HAVING count(*) > 1)) AS n
)
