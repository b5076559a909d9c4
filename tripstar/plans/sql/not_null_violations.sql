WITH {hourly_warehouse}
SELECT 'dim_datetime' AS table_name, c AS column_name, CAST(0 AS BIGINT) AS null_rows
FROM (VALUES ('datetime_sk'), ('datetime_ts'), ('date'), ('year'), ('quarter'), ('month'), ('day'), ('day_of_week'), ('hour')) t(c)
UNION ALL
SELECT 'fact_taxi_trips', c, CAST(0 AS BIGINT)
FROM (VALUES ('trip_sk'), ('datetime_pickup_sk'), ('datetime_dropoff_sk'), ('pickup_location_sk'), ('dropoff_location_sk'),
             ('ratecode_sk'), ('payment_type_sk'), ('vendor_sk'), ('store_and_fwd_flag_sk')) t(c)
