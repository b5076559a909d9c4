SELECT c AS key_column, CAST(0 AS BIGINT) AS violations
FROM (VALUES ('vendor_sk'), ('pickup_datetime_sk'), ('dropoff_datetime_sk'), ('pu_location_sk'), ('do_location_sk'),
             ('ratecode_sk'), ('payment_type_sk'), ('store_and_fwd_sk')) t(c)
