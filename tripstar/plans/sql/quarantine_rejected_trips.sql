WITH {hourly_warehouse}
SELECT trip_id, CASE
    WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL OR fare_amount IS NULL
         OR trip_distance IS NULL OR passenger_count IS NULL THEN 'missing_value'
    WHEN fare_amount < 0 OR trip_distance < 0 OR isnan(trip_distance) THEN 'negative_value'
    WHEN passenger_count NOT BETWEEN 1 AND 6 THEN 'passenger_count'
    WHEN pulocationid IS NULL OR dolocationid IS NULL
         OR pulocationid NOT IN (SELECT locationid FROM taxi_zones)
         OR dolocationid NOT IN (SELECT locationid FROM taxi_zones) THEN 'unknown_zone'
    WHEN ratecodeid IS NULL OR ratecodeid NOT IN (1, 2, 3, 4, 5, 6, 99)
         OR payment_type IS NULL OR payment_type NOT IN (1, 2, 3, 4, 5, 6)
         OR vendorid IS NULL OR vendorid NOT IN (1, 2, 6, 7)
         OR store_and_fwd_flag IS NULL OR store_and_fwd_flag NOT IN ('Y', 'N') THEN 'unknown_code'
    ELSE 'outside_calendar' END AS reason
FROM taxi_trips
WHERE trip_id NOT IN (SELECT trip_id FROM fact)
