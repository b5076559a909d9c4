WITH versions AS (
    SELECT *, row_number() OVER (trip ORDER BY load_date ASC NULLS LAST, trip_id) AS age, count(*) OVER trip AS n
    FROM taxi_trips
    WINDOW trip AS (PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid)
)
SELECT a.trip_id, b.trip_id AS first_trip_id, a.n AS versions,
       a.tip_amount - b.tip_amount AS tip_change, a.total_amount - b.total_amount AS total_change,
       list_filter([
           CASE WHEN a.passenger_count IS DISTINCT FROM b.passenger_count THEN 'passenger_count' END,
           CASE WHEN a.trip_distance IS DISTINCT FROM b.trip_distance THEN 'trip_distance' END,
           CASE WHEN a.ratecodeid IS DISTINCT FROM b.ratecodeid THEN 'ratecodeid' END,
           CASE WHEN a.store_and_fwd_flag IS DISTINCT FROM b.store_and_fwd_flag THEN 'store_and_fwd_flag' END,
           CASE WHEN a.payment_type IS DISTINCT FROM b.payment_type THEN 'payment_type' END,
           CASE WHEN a.fare_amount IS DISTINCT FROM b.fare_amount THEN 'fare_amount' END,
           CASE WHEN a.extra IS DISTINCT FROM b.extra THEN 'extra' END,
           CASE WHEN a.mta_tax IS DISTINCT FROM b.mta_tax THEN 'mta_tax' END,
           CASE WHEN a.tip_amount IS DISTINCT FROM b.tip_amount THEN 'tip_amount' END,
           CASE WHEN a.tolls_amount IS DISTINCT FROM b.tolls_amount THEN 'tolls_amount' END,
           CASE WHEN a.improvement_surcharge IS DISTINCT FROM b.improvement_surcharge THEN 'improvement_surcharge' END,
           CASE WHEN a.total_amount IS DISTINCT FROM b.total_amount THEN 'total_amount' END,
           CASE WHEN a.congestion_surcharge IS DISTINCT FROM b.congestion_surcharge THEN 'congestion_surcharge' END,
           CASE WHEN a.airport_fee IS DISTINCT FROM b.airport_fee THEN 'airport_fee' END,
           CASE WHEN a.cbd_congestion_fee IS DISTINCT FROM b.cbd_congestion_fee THEN 'cbd_congestion_fee' END
       ], lambda c: c IS NOT NULL) AS changed_columns
FROM versions a JOIN versions b
  ON a.age = a.n AND b.age = 1 AND a.n > 1
 AND a.vendorid IS NOT DISTINCT FROM b.vendorid
 AND a.tpep_pickup_datetime IS NOT DISTINCT FROM b.tpep_pickup_datetime
 AND a.tpep_dropoff_datetime IS NOT DISTINCT FROM b.tpep_dropoff_datetime
 AND a.pulocationid IS NOT DISTINCT FROM b.pulocationid
 AND a.dolocationid IS NOT DISTINCT FROM b.dolocationid
