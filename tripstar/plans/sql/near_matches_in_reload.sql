SELECT r.trip_id AS reloaded_trip_id, s.trip_id AS stored_trip_id,
       CAST(date_diff('microsecond', s.tpep_pickup_datetime, r.tpep_pickup_datetime) / 1000000 AS DECIMAL(12,6)) AS pickup_change_s,
       CAST(date_diff('microsecond', s.tpep_dropoff_datetime, r.tpep_dropoff_datetime) / 1000000 AS DECIMAL(12,6)) AS dropoff_change_s,
       CAST(r.total_amount - s.total_amount AS DECIMAL(11,2)) AS total_change
FROM reloaded_trips r JOIN taxi_trips s USING (vendorid, pulocationid, dolocationid)
WHERE abs(date_diff('microsecond', s.tpep_pickup_datetime, r.tpep_pickup_datetime)) <= 120000000
  AND abs(date_diff('microsecond', s.tpep_dropoff_datetime, r.tpep_dropoff_datetime)) <= 120000000
  AND abs(r.total_amount - s.total_amount) <= 1
  AND (r.tpep_pickup_datetime <> s.tpep_pickup_datetime OR r.tpep_dropoff_datetime <> s.tpep_dropoff_datetime)
