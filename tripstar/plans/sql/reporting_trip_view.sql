WITH {hourly_warehouse}
SELECT f.trip_id, c.date AS trip_date, c.hour AS pickup_hour, c.day_of_week, pl.borough,
       dl.borough AS dropoff_borough, p.description AS payment_type
FROM fact f JOIN cal c ON c.datetime_sk = f.datetime_pickup_sk
JOIN loc pl ON pl.location_sk = f.pickup_location_sk
JOIN loc dl ON dl.location_sk = f.dropoff_location_sk
JOIN pay p ON p.payment_type_sk = f.payment_type_sk
