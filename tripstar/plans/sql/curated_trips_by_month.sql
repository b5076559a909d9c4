WITH versions AS (
    SELECT *, false AS reloaded FROM taxi_trips UNION ALL BY NAME SELECT *, true AS reloaded FROM reloaded_trips
)
SELECT * EXCLUDE (reloaded), CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
       EXISTS (SELECT 1 FROM reloaded_trips r WHERE date_trunc('month', r.tpep_pickup_datetime)
               IS NOT DISTINCT FROM date_trunc('month', v.tpep_pickup_datetime)) AS rewritten
FROM versions v
QUALIFY row_number() OVER (
    PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
    ORDER BY load_date DESC NULLS FIRST, trip_id DESC, reloaded DESC) = 1
