SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
        ORDER BY load_date DESC NULLS FIRST, trip_id DESC) AS rn
    FROM taxi_trips) WHERE rn = 1
