WITH versions AS (
    SELECT *, CAST(tpep_pickup_datetime AS DATE) AS trip_date, coalesce(load_date, DATE '9999-12-31') AS loaded
    FROM (SELECT *, 0 AS reloaded FROM taxi_trips UNION ALL BY NAME SELECT *, 1 AS reloaded FROM reloaded_trips)
),
cells AS (SELECT DISTINCT load_date, loaded, trip_date FROM versions),
standing AS (
    SELECT c.load_date, c.trip_date, v.total_amount
    FROM cells c JOIN versions v ON v.trip_date IS NOT DISTINCT FROM c.trip_date AND v.loaded <= c.loaded
    QUALIFY row_number() OVER (
        PARTITION BY c.loaded, c.trip_date, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
        ORDER BY v.loaded DESC, trip_id DESC, reloaded DESC) = 1
)
SELECT load_date, trip_date, count(*) AS trip_count, sum(total_amount)::DECIMAL(20,2) AS total_amount_total
FROM standing GROUP BY ALL
