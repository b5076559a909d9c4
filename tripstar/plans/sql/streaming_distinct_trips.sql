WITH arrived AS (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, count(*) AS n
    FROM (SELECT * FROM taxi_trips UNION ALL BY NAME SELECT * FROM reloaded_trips) GROUP BY ALL
)
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, sum(n)::BIGINT AS arrivals, count(*) AS trip_count
FROM arrived GROUP BY 1
