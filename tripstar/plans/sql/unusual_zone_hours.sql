WITH {hourly_warehouse},
period AS (SELECT unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-03-31 23:00', INTERVAL 1 HOUR)) AS hour_start),
picked_up AS (
    SELECT pulocationid AS location_id, date_trunc('hour', pickup_ts) AS hour_start, count(*) AS n
    FROM fact JOIN taxi_trips USING (trip_id) GROUP BY 1, 2
),
filled AS (
    SELECT z.locationid AS location_id, period.hour_start, coalesce(p.n, 0)::BIGINT AS trip_count
    FROM taxi_zones z CROSS JOIN period
    LEFT JOIN picked_up p ON p.location_id = z.locationid AND p.hour_start = period.hour_start
),
usually AS (
    SELECT *, CAST(median(trip_count) OVER (PARTITION BY location_id, dayofweek(hour_start), hour(hour_start)) AS DOUBLE) AS usual
    FROM filled
),
deviating AS (
    SELECT *, CAST(median(abs(trip_count - usual)) OVER (PARTITION BY location_id, dayofweek(hour_start), hour(hour_start)) AS DOUBLE)
        AS deviation
    FROM usually
)
SELECT location_id, hour_start, trip_count, usual, deviation FROM deviating
WHERE abs(trip_count - usual) > 3 * greatest(deviation, 1)
