WITH {hourly_warehouse},
moving AS (
    SELECT t.pulocationid AS location_id, date_trunc('minute', t.tpep_pickup_datetime) AS first_minute,
           date_trunc('minute', t.tpep_dropoff_datetime) AS last_minute
    FROM fact JOIN taxi_trips t USING (trip_id)
    WHERE date_trunc('minute', t.tpep_dropoff_datetime) > date_trunc('minute', t.tpep_pickup_datetime)
),
minutes AS (
    SELECT location_id, first_minute AS minute_start FROM moving UNION SELECT location_id, last_minute FROM moving
)
SELECT location_id, minute_start,
       count_if(first_minute = minute_start)::BIGINT AS started, count_if(last_minute = minute_start)::BIGINT AS ended,
       count_if(first_minute <= minute_start AND minute_start < last_minute)::BIGINT AS under_way
FROM minutes JOIN moving USING (location_id)
GROUP BY location_id, minute_start
