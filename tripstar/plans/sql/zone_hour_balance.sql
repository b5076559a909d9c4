WITH {hourly_warehouse}, cells AS (
    SELECT zone_no, hour_no, count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals
    FROM (SELECT pickup_location_sk AS zone_no, datetime_pickup_sk AS hour_no, true AS leaves FROM fact
          UNION ALL SELECT dropoff_location_sk, datetime_dropoff_sk, false FROM fact)
    GROUP BY ALL
), placed AS (
    SELECT location_id, datetime_ts, departures, arrivals
    FROM cells JOIN loc ON location_sk = zone_no JOIN cal ON datetime_sk = hour_no
)
SELECT location_id, datetime_ts AS hour_start, departures, arrivals,
       (SELECT CAST(sum(e.arrivals - e.departures) AS BIGINT) FROM placed e
        WHERE e.location_id = p.location_id AND e.datetime_ts BETWEEN date_trunc('day', p.datetime_ts) AND p.datetime_ts
       ) AS day_balance
FROM placed p
