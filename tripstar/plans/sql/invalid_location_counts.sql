WITH {hourly_warehouse}
SELECT CAST(count(*) FILTER (WHERE pulocationid IS NULL OR pulocationid NOT IN (SELECT locationid FROM taxi_zones)) AS BIGINT) AS invalid_pickup_ids,
       CAST(count(*) FILTER (WHERE dolocationid IS NULL OR dolocationid NOT IN (SELECT locationid FROM taxi_zones)) AS BIGINT) AS invalid_dropoff_ids
FROM dedup
