WITH {hourly_warehouse},
placed AS (
    SELECT borough, location_id, CAST(date_trunc('month', pickup_ts) AS DATE) AS pickup_month, total_amount
    FROM fact JOIN loc ON location_sk = pickup_location_sk
)
SELECT 3 AS level, borough, location_id, pickup_month, count(*) AS trip_count, sum(total_amount)::DECIMAL(20,2) AS total_amount_total
FROM placed GROUP BY ALL
UNION ALL SELECT 2, borough, location_id, NULL, count(*), sum(total_amount) FROM placed GROUP BY ALL
UNION ALL SELECT 1, borough, NULL, NULL, count(*), sum(total_amount) FROM placed GROUP BY ALL
UNION ALL SELECT 0, NULL, NULL, NULL, count(*), sum(total_amount) FROM placed HAVING count(*) > 0
