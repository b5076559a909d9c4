WITH {hourly_warehouse}
SELECT CAST(pickup_ts AS DATE) AS trip_date, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(sum(fare_amount) AS DECIMAL(20,2)) AS fare_total, CAST(sum(tip_amount) AS DECIMAL(20,2)) AS tip_total,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_amount_total,
       CAST(avg(tip_percent) AS DOUBLE) AS avg_tip_percent
FROM fact GROUP BY 1
