WITH {hourly_warehouse}
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, CAST(count(*) AS BIGINT) AS trip_count
FROM clean
WHERE pulocationid IN (SELECT locationid FROM taxi_zones) AND dolocationid IN (SELECT locationid FROM taxi_zones)
  AND ratecodeid IN (1, 2, 3, 4, 5, 6, 99) AND payment_type IN (1, 2, 3, 4, 5, 6)
  AND vendorid IN (1, 2, 6, 7) AND store_and_fwd_flag IN ('Y', 'N')
GROUP BY 1
