WITH {hourly_warehouse}
SELECT * EXCLUDE (pickup_ts) FROM fact
