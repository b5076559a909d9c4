WITH {hourly_warehouse_dropoffs}
SELECT * EXCLUDE (pickup_ts) FROM fact
