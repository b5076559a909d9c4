WITH {hourly_warehouse}
SELECT date, datetime_ts FROM cal ORDER BY datetime_ts LIMIT 10
