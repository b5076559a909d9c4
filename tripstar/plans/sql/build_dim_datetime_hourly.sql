WITH {hourly_warehouse}
SELECT * FROM cal
