WITH {hourly_warehouse}
SELECT * FROM loc
