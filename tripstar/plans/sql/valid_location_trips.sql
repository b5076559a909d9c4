WITH {hourly_warehouse}
SELECT * EXCLUDE (rn) FROM valid
