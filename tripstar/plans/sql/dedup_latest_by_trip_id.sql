WITH {hourly_warehouse}
SELECT * EXCLUDE (rn), CAST(rn AS INTEGER) AS rn FROM dedup
