WITH {hourly_warehouse}
SELECT CAST(r.ratecode_id AS INTEGER) AS ratecode_id, r.description, CAST(count(*) AS BIGINT) AS trip_count
FROM fact f JOIN rate r ON r.ratecode_sk = f.ratecode_sk GROUP BY 1, 2
