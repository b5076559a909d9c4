WITH t AS (SELECT count(*) AS n FROM landing_trips),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM landing_trips))
SELECT CAST(t.n AS BIGINT) AS total_rows, CAST(d.n AS BIGINT) AS distinct_rows, CAST(t.n - d.n AS BIGINT) AS repeated_rows
FROM t, d
