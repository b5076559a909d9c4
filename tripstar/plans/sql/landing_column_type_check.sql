WITH c AS (
    SELECT
        count(*) FILTER (WHERE passenger_count IS NOT NULL AND NOT isnan(passenger_count)
            AND (passenger_count <> floor(passenger_count) OR passenger_count < -2147483648 OR passenger_count > 2147483647)) AS passenger_count,
        count(*) FILTER (WHERE RatecodeID IS NOT NULL AND NOT isnan(RatecodeID)
            AND (RatecodeID <> floor(RatecodeID) OR RatecodeID < -2147483648 OR RatecodeID > 2147483647)) AS ratecodeid,
        count(*) FILTER (WHERE payment_type < -2147483648 OR payment_type > 2147483647) AS payment_type,
        count(*) FILTER (WHERE store_and_fwd_flag IS NOT NULL AND length(store_and_fwd_flag) <> 1) AS flag,
        count(*) FILTER (WHERE NOT isnan(fare_amount) AND abs(round(fare_amount, 2)) >= 100000000) AS fare_amount,
        count(*) FILTER (WHERE NOT isnan(extra) AND abs(round(extra, 2)) >= 100000000) AS extra,
        count(*) FILTER (WHERE NOT isnan(mta_tax) AND abs(round(mta_tax, 2)) >= 100000000) AS mta_tax,
        count(*) FILTER (WHERE NOT isnan(tip_amount) AND abs(round(tip_amount, 2)) >= 100000000) AS tip_amount,
        count(*) FILTER (WHERE NOT isnan(tolls_amount) AND abs(round(tolls_amount, 2)) >= 100000000) AS tolls_amount,
        count(*) FILTER (WHERE NOT isnan(improvement_surcharge) AND abs(round(improvement_surcharge, 2)) >= 100000000) AS improvement_surcharge,
        count(*) FILTER (WHERE NOT isnan(total_amount) AND abs(round(total_amount, 2)) >= 100000000) AS total_amount,
        count(*) FILTER (WHERE NOT isnan(congestion_surcharge) AND abs(round(congestion_surcharge, 2)) >= 100000000) AS congestion_surcharge,
        count(*) FILTER (WHERE NOT isnan(Airport_fee) AND abs(round(Airport_fee, 2)) >= 100000000) AS airport_fee,
        count(*) FILTER (WHERE NOT isnan(cbd_congestion_fee) AND abs(round(cbd_congestion_fee, 2)) >= 100000000) AS cbd_congestion_fee
    FROM landing_trips)
SELECT column_name, data_type, expected_type, CAST(failed_rows AS BIGINT) AS failed_rows FROM (
    SELECT 'vendorid' AS column_name, 'int' AS data_type, 'int' AS expected_type, 0 AS failed_rows
    UNION ALL SELECT 'tpep_pickup_datetime', 'timestamp_ntz', 'timestamp_ntz', 0
    UNION ALL SELECT 'tpep_dropoff_datetime', 'timestamp_ntz', 'timestamp_ntz', 0
    UNION ALL SELECT 'passenger_count', 'double', 'int', passenger_count FROM c
    UNION ALL SELECT 'trip_distance', 'double', 'double', 0
    UNION ALL SELECT 'ratecodeid', 'double', 'int', ratecodeid FROM c
    UNION ALL SELECT 'store_and_fwd_flag', 'string', 'string', flag FROM c
    UNION ALL SELECT 'pulocationid', 'int', 'int', 0
    UNION ALL SELECT 'dolocationid', 'int', 'int', 0
    UNION ALL SELECT 'payment_type', 'bigint', 'int', payment_type FROM c
    UNION ALL SELECT 'fare_amount', 'double', 'decimal(10,2)', fare_amount FROM c
    UNION ALL SELECT 'extra', 'double', 'decimal(10,2)', extra FROM c
    UNION ALL SELECT 'mta_tax', 'double', 'decimal(10,2)', mta_tax FROM c
    UNION ALL SELECT 'tip_amount', 'double', 'decimal(10,2)', tip_amount FROM c
    UNION ALL SELECT 'tolls_amount', 'double', 'decimal(10,2)', tolls_amount FROM c
    UNION ALL SELECT 'improvement_surcharge', 'double', 'decimal(10,2)', improvement_surcharge FROM c
    UNION ALL SELECT 'total_amount', 'double', 'decimal(10,2)', total_amount FROM c
    UNION ALL SELECT 'congestion_surcharge', 'double', 'decimal(10,2)', congestion_surcharge FROM c
    UNION ALL SELECT 'airport_fee', 'double', 'decimal(10,2)', airport_fee FROM c
    UNION ALL SELECT 'cbd_congestion_fee', 'double', 'decimal(10,2)', cbd_congestion_fee FROM c)
