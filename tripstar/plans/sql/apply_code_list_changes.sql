WITH start(dimension, sk, code, description) AS (
    VALUES ('dim_ratecode', 1, '1', 'Standard rate'), ('dim_ratecode', 2, '2', 'JFK'), ('dim_ratecode', 3, '3', 'Newark'),
           ('dim_ratecode', 4, '4', 'Nassau or Westchester'), ('dim_ratecode', 5, '5', 'Negotiated fare'),
           ('dim_ratecode', 6, '6', 'Group ride'), ('dim_ratecode', 7, '99', 'Unknown'),
           ('dim_payment_type', 1, '1', 'Credit card'), ('dim_payment_type', 2, '2', 'Cash'),
           ('dim_payment_type', 3, '3', 'No charge'), ('dim_payment_type', 4, '4', 'Dispute'),
           ('dim_payment_type', 5, '5', 'Unknown'), ('dim_payment_type', 6, '6', 'Voided trip'),
           ('dim_vendor', 1, '1', 'Creative Mobile Technologies, LLC'), ('dim_vendor', 2, '2', 'VeriFone Inc'),
           ('dim_vendor', 3, '6', 'CMT Taxi'), ('dim_vendor', 4, '7', 'VeriFone Taxi'),
           ('dim_store_and_fwd_flag', 1, 'Y', 'Store and forward trip'),
           ('dim_store_and_fwd_flag', 2, 'N', 'Not a store and forward trip')
),
norm AS (
    SELECT CASE list_name WHEN 'ratecode' THEN 'dim_ratecode' WHEN 'payment_type' THEN 'dim_payment_type'
                          WHEN 'vendor' THEN 'dim_vendor' ELSE 'dim_store_and_fwd_flag' END AS dimension,
           CASE WHEN list_name IN ('ratecode', 'payment_type', 'vendor') THEN CAST(TRY_CAST(trim(code) AS INTEGER) AS VARCHAR)
                WHEN length(trim(code)) = 1 THEN trim(code) END AS code,
           description, batch_no, entry_no
    FROM code_entries WHERE list_name IN ('ratecode', 'payment_type', 'vendor', 'store_and_fwd_flag')
),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY dimension, code ORDER BY batch_no, entry_no) AS k FROM norm
        WHERE code IS NOT NULL AND code <> ''
          AND NOT EXISTS (SELECT 1 FROM start s WHERE s.dimension = norm.dimension AND s.code = norm.code))
    WHERE k = 1
),
added AS (
    SELECT f.dimension, (SELECT max(sk) FROM start s WHERE s.dimension = f.dimension)
               + row_number() OVER (PARTITION BY f.dimension ORDER BY batch_no, entry_no) AS sk,
           f.code, f.description
    FROM firsts f
)
SELECT dimension, CAST(sk AS BIGINT) AS sk, code, description FROM start
UNION ALL
SELECT dimension, CAST(sk AS BIGINT), code, description FROM added
