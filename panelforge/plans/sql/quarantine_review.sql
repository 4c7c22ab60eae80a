-- Rows without a customer, and customers whose latest delivery of a month holds different rows.
SELECT 'asset' AS feed, month, CAST(NULL AS VARCHAR) AS cust_no, 'null_key' AS reason, count(*) AS rows, max(loaded_at) AS last_loaded_at, CAST(NULL AS VARCHAR) AS disputed
FROM asset_snapshots WHERE cust_no IS NULL GROUP BY month
UNION ALL
SELECT 'asset', month, cust_no, 'conflict', any_value(n), loaded_at,
       concat_ws(',', CASE WHEN count(DISTINCT coalesce(X1::VARCHAR, 'none')) > 1 THEN 'X1' END,
           CASE WHEN count(DISTINCT coalesce(X2::VARCHAR, 'none')) > 1 THEN 'X2' END,
           CASE WHEN count(DISTINCT coalesce(X3::VARCHAR, 'none')) > 1 THEN 'X3' END,
           CASE WHEN count(DISTINCT coalesce(X4::VARCHAR, 'none')) > 1 THEN 'X4' END,
           CASE WHEN count(DISTINCT coalesce(X5::VARCHAR, 'none')) > 1 THEN 'X5' END,
           CASE WHEN count(DISTINCT coalesce(X6::VARCHAR, 'none')) > 1 THEN 'X6' END,
           CASE WHEN count(DISTINCT coalesce(X7::VARCHAR, 'none')) > 1 THEN 'X7' END,
           CASE WHEN count(DISTINCT coalesce(X8::VARCHAR, 'none')) > 1 THEN 'X8' END)
FROM (SELECT *, max(loaded_at) OVER w AS last, count(*) OVER w AS n FROM (SELECT DISTINCT * FROM asset_snapshots WHERE cust_no IS NOT NULL) WINDOW w AS (PARTITION BY cust_no, month))
WHERE loaded_at = last GROUP BY month, cust_no, loaded_at HAVING count(*) > 1
UNION ALL
SELECT 'deposit' AS feed, month, CAST(NULL AS VARCHAR) AS cust_no, 'null_key' AS reason, count(*) AS rows, max(loaded_at) AS last_loaded_at, CAST(NULL AS VARCHAR) AS disputed
FROM deposit_snapshots WHERE cust_no IS NULL GROUP BY month
UNION ALL
SELECT 'deposit', month, cust_no, 'conflict', any_value(n), loaded_at,
       concat_ws(',', CASE WHEN count(DISTINCT coalesce(C1::VARCHAR, 'none')) > 1 THEN 'C1' END,
           CASE WHEN count(DISTINCT coalesce(C2::VARCHAR, 'none')) > 1 THEN 'C2' END)
FROM (SELECT *, max(loaded_at) OVER w AS last, count(*) OVER w AS n FROM (SELECT DISTINCT * FROM deposit_snapshots WHERE cust_no IS NOT NULL) WINDOW w AS (PARTITION BY cust_no, month))
WHERE loaded_at = last GROUP BY month, cust_no, loaded_at HAVING count(*) > 1
UNION ALL
SELECT 'behaviour' AS feed, month, CAST(NULL AS VARCHAR) AS cust_no, 'null_key' AS reason, count(*) AS rows, max(loaded_at) AS last_loaded_at, CAST(NULL AS VARCHAR) AS disputed
FROM behaviour_snapshots WHERE cust_no IS NULL GROUP BY month
UNION ALL
SELECT 'behaviour', month, cust_no, 'conflict', any_value(n), loaded_at,
       concat_ws(',', CASE WHEN count(DISTINCT coalesce(B1::VARCHAR, 'none')) > 1 THEN 'B1' END,
           CASE WHEN count(DISTINCT coalesce(B2::VARCHAR, 'none')) > 1 THEN 'B2' END,
           CASE WHEN count(DISTINCT coalesce(B3::VARCHAR, 'none')) > 1 THEN 'B3' END,
           CASE WHEN count(DISTINCT coalesce(B4::VARCHAR, 'none')) > 1 THEN 'B4' END,
           CASE WHEN count(DISTINCT coalesce(B5::VARCHAR, 'none')) > 1 THEN 'B5' END,
           CASE WHEN count(DISTINCT coalesce(B6::VARCHAR, 'none')) > 1 THEN 'B6' END,
           CASE WHEN count(DISTINCT coalesce(B7::VARCHAR, 'none')) > 1 THEN 'B7' END)
FROM (SELECT *, max(loaded_at) OVER w AS last, count(*) OVER w AS n FROM (SELECT DISTINCT * FROM behaviour_snapshots WHERE cust_no IS NOT NULL) WINDOW w AS (PARTITION BY cust_no, month))
WHERE loaded_at = last GROUP BY month, cust_no, loaded_at HAVING count(*) > 1
