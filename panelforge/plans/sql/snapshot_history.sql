WITH delivered AS (SELECT DISTINCT * FROM asset_snapshots WHERE cust_no IS NOT NULL),
moments AS (SELECT cust_no, month, loaded_at, count(*) AS n FROM delivered GROUP BY cust_no, month, loaded_at),
spans AS (
  SELECT m.cust_no, m.month, m.loaded_at, m.n,
         (SELECT min(later.loaded_at) FROM moments later
          WHERE later.cust_no = m.cust_no AND later.month = m.month AND later.loaded_at > m.loaded_at) AS valid_to
  FROM moments m)
SELECT d.cust_no, d.month, CAST(CASE WHEN d.month > 6 THEN d.month ELSE d.month + 12 END AS INT) AS period,
       X1, X2, X3, X4, X5, X6, X7, X8, d.loaded_at AS valid_from, s.valid_to
FROM delivered d
JOIN spans s ON d.cust_no = s.cust_no AND d.month = s.month AND d.loaded_at = s.loaded_at
WHERE s.n = 1
