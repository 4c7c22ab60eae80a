SELECT * FROM (
  WITH d AS (SELECT *, count(*) AS copies FROM asset_snapshots WHERE cust_no IS NOT NULL GROUP BY ALL),
  newest AS (SELECT cust_no, month, max(loaded_at) AS newest FROM d GROUP BY cust_no, month),
  tied AS (
    SELECT d.cust_no, d.month, count(*) AS n FROM d JOIN newest n ON n.cust_no = d.cust_no AND n.month = d.month
    WHERE d.loaded_at = n.newest GROUP BY d.cust_no, d.month),
  classified AS (
    SELECT d.month, d.copies,
           CASE WHEN t.n > 1 THEN 'conflicting' WHEN d.loaded_at = n.newest THEN 'kept' ELSE 'superseded' END AS reason
    FROM d JOIN newest n ON n.cust_no = d.cust_no AND n.month = d.month
    JOIN tied t ON t.cust_no = d.cust_no AND t.month = d.month),
  per_month AS (
    SELECT month, sum(copies - 1) AS exact_repeat,
           count(*) FILTER (WHERE reason = 'superseded') AS superseded,
           count(*) FILTER (WHERE reason = 'conflicting') AS conflicting,
           count(*) FILTER (WHERE reason = 'kept') AS rows_kept
    FROM classified GROUP BY month),
  reads AS (SELECT month, count(*) AS rows_read, count(*) FILTER (WHERE cust_no IS NULL) AS null_key FROM asset_snapshots GROUP BY month)
  SELECT 'asset' AS feed, reads.month, reads.rows_read, reads.null_key,
         coalesce(p.exact_repeat, 0) AS exact_repeat, coalesce(p.superseded, 0) AS superseded,
         coalesce(p.conflicting, 0) AS conflicting, coalesce(p.rows_kept, 0) AS rows_kept
  FROM reads LEFT JOIN per_month p ON p.month = reads.month)
UNION ALL
SELECT * FROM (
  WITH d AS (SELECT *, count(*) AS copies FROM deposit_snapshots WHERE cust_no IS NOT NULL GROUP BY ALL),
  newest AS (SELECT cust_no, month, max(loaded_at) AS newest FROM d GROUP BY cust_no, month),
  tied AS (
    SELECT d.cust_no, d.month, count(*) AS n FROM d JOIN newest n ON n.cust_no = d.cust_no AND n.month = d.month
    WHERE d.loaded_at = n.newest GROUP BY d.cust_no, d.month),
  classified AS (
    SELECT d.month, d.copies,
           CASE WHEN t.n > 1 THEN 'conflicting' WHEN d.loaded_at = n.newest THEN 'kept' ELSE 'superseded' END AS reason
    FROM d JOIN newest n ON n.cust_no = d.cust_no AND n.month = d.month
    JOIN tied t ON t.cust_no = d.cust_no AND t.month = d.month),
  per_month AS (
    SELECT month, sum(copies - 1) AS exact_repeat,
           count(*) FILTER (WHERE reason = 'superseded') AS superseded,
           count(*) FILTER (WHERE reason = 'conflicting') AS conflicting,
           count(*) FILTER (WHERE reason = 'kept') AS rows_kept
    FROM classified GROUP BY month),
  reads AS (SELECT month, count(*) AS rows_read, count(*) FILTER (WHERE cust_no IS NULL) AS null_key FROM deposit_snapshots GROUP BY month)
  SELECT 'deposit' AS feed, reads.month, reads.rows_read, reads.null_key,
         coalesce(p.exact_repeat, 0) AS exact_repeat, coalesce(p.superseded, 0) AS superseded,
         coalesce(p.conflicting, 0) AS conflicting, coalesce(p.rows_kept, 0) AS rows_kept
  FROM reads LEFT JOIN per_month p ON p.month = reads.month)
UNION ALL
SELECT * FROM (
  WITH d AS (SELECT *, count(*) AS copies FROM behaviour_snapshots WHERE cust_no IS NOT NULL GROUP BY ALL),
  newest AS (SELECT cust_no, month, max(loaded_at) AS newest FROM d GROUP BY cust_no, month),
  tied AS (
    SELECT d.cust_no, d.month, count(*) AS n FROM d JOIN newest n ON n.cust_no = d.cust_no AND n.month = d.month
    WHERE d.loaded_at = n.newest GROUP BY d.cust_no, d.month),
  classified AS (
    SELECT d.month, d.copies,
           CASE WHEN t.n > 1 THEN 'conflicting' WHEN d.loaded_at = n.newest THEN 'kept' ELSE 'superseded' END AS reason
    FROM d JOIN newest n ON n.cust_no = d.cust_no AND n.month = d.month
    JOIN tied t ON t.cust_no = d.cust_no AND t.month = d.month),
  per_month AS (
    SELECT month, sum(copies - 1) AS exact_repeat,
           count(*) FILTER (WHERE reason = 'superseded') AS superseded,
           count(*) FILTER (WHERE reason = 'conflicting') AS conflicting,
           count(*) FILTER (WHERE reason = 'kept') AS rows_kept
    FROM classified GROUP BY month),
  reads AS (SELECT month, count(*) AS rows_read, count(*) FILTER (WHERE cust_no IS NULL) AS null_key FROM behaviour_snapshots GROUP BY month)
  SELECT 'behaviour' AS feed, reads.month, reads.rows_read, reads.null_key,
         coalesce(p.exact_repeat, 0) AS exact_repeat, coalesce(p.superseded, 0) AS superseded,
         coalesce(p.conflicting, 0) AS conflicting, coalesce(p.rows_kept, 0) AS rows_kept
  FROM reads LEFT JOIN per_month p ON p.month = reads.month)
