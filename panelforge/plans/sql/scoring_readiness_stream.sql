WITH arrivals AS (
  SELECT 'asset' AS feed, cust_no, month, min(loaded_at) AS arrived FROM asset_snapshots GROUP BY cust_no, month
  UNION ALL
  SELECT 'deposit', cust_no, month, min(loaded_at) FROM deposit_snapshots GROUP BY cust_no, month
  UNION ALL
  SELECT 'behaviour', cust_no, month, min(loaded_at) FROM behaviour_snapshots GROUP BY cust_no, month),
complete AS (
  SELECT feed, cust_no, CASE WHEN count(*) = 3 THEN max(arrived) END AS arrived, count(*) AS months
  FROM arrivals WHERE month IN (1, 2, 3) GROUP BY feed, cust_no),
roster AS (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q1')
SELECT r.cust_no, a.arrived AS asset_at, d.arrived AS deposit_at, b.arrived AS behaviour_at,
       CASE WHEN a.arrived IS NOT NULL AND d.arrived IS NOT NULL AND b.arrived IS NOT NULL THEN greatest(a.arrived, d.arrived, b.arrived) END AS ready_at,
       CAST(9 - coalesce(a.months, 0) - coalesce(d.months, 0) - coalesce(b.months, 0) AS INT) AS open_months
FROM roster r
LEFT JOIN complete a ON a.cust_no = r.cust_no AND a.feed = 'asset'
LEFT JOIN complete d ON d.cust_no = r.cust_no AND d.feed = 'deposit'
LEFT JOIN complete b ON b.cust_no = r.cust_no AND b.feed = 'behaviour'
