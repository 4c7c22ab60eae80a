WITH assets_raw AS (SELECT DISTINCT * FROM asset_snapshots WHERE cust_no IS NOT NULL),
assets_newest AS (SELECT cust_no, month, max(loaded_at) AS loaded_at FROM assets_raw GROUP BY cust_no, month),
assets_at_newest AS (
  SELECT r.* FROM assets_raw r
  JOIN assets_newest n ON r.cust_no = n.cust_no AND r.month = n.month AND r.loaded_at = n.loaded_at),
assets_single AS (SELECT cust_no, month FROM assets_at_newest GROUP BY cust_no, month HAVING count(*) = 1),
assets AS (
  SELECT a.*, CASE WHEN a.month > 6 THEN a.month ELSE a.month + 12 END AS period
  FROM assets_at_newest a JOIN assets_single s ON a.cust_no = s.cust_no AND a.month = s.month),
r AS (SELECT DISTINCT cust_no, quarter FROM quarter_rosters),
rows AS (SELECT a.* FROM assets a JOIN r ON r.cust_no = a.cust_no AND r.quarter = CASE WHEN a.month IN (7, 8, 9) THEN 'Q3' WHEN a.month IN (10, 11, 12) THEN 'Q4' WHEN a.month IN (1, 2, 3) THEN 'Q1' END)
SELECT month, count(*) AS customers, coalesce(sum(X1), 0) AS X1_sum, coalesce(sum(X2), 0) AS X2_sum, coalesce(sum(X3), 0) AS X3_sum, coalesce(sum(X4), 0) AS X4_sum, coalesce(sum(X5), 0) AS X5_sum, coalesce(sum(X6), 0) AS X6_sum, coalesce(sum(X7), 0) AS X7_sum, coalesce(sum(X8), 0) AS X8_sum, coalesce(sum(X1 + X2 + X3 + X4 + X5 + X6 + X8), 0) AS total_assets_sum
FROM rows GROUP BY month
