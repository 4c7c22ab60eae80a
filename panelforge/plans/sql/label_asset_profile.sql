WITH assets_raw AS (SELECT DISTINCT * FROM asset_snapshots WHERE cust_no IS NOT NULL),
assets_newest AS (SELECT cust_no, month, max(loaded_at) AS loaded_at FROM assets_raw GROUP BY cust_no, month),
assets_at_newest AS (
  SELECT r.* FROM assets_raw r
  JOIN assets_newest n ON r.cust_no = n.cust_no AND r.month = n.month AND r.loaded_at = n.loaded_at),
assets_single AS (SELECT cust_no, month FROM assets_at_newest GROUP BY cust_no, month HAVING count(*) = 1),
assets AS (
  SELECT a.*, CASE WHEN a.month > 6 THEN a.month ELSE a.month + 12 END AS period
  FROM assets_at_newest a JOIN assets_single s ON a.cust_no = s.cust_no AND a.month = s.month),
behaviour_raw AS (SELECT DISTINCT * FROM behaviour_snapshots WHERE cust_no IS NOT NULL),
behaviour_newest AS (SELECT cust_no, month, max(loaded_at) AS loaded_at FROM behaviour_raw GROUP BY cust_no, month),
behaviour_at_newest AS (
  SELECT r.* FROM behaviour_raw r
  JOIN behaviour_newest n ON r.cust_no = n.cust_no AND r.month = n.month AND r.loaded_at = n.loaded_at),
behaviour_single AS (SELECT cust_no, month FROM behaviour_at_newest GROUP BY cust_no, month HAVING count(*) = 1),
behaviour AS (
  SELECT a.*, CASE WHEN a.month > 6 THEN a.month ELSE a.month + 12 END AS period
  FROM behaviour_at_newest a JOIN behaviour_single s ON a.cust_no = s.cust_no AND a.month = s.month),
lab AS (
  SELECT DISTINCT l.quarter, l.cust_no, l.label FROM quarter_labels l
  JOIN quarter_rosters r ON r.cust_no = l.cust_no AND r.quarter = l.quarter
  WHERE l.label IS NOT NULL AND l.quarter IN ('Q3', 'Q4'))
SELECT 'Q3' AS quarter, l.label, count(*) AS customers, avg(a.ta) AS mean_total_assets, avg(b.logins) AS mean_logins
FROM (SELECT * FROM lab WHERE quarter = 'Q3') l
LEFT JOIN (SELECT cust_no, X1 + X2 + X3 + X4 + X5 + X6 + X8 AS ta FROM assets WHERE month = 9) a ON a.cust_no = l.cust_no
LEFT JOIN (SELECT cust_no, coalesce(sum(B1), 0) AS logins FROM behaviour WHERE month IN (7, 8, 9) GROUP BY cust_no) b
  ON b.cust_no = l.cust_no
GROUP BY l.label
UNION ALL
SELECT 'Q4' AS quarter, l.label, count(*) AS customers, avg(a.ta) AS mean_total_assets, avg(b.logins) AS mean_logins
FROM (SELECT * FROM lab WHERE quarter = 'Q4') l
LEFT JOIN (SELECT cust_no, X1 + X2 + X3 + X4 + X5 + X6 + X8 AS ta FROM assets WHERE month = 12) a ON a.cust_no = l.cust_no
LEFT JOIN (SELECT cust_no, coalesce(sum(B1), 0) AS logins FROM behaviour WHERE month IN (10, 11, 12) GROUP BY cust_no) b
  ON b.cust_no = l.cust_no
GROUP BY l.label
