WITH assets_raw AS (SELECT DISTINCT * FROM asset_snapshots WHERE cust_no IS NOT NULL),
assets_newest AS (SELECT cust_no, month, max(loaded_at) AS loaded_at FROM assets_raw GROUP BY cust_no, month),
assets_at_newest AS (
  SELECT r.* FROM assets_raw r
  JOIN assets_newest n ON r.cust_no = n.cust_no AND r.month = n.month AND r.loaded_at = n.loaded_at),
assets_single AS (SELECT cust_no, month FROM assets_at_newest GROUP BY cust_no, month HAVING count(*) = 1),
assets AS (
  SELECT a.*, CASE WHEN a.month > 6 THEN a.month ELSE a.month + 12 END AS period
  FROM assets_at_newest a JOIN assets_single s ON a.cust_no = s.cust_no AND a.month = s.month),
pr AS (SELECT DISTINCT * FROM customer_profiles WHERE quarter = 'Q4' AND cust_no IN (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q4')),
dec AS (SELECT cust_no, X1 + X2 + X3 + X4 + X5 + X6 + X8 AS ta FROM assets WHERE month = 12)
SELECT CASE pr.I3 WHEN '普通客户' THEN 0 WHEN '黄金' THEN 1 WHEN '白金' THEN 2 WHEN '钻石' THEN 3 END AS I3, CASE WHEN pr.I2 > 0 AND pr.I2 <= 17 THEN 1 WHEN pr.I2 > 17 AND pr.I2 <= 29 THEN 2 WHEN pr.I2 > 29 AND pr.I2 <= 39 THEN 3 WHEN pr.I2 > 39 AND pr.I2 <= 49 THEN 4 WHEN pr.I2 > 49 AND pr.I2 <= 59 THEN 5 WHEN pr.I2 > 59 AND pr.I2 <= 100 THEN 6 END AS I2, count(*) AS customers, avg(dec.ta) AS mean_total_assets
FROM pr LEFT JOIN dec ON dec.cust_no = pr.cust_no GROUP BY 1, 2
