WITH assets_raw AS (SELECT DISTINCT * FROM asset_snapshots WHERE cust_no IS NOT NULL),
assets_newest AS (SELECT cust_no, month, max(loaded_at) AS loaded_at FROM assets_raw GROUP BY cust_no, month),
assets_at_newest AS (
  SELECT r.* FROM assets_raw r
  JOIN assets_newest n ON r.cust_no = n.cust_no AND r.month = n.month AND r.loaded_at = n.loaded_at),
assets_single AS (SELECT cust_no, month FROM assets_at_newest GROUP BY cust_no, month HAVING count(*) = 1),
assets AS (
  SELECT a.*, CASE WHEN a.month > 6 THEN a.month ELSE a.month + 12 END AS period
  FROM assets_at_newest a JOIN assets_single s ON a.cust_no = s.cust_no AND a.month = s.month),
p AS (
  SELECT cust_no, period, X1 + X2 + X3 + X4 + X5 + X6 + X8 AS total_assets, X7, X3 + X4 + X5 AS liquid_assets
  FROM assets WHERE month IN (7, 8, 9, 10, 11, 12) AND cust_no IN (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q4')),
m AS (SELECT max(period) AS M FROM p),
at_offset AS (SELECT p.*, m.M - p.period AS k FROM p CROSS JOIN m),
mv AS (
  SELECT cur.cust_no, cur.total_assets - o.total_assets AS total_assets_quarter_diff, cur.total_assets
  FROM (SELECT * FROM at_offset WHERE k = 0) cur JOIN (SELECT * FROM at_offset WHERE k = 3) o ON o.cust_no = cur.cust_no
  WHERE cur.total_assets - o.total_assets IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY total_assets_quarter_diff, cust_no) AS INTEGER) AS rank,
       cust_no, total_assets_quarter_diff, total_assets
FROM mv QUALIFY rank <= 100
