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
  FROM assets WHERE month IN (10, 11, 12, 1, 2, 3) AND cust_no IN (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q1')),
m AS (SELECT max(period) AS M FROM p),
at_offset AS (SELECT p.*, m.M - p.period AS k FROM p CROSS JOIN m),
q AS (SELECT * FROM at_offset WHERE k <= 2),
pairs AS (
  SELECT a.cust_no, a.period,
         a.total_assets - b.total_assets AS total_assets_step,
         a.X7 - b.X7 AS X7_step,
         a.liquid_assets - b.liquid_assets AS liquid_assets_step
  FROM q a JOIN q b ON a.cust_no = b.cust_no
   AND b.period = (SELECT max(c.period) FROM q c WHERE c.cust_no = a.cust_no AND c.period < a.period)),
counted AS (SELECT * FROM pairs )
SELECT q.cust_no, q.period, pairs.total_assets_step, pairs.X7_step, pairs.liquid_assets_step
FROM q LEFT JOIN pairs ON pairs.cust_no = q.cust_no AND pairs.period = q.period
