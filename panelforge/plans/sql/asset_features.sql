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
q AS (SELECT * FROM at_offset WHERE k <= 2),
pairs AS (
  SELECT a.cust_no, a.period,
         a.total_assets - b.total_assets AS total_assets_step,
         a.X7 - b.X7 AS X7_step,
         a.liquid_assets - b.liquid_assets AS liquid_assets_step
  FROM q a JOIN q b ON a.cust_no = b.cust_no
   AND b.period = (SELECT max(c.period) FROM q c WHERE c.cust_no = a.cust_no AND c.period < a.period)),
counted AS (SELECT * FROM pairs WHERE liquid_assets_step IS NOT NULL),
st AS (SELECT cust_no, max(total_assets) AS total_assets_max, max(X7) AS X7_max, max(liquid_assets) AS liquid_assets_max, min(total_assets) AS total_assets_min, min(X7) AS X7_min, min(liquid_assets) AS liquid_assets_min, avg(total_assets) AS total_assets_mean, avg(X7) AS X7_mean, avg(liquid_assets) AS liquid_assets_mean, stddev_samp(total_assets) AS total_assets_std, stddev_samp(X7) AS X7_std, stddev_samp(liquid_assets) AS liquid_assets_std FROM q GROUP BY cust_no),
sd AS (SELECT cust_no, avg(total_assets_step) AS total_assets_consist_diff_mean, max(total_assets_step) AS total_assets_consist_diff_max, min(total_assets_step) AS total_assets_consist_diff_min, stddev_samp(total_assets_step) AS total_assets_consist_diff_std, avg(X7_step) AS X7_consist_diff_mean, max(X7_step) AS X7_consist_diff_max, min(X7_step) AS X7_consist_diff_min, stddev_samp(X7_step) AS X7_consist_diff_std, avg(liquid_assets_step) AS liquid_assets_consist_diff_mean, max(liquid_assets_step) AS liquid_assets_consist_diff_max, min(liquid_assets_step) AS liquid_assets_consist_diff_min, stddev_samp(liquid_assets_step) AS liquid_assets_consist_diff_std FROM counted GROUP BY cust_no),
cur AS (SELECT * FROM at_offset WHERE k = 0)
SELECT cur.cust_no, cur.total_assets, cur.X7, cur.liquid_assets, CASE WHEN cur.total_assets + cur.X7 = 0 THEN NULL ELSE cur.X7 / (cur.total_assets + cur.X7) END AS debt_ratio, cur.total_assets - o1.total_assets AS total_assets_last_two_diff, cur.X7 - o1.X7 AS X7_last_two_diff, cur.liquid_assets - o1.liquid_assets AS liquid_assets_last_two_diff, cur.total_assets - o2.total_assets AS total_assets_start_end_diff, cur.X7 - o2.X7 AS X7_start_end_diff, cur.liquid_assets - o2.liquid_assets AS liquid_assets_start_end_diff, st.total_assets_max, st.X7_max, st.liquid_assets_max, st.total_assets_min, st.X7_min, st.liquid_assets_min, st.total_assets_mean, st.X7_mean, st.liquid_assets_mean, st.total_assets_std, st.X7_std, st.liquid_assets_std, cur.total_assets - o3.total_assets AS total_assets_quarter_diff, cur.X7 - o3.X7 AS X7_quarter_diff, cur.liquid_assets - o3.liquid_assets AS liquid_assets_quarter_diff, sd.total_assets_consist_diff_mean, sd.total_assets_consist_diff_max, sd.total_assets_consist_diff_min, sd.total_assets_consist_diff_std, sd.X7_consist_diff_mean, sd.X7_consist_diff_max, sd.X7_consist_diff_min, sd.X7_consist_diff_std, sd.liquid_assets_consist_diff_mean, sd.liquid_assets_consist_diff_max, sd.liquid_assets_consist_diff_min, sd.liquid_assets_consist_diff_std
FROM cur
LEFT JOIN (SELECT * FROM at_offset WHERE k = 1) o1 ON o1.cust_no = cur.cust_no
LEFT JOIN (SELECT * FROM at_offset WHERE k = 2) o2 ON o2.cust_no = cur.cust_no
LEFT JOIN (SELECT * FROM at_offset WHERE k = 3) o3 ON o3.cust_no = cur.cust_no
LEFT JOIN st ON st.cust_no = cur.cust_no
LEFT JOIN sd ON sd.cust_no = cur.cust_no
