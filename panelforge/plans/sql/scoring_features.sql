SELECT m.cust_no, m.E15, m.E17, m.E1_diff, m.E2_diff, coalesce(m.E4_diff, 99999) AS E4_diff, coalesce(m.E5_diff, 99999) AS E5_diff, m.E6_diff, m.E10_diff, m.E14_diff, coalesce(m.E16_diff, 99999) AS E16_diff, coalesce(m.E18_diff, 99999) AS E18_diff, b.B6, b.B7_q_diff, b.B1, b.B2, b.B3, b.B4, b.B5, b.B7, b.turnover, b.net_inflow, b.turnover_sum, b.turnover_mean, b.B1_sum, b.B1_mean, b.B2_sum, b.B2_mean, b.B4_sum, b.B4_mean, b.net_inflow_sum, b.net_inflow_mean, b.turnover_6m_sum, b.turnover_6m_mean, b.turnover_6m_max, b.turnover_6m_min, b.turnover_6m_std, b.B1_6m_sum, b.B1_6m_mean, b.B1_6m_max, b.B1_6m_min, b.B1_6m_std, b.B2_6m_sum, b.B2_6m_mean, b.B2_6m_max, b.B2_6m_min, b.B2_6m_std, b.B4_6m_sum, b.B4_6m_mean, b.B4_6m_max, b.B4_6m_min, b.B4_6m_std, b.net_inflow_6m_sum, b.net_inflow_6m_mean, b.net_inflow_6m_max, b.net_inflow_6m_min, b.net_inflow_6m_std, b.CTR, d.C1, d.C2, d.C1_last_two_diff, d.C2_last_two_diff, d.C1_start_end_diff, d.C2_start_end_diff, d.C1_quarter_diff, d.C2_quarter_diff, a.total_assets, a.X7, a.liquid_assets, a.debt_ratio, a.total_assets_last_two_diff, a.X7_last_two_diff, a.liquid_assets_last_two_diff, a.total_assets_start_end_diff, a.X7_start_end_diff, a.liquid_assets_start_end_diff, a.total_assets_max, a.X7_max, a.liquid_assets_max, a.total_assets_min, a.X7_min, a.liquid_assets_min, a.total_assets_mean, a.X7_mean, a.liquid_assets_mean, a.total_assets_std, a.X7_std, a.liquid_assets_std, a.total_assets_quarter_diff, a.X7_quarter_diff, a.liquid_assets_quarter_diff, a.total_assets_consist_diff_mean, a.total_assets_consist_diff_max, a.total_assets_consist_diff_min, a.total_assets_consist_diff_std, a.X7_consist_diff_mean, a.X7_consist_diff_max, a.X7_consist_diff_min, a.X7_consist_diff_std, a.liquid_assets_consist_diff_mean, a.liquid_assets_consist_diff_max, a.liquid_assets_consist_diff_min, a.liquid_assets_consist_diff_std, CAST(coalesce(h.label_pre_q, 2) AS INTEGER) AS label_pre_q, p.I1, p.I2, p.I3, p.I6, p.I16, p.I18, p.I20
FROM (WITH ev AS (
  SELECT DISTINCT * FROM life_events WHERE quarter = 'Q1' AND cust_no IN (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q1'))
SELECT cust_no, E15, E17, CASE WHEN E1 >= TIMESTAMP '2015-03-28' AND E1 <= TIMESTAMP '2020-04-01' THEN CAST(floor((epoch_us(TIMESTAMP '2020-04-01') - epoch_us(E1)) / 86400000000.0) AS BIGINT) END AS E1_diff, CASE WHEN E2 >= TIMESTAMP '2015-03-28' AND E2 <= TIMESTAMP '2020-04-01' THEN CAST(floor((epoch_us(TIMESTAMP '2020-04-01') - epoch_us(E2)) / 86400000000.0) AS BIGINT) END AS E2_diff, CASE WHEN E4 >= TIMESTAMP '2015-03-28' AND E4 <= TIMESTAMP '2020-04-01' THEN CAST(floor((epoch_us(TIMESTAMP '2020-04-01') - epoch_us(E4)) / 86400000000.0) AS BIGINT) END AS E4_diff, CASE WHEN E5 >= TIMESTAMP '2015-03-28' AND E5 <= TIMESTAMP '2020-04-01' THEN CAST(floor((epoch_us(TIMESTAMP '2020-04-01') - epoch_us(E5)) / 86400000000.0) AS BIGINT) END AS E5_diff, CASE WHEN E6 >= TIMESTAMP '2015-03-28' AND E6 <= TIMESTAMP '2020-04-01' THEN CAST(floor((epoch_us(TIMESTAMP '2020-04-01') - epoch_us(E6)) / 86400000000.0) AS BIGINT) END AS E6_diff, CASE WHEN E10 >= TIMESTAMP '2015-03-28' AND E10 <= TIMESTAMP '2020-04-01' THEN CAST(floor((epoch_us(TIMESTAMP '2020-04-01') - epoch_us(E10)) / 86400000000.0) AS BIGINT) END AS E10_diff, CASE WHEN E14 >= TIMESTAMP '2015-03-28' AND E14 <= TIMESTAMP '2020-04-01' THEN CAST(floor((epoch_us(TIMESTAMP '2020-04-01') - epoch_us(E14)) / 86400000000.0) AS BIGINT) END AS E14_diff, CASE WHEN E16 >= TIMESTAMP '2015-03-28' AND E16 <= TIMESTAMP '2020-04-01' THEN CAST(floor((epoch_us(TIMESTAMP '2020-04-01') - epoch_us(E16)) / 86400000000.0) AS BIGINT) END AS E16_diff, CASE WHEN E18 >= TIMESTAMP '2015-03-28' AND E18 <= TIMESTAMP '2020-04-01' THEN CAST(floor((epoch_us(TIMESTAMP '2020-04-01') - epoch_us(E18)) / 86400000000.0) AS BIGINT) END AS E18_diff
FROM ev) m
LEFT JOIN (WITH behaviour_raw AS (SELECT DISTINCT * FROM behaviour_snapshots WHERE cust_no IS NOT NULL),
behaviour_newest AS (SELECT cust_no, month, max(loaded_at) AS loaded_at FROM behaviour_raw GROUP BY cust_no, month),
behaviour_at_newest AS (
  SELECT r.* FROM behaviour_raw r
  JOIN behaviour_newest n ON r.cust_no = n.cust_no AND r.month = n.month AND r.loaded_at = n.loaded_at),
behaviour_single AS (SELECT cust_no, month FROM behaviour_at_newest GROUP BY cust_no, month HAVING count(*) = 1),
behaviour AS (
  SELECT a.*, CASE WHEN a.month > 6 THEN a.month ELSE a.month + 12 END AS period
  FROM behaviour_at_newest a JOIN behaviour_single s ON a.cust_no = s.cust_no AND a.month = s.month),
p AS (
  SELECT cust_no, period, B1, B2, B3, B4, B5, B6, B7, B3 + B5 AS turnover, B3 - B5 AS net_inflow
  FROM behaviour WHERE month IN (10, 11, 12, 1, 2, 3) AND cust_no IN (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q1')),
m AS (SELECT max(period) AS M FROM p),
at_offset AS (SELECT p.*, m.M - p.period AS k FROM p CROSS JOIN m),
qt AS (SELECT cust_no, coalesce(sum(turnover), 0) AS turnover_sum, avg(turnover) AS turnover_mean, coalesce(sum(B1), 0) AS B1_sum, avg(B1) AS B1_mean, coalesce(sum(B2), 0) AS B2_sum, avg(B2) AS B2_mean, coalesce(sum(B4), 0) AS B4_sum, avg(B4) AS B4_mean, coalesce(sum(net_inflow), 0) AS net_inflow_sum, avg(net_inflow) AS net_inflow_mean FROM at_offset WHERE k <= 2 GROUP BY cust_no),
hy AS (SELECT cust_no, coalesce(sum(turnover), 0) AS turnover_6m_sum, avg(turnover) AS turnover_6m_mean, max(turnover) AS turnover_6m_max, min(turnover) AS turnover_6m_min, stddev_samp(turnover) AS turnover_6m_std, coalesce(sum(B1), 0) AS B1_6m_sum, avg(B1) AS B1_6m_mean, max(B1) AS B1_6m_max, min(B1) AS B1_6m_min, stddev_samp(B1) AS B1_6m_std, coalesce(sum(B2), 0) AS B2_6m_sum, avg(B2) AS B2_6m_mean, max(B2) AS B2_6m_max, min(B2) AS B2_6m_min, stddev_samp(B2) AS B2_6m_std, coalesce(sum(B4), 0) AS B4_6m_sum, avg(B4) AS B4_6m_mean, max(B4) AS B4_6m_max, min(B4) AS B4_6m_min, stddev_samp(B4) AS B4_6m_std, coalesce(sum(net_inflow), 0) AS net_inflow_6m_sum, avg(net_inflow) AS net_inflow_6m_mean, max(net_inflow) AS net_inflow_6m_max, min(net_inflow) AS net_inflow_6m_min, stddev_samp(net_inflow) AS net_inflow_6m_std FROM at_offset GROUP BY cust_no),
cur AS (SELECT * FROM at_offset WHERE k = 0)
SELECT cur.cust_no, CAST(floor((epoch_us(TIMESTAMP '2020-04-01') - epoch_us(cur.B6)) / 86400000000.0) AS BIGINT) AS B6, cur.B7 - pre.B7 AS B7_q_diff,
       cur.B1, cur.B2, cur.B3, cur.B4, cur.B5, cur.B7, cur.turnover, cur.net_inflow,
       qt.turnover_sum, qt.turnover_mean, qt.B1_sum, qt.B1_mean, qt.B2_sum, qt.B2_mean, qt.B4_sum, qt.B4_mean, qt.net_inflow_sum, qt.net_inflow_mean, hy.turnover_6m_sum, hy.turnover_6m_mean, hy.turnover_6m_max, hy.turnover_6m_min, hy.turnover_6m_std, hy.B1_6m_sum, hy.B1_6m_mean, hy.B1_6m_max, hy.B1_6m_min, hy.B1_6m_std, hy.B2_6m_sum, hy.B2_6m_mean, hy.B2_6m_max, hy.B2_6m_min, hy.B2_6m_std, hy.B4_6m_sum, hy.B4_6m_mean, hy.B4_6m_max, hy.B4_6m_min, hy.B4_6m_std, hy.net_inflow_6m_sum, hy.net_inflow_6m_mean, hy.net_inflow_6m_max, hy.net_inflow_6m_min, hy.net_inflow_6m_std, cur.B7 / (qt.B1_sum + 0.0001) AS CTR
FROM cur
LEFT JOIN (SELECT * FROM at_offset WHERE k = 3) pre ON pre.cust_no = cur.cust_no
LEFT JOIN qt ON qt.cust_no = cur.cust_no
LEFT JOIN hy ON hy.cust_no = cur.cust_no) b ON b.cust_no = m.cust_no
LEFT JOIN (WITH deposits_raw AS (SELECT DISTINCT * FROM deposit_snapshots WHERE cust_no IS NOT NULL),
deposits_newest AS (SELECT cust_no, month, max(loaded_at) AS loaded_at FROM deposits_raw GROUP BY cust_no, month),
deposits_at_newest AS (
  SELECT r.* FROM deposits_raw r
  JOIN deposits_newest n ON r.cust_no = n.cust_no AND r.month = n.month AND r.loaded_at = n.loaded_at),
deposits_single AS (SELECT cust_no, month FROM deposits_at_newest GROUP BY cust_no, month HAVING count(*) = 1),
deposits AS (
  SELECT a.*, CASE WHEN a.month > 6 THEN a.month ELSE a.month + 12 END AS period
  FROM deposits_at_newest a JOIN deposits_single s ON a.cust_no = s.cust_no AND a.month = s.month),
p AS (SELECT cust_no, period, C1, C2 FROM deposits WHERE month IN (10, 11, 12, 1, 2, 3) AND cust_no IN (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q1')),
m AS (SELECT max(period) AS M FROM p),
at_offset AS (SELECT p.*, m.M - p.period AS k FROM p CROSS JOIN m)
SELECT cur.cust_no, cur.C1, cur.C2,
       cur.C1 - o1.C1 AS C1_last_two_diff, cur.C2 - o1.C2 AS C2_last_two_diff,
       cur.C1 - o2.C1 AS C1_start_end_diff, cur.C2 - o2.C2 AS C2_start_end_diff,
       cur.C1 - o3.C1 AS C1_quarter_diff, cur.C2 - o3.C2 AS C2_quarter_diff
FROM (SELECT * FROM at_offset WHERE k = 0) cur
LEFT JOIN (SELECT * FROM at_offset WHERE k = 1) o1 ON o1.cust_no = cur.cust_no
LEFT JOIN (SELECT * FROM at_offset WHERE k = 2) o2 ON o2.cust_no = cur.cust_no
LEFT JOIN (SELECT * FROM at_offset WHERE k = 3) o3 ON o3.cust_no = cur.cust_no) d ON d.cust_no = m.cust_no
LEFT JOIN (WITH assets_raw AS (SELECT DISTINCT * FROM asset_snapshots WHERE cust_no IS NOT NULL),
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
LEFT JOIN sd ON sd.cust_no = cur.cust_no) a ON a.cust_no = m.cust_no
LEFT JOIN (WITH r AS (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q1'),
l AS (SELECT DISTINCT cust_no, label FROM quarter_labels WHERE quarter = 'Q4')
SELECT r.cust_no, CAST(coalesce(l.label, 2) AS INTEGER) AS label_pre_q FROM r LEFT JOIN l ON l.cust_no = r.cust_no) h ON h.cust_no = m.cust_no
LEFT JOIN (WITH pr AS (
  SELECT DISTINCT * FROM customer_profiles WHERE quarter = 'Q1' AND cust_no IN (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q1'))
SELECT cust_no, CASE I1 WHEN '男性' THEN 1 WHEN '女性' THEN 0 END AS I1, CASE WHEN I2 > 0 AND I2 <= 17 THEN 1 WHEN I2 > 17 AND I2 <= 29 THEN 2 WHEN I2 > 29 AND I2 <= 39 THEN 3 WHEN I2 > 39 AND I2 <= 49 THEN 4 WHEN I2 > 49 AND I2 <= 59 THEN 5 WHEN I2 > 59 AND I2 <= 100 THEN 6 END AS I2, CASE I3 WHEN '普通客户' THEN 0 WHEN '黄金' THEN 1 WHEN '白金' THEN 2 WHEN '钻石' THEN 3 END AS I3, I6, I16, I18, I20 FROM pr) p ON p.cust_no = m.cust_no
