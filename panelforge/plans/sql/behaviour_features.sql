WITH behaviour_raw AS (SELECT DISTINCT * FROM behaviour_snapshots WHERE cust_no IS NOT NULL),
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
  FROM behaviour WHERE month IN (7, 8, 9, 10, 11, 12) AND cust_no IN (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q4')),
m AS (SELECT max(period) AS M FROM p),
at_offset AS (SELECT p.*, m.M - p.period AS k FROM p CROSS JOIN m),
qt AS (SELECT cust_no, coalesce(sum(turnover), 0) AS turnover_sum, avg(turnover) AS turnover_mean, coalesce(sum(B1), 0) AS B1_sum, avg(B1) AS B1_mean, coalesce(sum(B2), 0) AS B2_sum, avg(B2) AS B2_mean, coalesce(sum(B4), 0) AS B4_sum, avg(B4) AS B4_mean, coalesce(sum(net_inflow), 0) AS net_inflow_sum, avg(net_inflow) AS net_inflow_mean FROM at_offset WHERE k <= 2 GROUP BY cust_no),
hy AS (SELECT cust_no, coalesce(sum(turnover), 0) AS turnover_6m_sum, avg(turnover) AS turnover_6m_mean, max(turnover) AS turnover_6m_max, min(turnover) AS turnover_6m_min, stddev_samp(turnover) AS turnover_6m_std, coalesce(sum(B1), 0) AS B1_6m_sum, avg(B1) AS B1_6m_mean, max(B1) AS B1_6m_max, min(B1) AS B1_6m_min, stddev_samp(B1) AS B1_6m_std, coalesce(sum(B2), 0) AS B2_6m_sum, avg(B2) AS B2_6m_mean, max(B2) AS B2_6m_max, min(B2) AS B2_6m_min, stddev_samp(B2) AS B2_6m_std, coalesce(sum(B4), 0) AS B4_6m_sum, avg(B4) AS B4_6m_mean, max(B4) AS B4_6m_max, min(B4) AS B4_6m_min, stddev_samp(B4) AS B4_6m_std, coalesce(sum(net_inflow), 0) AS net_inflow_6m_sum, avg(net_inflow) AS net_inflow_6m_mean, max(net_inflow) AS net_inflow_6m_max, min(net_inflow) AS net_inflow_6m_min, stddev_samp(net_inflow) AS net_inflow_6m_std FROM at_offset GROUP BY cust_no),
cur AS (SELECT * FROM at_offset WHERE k = 0)
SELECT cur.cust_no, CAST(floor((epoch_us(TIMESTAMP '2020-01-01') - epoch_us(cur.B6)) / 86400000000.0) AS BIGINT) AS B6, cur.B7 - pre.B7 AS B7_q_diff,
       cur.B1, cur.B2, cur.B3, cur.B4, cur.B5, cur.B7, cur.turnover, cur.net_inflow,
       qt.turnover_sum, qt.turnover_mean, qt.B1_sum, qt.B1_mean, qt.B2_sum, qt.B2_mean, qt.B4_sum, qt.B4_mean, qt.net_inflow_sum, qt.net_inflow_mean, hy.turnover_6m_sum, hy.turnover_6m_mean, hy.turnover_6m_max, hy.turnover_6m_min, hy.turnover_6m_std, hy.B1_6m_sum, hy.B1_6m_mean, hy.B1_6m_max, hy.B1_6m_min, hy.B1_6m_std, hy.B2_6m_sum, hy.B2_6m_mean, hy.B2_6m_max, hy.B2_6m_min, hy.B2_6m_std, hy.B4_6m_sum, hy.B4_6m_mean, hy.B4_6m_max, hy.B4_6m_min, hy.B4_6m_std, hy.net_inflow_6m_sum, hy.net_inflow_6m_mean, hy.net_inflow_6m_max, hy.net_inflow_6m_min, hy.net_inflow_6m_std, cur.B7 / (qt.B1_sum + 0.0001) AS CTR
FROM cur
LEFT JOIN (SELECT * FROM at_offset WHERE k = 3) pre ON pre.cust_no = cur.cust_no
LEFT JOIN qt ON qt.cust_no = cur.cust_no
LEFT JOIN hy ON hy.cust_no = cur.cust_no
