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
  FROM behaviour WHERE month IN (10, 11, 12, 1, 2, 3) AND cust_no IN (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q1')),
m AS (SELECT max(period) AS M FROM p),
at_offset AS (SELECT p.*, m.M - p.period AS k FROM p CROSS JOIN m)
SELECT cust_no, coalesce(sum(turnover), 0) AS turnover_sum, avg(turnover) AS turnover_mean, coalesce(sum(B1), 0) AS B1_sum, avg(B1) AS B1_mean, coalesce(sum(B2), 0) AS B2_sum, avg(B2) AS B2_mean, coalesce(sum(B4), 0) AS B4_sum, avg(B4) AS B4_mean, coalesce(sum(net_inflow), 0) AS net_inflow_sum, avg(net_inflow) AS net_inflow_mean FROM at_offset WHERE k <= 2 GROUP BY cust_no
