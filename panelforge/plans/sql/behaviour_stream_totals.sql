WITH behaviour_raw AS (SELECT DISTINCT * FROM behaviour_snapshots WHERE cust_no IS NOT NULL),
behaviour_newest AS (SELECT cust_no, month, max(loaded_at) AS loaded_at FROM behaviour_raw GROUP BY cust_no, month),
behaviour_at_newest AS (
  SELECT r.* FROM behaviour_raw r
  JOIN behaviour_newest n ON r.cust_no = n.cust_no AND r.month = n.month AND r.loaded_at = n.loaded_at),
behaviour_single AS (SELECT cust_no, month FROM behaviour_at_newest GROUP BY cust_no, month HAVING count(*) = 1),
behaviour AS (
  SELECT a.*, CASE WHEN a.month > 6 THEN a.month ELSE a.month + 12 END AS period
  FROM behaviour_at_newest a JOIN behaviour_single s ON a.cust_no = s.cust_no AND a.month = s.month)
SELECT CASE WHEN month IN (7, 8, 9) THEN 'Q3' WHEN month IN (10, 11, 12) THEN 'Q4' WHEN month IN (1, 2, 3) THEN 'Q1' END AS quarter, cust_no, count(*) AS months,
       coalesce(sum(B1), 0) AS B1_sum, coalesce(sum(B2), 0) AS B2_sum, coalesce(sum(B4), 0) AS B4_sum,
       coalesce(sum(CASE WHEN B3 IS NOT NULL AND B5 IS NOT NULL THEN B3 + B5 END), 0) AS turnover_sum,
       coalesce(sum(CASE WHEN B3 IS NOT NULL AND B5 IS NOT NULL THEN B3 - B5 END), 0) AS net_inflow_sum
FROM behaviour WHERE month IN (1, 2, 3, 7, 8, 9, 10, 11, 12) GROUP BY 1, 2
