WITH deposits_raw AS (SELECT DISTINCT * FROM deposit_snapshots WHERE cust_no IS NOT NULL),
deposits_newest AS (SELECT cust_no, month, max(loaded_at) AS loaded_at FROM deposits_raw GROUP BY cust_no, month),
deposits_at_newest AS (
  SELECT r.* FROM deposits_raw r
  JOIN deposits_newest n ON r.cust_no = n.cust_no AND r.month = n.month AND r.loaded_at = n.loaded_at),
deposits_single AS (SELECT cust_no, month FROM deposits_at_newest GROUP BY cust_no, month HAVING count(*) = 1),
deposits AS (
  SELECT a.*, CASE WHEN a.month > 6 THEN a.month ELSE a.month + 12 END AS period
  FROM deposits_at_newest a JOIN deposits_single s ON a.cust_no = s.cust_no AND a.month = s.month),
p AS (SELECT cust_no, period, C1, C2 FROM deposits WHERE month IN (7, 8, 9, 10, 11, 12) AND cust_no IN (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q4')),
m AS (SELECT max(period) AS M FROM p),
at_offset AS (SELECT p.*, m.M - p.period AS k FROM p CROSS JOIN m)
SELECT cur.cust_no, cur.C1, cur.C2,
       cur.C1 - o1.C1 AS C1_last_two_diff, cur.C2 - o1.C2 AS C2_last_two_diff,
       cur.C1 - o2.C1 AS C1_start_end_diff, cur.C2 - o2.C2 AS C2_start_end_diff,
       cur.C1 - o3.C1 AS C1_quarter_diff, cur.C2 - o3.C2 AS C2_quarter_diff
FROM (SELECT * FROM at_offset WHERE k = 0) cur
LEFT JOIN (SELECT * FROM at_offset WHERE k = 1) o1 ON o1.cust_no = cur.cust_no
LEFT JOIN (SELECT * FROM at_offset WHERE k = 2) o2 ON o2.cust_no = cur.cust_no
LEFT JOIN (SELECT * FROM at_offset WHERE k = 3) o3 ON o3.cust_no = cur.cust_no
