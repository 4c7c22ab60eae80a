SELECT 'Q3' AS from_quarter, 'Q4' AS to_quarter,
  (SELECT count(*) FROM (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q3' INTERSECT SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q4')) AS stayed,
  (SELECT count(*) FROM (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q4' EXCEPT SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q3')) AS joined,
  (SELECT count(*) FROM (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q3' EXCEPT SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q4')) AS departed
UNION ALL
SELECT 'Q4' AS from_quarter, 'Q1' AS to_quarter,
  (SELECT count(*) FROM (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q4' INTERSECT SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q1')) AS stayed,
  (SELECT count(*) FROM (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q1' EXCEPT SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q4')) AS joined,
  (SELECT count(*) FROM (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q4' EXCEPT SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q1')) AS departed
