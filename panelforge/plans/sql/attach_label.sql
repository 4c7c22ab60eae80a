WITH pr AS (SELECT DISTINCT cust_no FROM customer_profiles WHERE quarter = 'Q4' AND cust_no IN (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q4')),
l AS (SELECT DISTINCT cust_no, label FROM quarter_labels WHERE quarter = 'Q4')
SELECT pr.cust_no, l.label FROM pr LEFT JOIN l ON l.cust_no = pr.cust_no
