WITH r AS (SELECT DISTINCT cust_no FROM quarter_rosters WHERE quarter = 'Q4'),
l AS (SELECT DISTINCT cust_no, label FROM quarter_labels WHERE quarter = 'Q3')
SELECT r.cust_no, CAST(coalesce(l.label, 2) AS INTEGER) AS label_pre_q FROM r LEFT JOIN l ON l.cust_no = r.cust_no
