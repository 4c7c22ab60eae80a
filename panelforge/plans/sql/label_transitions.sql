WITH lab AS (
  SELECT DISTINCT l.quarter, l.cust_no, l.label FROM quarter_labels l
  JOIN quarter_rosters r ON r.cust_no = l.cust_no AND r.quarter = l.quarter
  WHERE l.label IS NOT NULL AND l.quarter IN ('Q3', 'Q4')),
cur AS (SELECT cust_no, label FROM lab WHERE quarter = 'Q4'),
prev AS (SELECT DISTINCT cust_no, label FROM quarter_labels WHERE quarter = 'Q3'),
pairs AS (SELECT cur.cust_no, cur.label, prev.label AS label_pre_q FROM cur LEFT JOIN prev ON prev.cust_no = cur.cust_no)
SELECT CAST(coalesce(label_pre_q, 2) AS INTEGER) AS label_pre_q, label, count(*) AS n FROM pairs GROUP BY 1, 2
