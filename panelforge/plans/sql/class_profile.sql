WITH lab AS (
  SELECT DISTINCT l.quarter, l.cust_no, l.label FROM quarter_labels l
  JOIN quarter_rosters r ON r.cust_no = l.cust_no AND r.quarter = l.quarter
  WHERE l.label IS NOT NULL AND l.quarter IN ('Q3', 'Q4')),
c AS (SELECT quarter, label, count(*) AS n FROM lab GROUP BY quarter, label),
t AS (SELECT quarter, sum(n) AS total, count(*) AS k FROM c GROUP BY quarter)
SELECT c.quarter, c.label, c.n, t.total / (t.k * c.n) AS weight FROM c JOIN t ON t.quarter = c.quarter
