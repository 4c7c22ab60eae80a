WITH lab AS (
  SELECT DISTINCT l.quarter, l.cust_no, l.label FROM quarter_labels l
  JOIN quarter_rosters r ON r.cust_no = l.cust_no AND r.quarter = l.quarter
  WHERE l.label IS NOT NULL AND l.quarter IN ('Q3', 'Q4')),
cur AS (SELECT cust_no, label FROM lab WHERE quarter = 'Q4'),
prev AS (SELECT DISTINCT cust_no, label FROM quarter_labels WHERE quarter = 'Q3'),
pairs AS (SELECT cur.cust_no, cur.label, prev.label AS label_pre_q FROM cur LEFT JOIN prev ON prev.cust_no = cur.cust_no),
known AS (SELECT * FROM pairs WHERE label_pre_q IS NOT NULL),
n AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = label_pre_q) AS agree FROM known),
r AS (SELECT label AS k, count(*) AS c FROM known GROUP BY label),
p AS (SELECT label_pre_q AS k, count(*) AS c FROM known GROUP BY label_pre_q),
s AS (SELECT coalesce(sum(r.c * p.c), 0) AS s FROM r JOIN p ON r.k = p.k)
SELECT n.n, n.agree,
       CASE WHEN n.n * n.n = s.s THEN NULL ELSE (n.n * n.agree - s.s) * 1.0 / (n.n * n.n - s.s) END AS kappa
FROM n CROSS JOIN s
