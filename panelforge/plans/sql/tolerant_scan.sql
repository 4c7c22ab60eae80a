SELECT 'asset' AS feed, r.month, coalesce(c.rows, 0) AS rows,
       CASE WHEN coalesce(c.rows, 0) > 0 THEN 'loaded' ELSE 'missing' END AS status
FROM (VALUES (4), (5), (6), (7), (8), (9), (10), (11), (12), (1), (2), (3)) AS r(month)
LEFT JOIN (SELECT month, count(*) AS rows FROM asset_snapshots GROUP BY month) c ON c.month = r.month
UNION ALL
SELECT 'deposit' AS feed, r.month, coalesce(c.rows, 0) AS rows,
       CASE WHEN coalesce(c.rows, 0) > 0 THEN 'loaded' ELSE 'missing' END AS status
FROM (VALUES (4), (5), (6), (7), (8), (9), (10), (11), (12), (1), (2), (3)) AS r(month)
LEFT JOIN (SELECT month, count(*) AS rows FROM deposit_snapshots GROUP BY month) c ON c.month = r.month
UNION ALL
SELECT 'behaviour' AS feed, r.month, coalesce(c.rows, 0) AS rows,
       CASE WHEN coalesce(c.rows, 0) > 0 THEN 'loaded' ELSE 'missing' END AS status
FROM (VALUES (4), (5), (6), (7), (8), (9), (10), (11), (12), (1), (2), (3)) AS r(month)
LEFT JOIN (SELECT month, count(*) AS rows FROM behaviour_snapshots GROUP BY month) c ON c.month = r.month
