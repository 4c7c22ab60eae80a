SELECT 'I1' AS field, I1 AS raw, count(*) AS rows, CASE I1 WHEN '男性' THEN 1 WHEN '女性' THEN 0 END AS code
FROM customer_profiles GROUP BY I1
UNION ALL
SELECT 'I3' AS field, I3 AS raw, count(*) AS rows, CASE I3 WHEN '普通客户' THEN 0 WHEN '黄金' THEN 1 WHEN '白金' THEN 2 WHEN '钻石' THEN 3 END AS code
FROM customer_profiles GROUP BY I3
