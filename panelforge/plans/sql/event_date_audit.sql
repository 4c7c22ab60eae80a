SELECT 'Q3' AS quarter, 'E1' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E1 IS NULL) AS nulls,
  count(*) FILTER (WHERE E1 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E1 > TIMESTAMP '2019-10-01') AS too_late,
  count(*) FILTER (WHERE E1 >= TIMESTAMP '2015-03-28' AND E1 <= TIMESTAMP '2019-10-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q3')
UNION ALL
SELECT 'Q3' AS quarter, 'E2' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E2 IS NULL) AS nulls,
  count(*) FILTER (WHERE E2 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E2 > TIMESTAMP '2019-10-01') AS too_late,
  count(*) FILTER (WHERE E2 >= TIMESTAMP '2015-03-28' AND E2 <= TIMESTAMP '2019-10-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q3')
UNION ALL
SELECT 'Q3' AS quarter, 'E4' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E4 IS NULL) AS nulls,
  count(*) FILTER (WHERE E4 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E4 > TIMESTAMP '2019-10-01') AS too_late,
  count(*) FILTER (WHERE E4 >= TIMESTAMP '2015-03-28' AND E4 <= TIMESTAMP '2019-10-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q3')
UNION ALL
SELECT 'Q3' AS quarter, 'E5' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E5 IS NULL) AS nulls,
  count(*) FILTER (WHERE E5 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E5 > TIMESTAMP '2019-10-01') AS too_late,
  count(*) FILTER (WHERE E5 >= TIMESTAMP '2015-03-28' AND E5 <= TIMESTAMP '2019-10-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q3')
UNION ALL
SELECT 'Q3' AS quarter, 'E6' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E6 IS NULL) AS nulls,
  count(*) FILTER (WHERE E6 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E6 > TIMESTAMP '2019-10-01') AS too_late,
  count(*) FILTER (WHERE E6 >= TIMESTAMP '2015-03-28' AND E6 <= TIMESTAMP '2019-10-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q3')
UNION ALL
SELECT 'Q3' AS quarter, 'E10' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E10 IS NULL) AS nulls,
  count(*) FILTER (WHERE E10 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E10 > TIMESTAMP '2019-10-01') AS too_late,
  count(*) FILTER (WHERE E10 >= TIMESTAMP '2015-03-28' AND E10 <= TIMESTAMP '2019-10-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q3')
UNION ALL
SELECT 'Q3' AS quarter, 'E14' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E14 IS NULL) AS nulls,
  count(*) FILTER (WHERE E14 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E14 > TIMESTAMP '2019-10-01') AS too_late,
  count(*) FILTER (WHERE E14 >= TIMESTAMP '2015-03-28' AND E14 <= TIMESTAMP '2019-10-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q3')
UNION ALL
SELECT 'Q3' AS quarter, 'E16' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E16 IS NULL) AS nulls,
  count(*) FILTER (WHERE E16 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E16 > TIMESTAMP '2019-10-01') AS too_late,
  count(*) FILTER (WHERE E16 >= TIMESTAMP '2015-03-28' AND E16 <= TIMESTAMP '2019-10-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q3')
UNION ALL
SELECT 'Q3' AS quarter, 'E18' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E18 IS NULL) AS nulls,
  count(*) FILTER (WHERE E18 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E18 > TIMESTAMP '2019-10-01') AS too_late,
  count(*) FILTER (WHERE E18 >= TIMESTAMP '2015-03-28' AND E18 <= TIMESTAMP '2019-10-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q3')
UNION ALL
SELECT 'Q4' AS quarter, 'E1' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E1 IS NULL) AS nulls,
  count(*) FILTER (WHERE E1 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E1 > TIMESTAMP '2020-01-01') AS too_late,
  count(*) FILTER (WHERE E1 >= TIMESTAMP '2015-03-28' AND E1 <= TIMESTAMP '2020-01-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q4')
UNION ALL
SELECT 'Q4' AS quarter, 'E2' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E2 IS NULL) AS nulls,
  count(*) FILTER (WHERE E2 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E2 > TIMESTAMP '2020-01-01') AS too_late,
  count(*) FILTER (WHERE E2 >= TIMESTAMP '2015-03-28' AND E2 <= TIMESTAMP '2020-01-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q4')
UNION ALL
SELECT 'Q4' AS quarter, 'E4' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E4 IS NULL) AS nulls,
  count(*) FILTER (WHERE E4 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E4 > TIMESTAMP '2020-01-01') AS too_late,
  count(*) FILTER (WHERE E4 >= TIMESTAMP '2015-03-28' AND E4 <= TIMESTAMP '2020-01-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q4')
UNION ALL
SELECT 'Q4' AS quarter, 'E5' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E5 IS NULL) AS nulls,
  count(*) FILTER (WHERE E5 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E5 > TIMESTAMP '2020-01-01') AS too_late,
  count(*) FILTER (WHERE E5 >= TIMESTAMP '2015-03-28' AND E5 <= TIMESTAMP '2020-01-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q4')
UNION ALL
SELECT 'Q4' AS quarter, 'E6' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E6 IS NULL) AS nulls,
  count(*) FILTER (WHERE E6 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E6 > TIMESTAMP '2020-01-01') AS too_late,
  count(*) FILTER (WHERE E6 >= TIMESTAMP '2015-03-28' AND E6 <= TIMESTAMP '2020-01-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q4')
UNION ALL
SELECT 'Q4' AS quarter, 'E10' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E10 IS NULL) AS nulls,
  count(*) FILTER (WHERE E10 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E10 > TIMESTAMP '2020-01-01') AS too_late,
  count(*) FILTER (WHERE E10 >= TIMESTAMP '2015-03-28' AND E10 <= TIMESTAMP '2020-01-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q4')
UNION ALL
SELECT 'Q4' AS quarter, 'E14' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E14 IS NULL) AS nulls,
  count(*) FILTER (WHERE E14 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E14 > TIMESTAMP '2020-01-01') AS too_late,
  count(*) FILTER (WHERE E14 >= TIMESTAMP '2015-03-28' AND E14 <= TIMESTAMP '2020-01-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q4')
UNION ALL
SELECT 'Q4' AS quarter, 'E16' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E16 IS NULL) AS nulls,
  count(*) FILTER (WHERE E16 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E16 > TIMESTAMP '2020-01-01') AS too_late,
  count(*) FILTER (WHERE E16 >= TIMESTAMP '2015-03-28' AND E16 <= TIMESTAMP '2020-01-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q4')
UNION ALL
SELECT 'Q4' AS quarter, 'E18' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E18 IS NULL) AS nulls,
  count(*) FILTER (WHERE E18 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E18 > TIMESTAMP '2020-01-01') AS too_late,
  count(*) FILTER (WHERE E18 >= TIMESTAMP '2015-03-28' AND E18 <= TIMESTAMP '2020-01-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q4')
UNION ALL
SELECT 'Q1' AS quarter, 'E1' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E1 IS NULL) AS nulls,
  count(*) FILTER (WHERE E1 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E1 > TIMESTAMP '2020-04-01') AS too_late,
  count(*) FILTER (WHERE E1 >= TIMESTAMP '2015-03-28' AND E1 <= TIMESTAMP '2020-04-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q1')
UNION ALL
SELECT 'Q1' AS quarter, 'E2' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E2 IS NULL) AS nulls,
  count(*) FILTER (WHERE E2 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E2 > TIMESTAMP '2020-04-01') AS too_late,
  count(*) FILTER (WHERE E2 >= TIMESTAMP '2015-03-28' AND E2 <= TIMESTAMP '2020-04-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q1')
UNION ALL
SELECT 'Q1' AS quarter, 'E4' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E4 IS NULL) AS nulls,
  count(*) FILTER (WHERE E4 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E4 > TIMESTAMP '2020-04-01') AS too_late,
  count(*) FILTER (WHERE E4 >= TIMESTAMP '2015-03-28' AND E4 <= TIMESTAMP '2020-04-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q1')
UNION ALL
SELECT 'Q1' AS quarter, 'E5' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E5 IS NULL) AS nulls,
  count(*) FILTER (WHERE E5 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E5 > TIMESTAMP '2020-04-01') AS too_late,
  count(*) FILTER (WHERE E5 >= TIMESTAMP '2015-03-28' AND E5 <= TIMESTAMP '2020-04-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q1')
UNION ALL
SELECT 'Q1' AS quarter, 'E6' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E6 IS NULL) AS nulls,
  count(*) FILTER (WHERE E6 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E6 > TIMESTAMP '2020-04-01') AS too_late,
  count(*) FILTER (WHERE E6 >= TIMESTAMP '2015-03-28' AND E6 <= TIMESTAMP '2020-04-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q1')
UNION ALL
SELECT 'Q1' AS quarter, 'E10' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E10 IS NULL) AS nulls,
  count(*) FILTER (WHERE E10 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E10 > TIMESTAMP '2020-04-01') AS too_late,
  count(*) FILTER (WHERE E10 >= TIMESTAMP '2015-03-28' AND E10 <= TIMESTAMP '2020-04-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q1')
UNION ALL
SELECT 'Q1' AS quarter, 'E14' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E14 IS NULL) AS nulls,
  count(*) FILTER (WHERE E14 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E14 > TIMESTAMP '2020-04-01') AS too_late,
  count(*) FILTER (WHERE E14 >= TIMESTAMP '2015-03-28' AND E14 <= TIMESTAMP '2020-04-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q1')
UNION ALL
SELECT 'Q1' AS quarter, 'E16' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E16 IS NULL) AS nulls,
  count(*) FILTER (WHERE E16 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E16 > TIMESTAMP '2020-04-01') AS too_late,
  count(*) FILTER (WHERE E16 >= TIMESTAMP '2015-03-28' AND E16 <= TIMESTAMP '2020-04-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q1')
UNION ALL
SELECT 'Q1' AS quarter, 'E18' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE E18 IS NULL) AS nulls,
  count(*) FILTER (WHERE E18 < TIMESTAMP '2015-03-28') AS too_early,
  count(*) FILTER (WHERE E18 > TIMESTAMP '2020-04-01') AS too_late,
  count(*) FILTER (WHERE E18 >= TIMESTAMP '2015-03-28' AND E18 <= TIMESTAMP '2020-04-01') AS valid
FROM (SELECT DISTINCT * FROM life_events WHERE quarter = 'Q1')
