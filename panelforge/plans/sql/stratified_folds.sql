WITH base AS (SELECT DISTINCT cust_no FROM life_events WHERE quarter = 'Q4' AND cust_no IN (SELECT cust_no FROM quarter_rosters WHERE quarter = 'Q4')),
lab AS (SELECT DISTINCT cust_no, label FROM quarter_labels WHERE quarter = 'Q4' AND label IS NOT NULL),
labelled AS (SELECT b.cust_no, l.label FROM base b JOIN lab l ON l.cust_no = b.cust_no),
ranked AS (
  SELECT cust_no, label,
         row_number() OVER (PARTITION BY label ORDER BY
           CAST(('0x' || substr(md5('2022:split:' || cust_no), 1, 15)) AS BIGINT), cust_no) - 1 AS r,
         count(*) OVER (PARTITION BY label) AS n
  FROM labelled),
assigned AS (
  SELECT cust_no, label,
         CASE WHEN r < n - floor(7 * n / 10) THEN 'test'
              WHEN r < n - floor(7 * n / 10) + floor(7 * floor(7 * n / 10) / 10) THEN 'train'
              ELSE 'valid' END AS split
  FROM ranked),
fr AS (
  SELECT cust_no, label,
         row_number() OVER (PARTITION BY label ORDER BY
           CAST(('0x' || substr(md5('2022:fold:' || cust_no), 1, 15)) AS BIGINT), cust_no) - 1 AS r,
         count(*) OVER (PARTITION BY label) AS n
  FROM assigned WHERE split = 'train')
SELECT cust_no, CAST(label AS INTEGER) AS label, CAST(floor(r * 5 / n) AS INTEGER) AS fold FROM fr
