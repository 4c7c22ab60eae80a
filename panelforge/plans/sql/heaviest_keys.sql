SELECT * FROM (SELECT 'asset' AS feed, CAST(row_number() OVER (ORDER BY rows DESC, cust_no) AS INTEGER) AS rank, cust_no, rows,
       rows / (SELECT count(*) FROM asset_snapshots) AS share
FROM (SELECT cust_no, count(*) AS rows FROM asset_snapshots WHERE cust_no IS NOT NULL GROUP BY cust_no)
QUALIFY rank <= 5)
UNION ALL
SELECT * FROM (SELECT 'deposit' AS feed, CAST(row_number() OVER (ORDER BY rows DESC, cust_no) AS INTEGER) AS rank, cust_no, rows,
       rows / (SELECT count(*) FROM deposit_snapshots) AS share
FROM (SELECT cust_no, count(*) AS rows FROM deposit_snapshots WHERE cust_no IS NOT NULL GROUP BY cust_no)
QUALIFY rank <= 5)
UNION ALL
SELECT * FROM (SELECT 'behaviour' AS feed, CAST(row_number() OVER (ORDER BY rows DESC, cust_no) AS INTEGER) AS rank, cust_no, rows,
       rows / (SELECT count(*) FROM behaviour_snapshots) AS share
FROM (SELECT cust_no, count(*) AS rows FROM behaviour_snapshots WHERE cust_no IS NOT NULL GROUP BY cust_no)
QUALIFY rank <= 5)
