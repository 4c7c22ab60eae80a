SELECT 'asset' AS feed, CAST(loaded_at AS DATE) AS delivery_date, count(*) AS rows,
       count(DISTINCT cust_no) AS customers, count(DISTINCT month) AS months
FROM asset_snapshots GROUP BY 2
UNION ALL
SELECT 'deposit' AS feed, CAST(loaded_at AS DATE) AS delivery_date, count(*) AS rows,
       count(DISTINCT cust_no) AS customers, count(DISTINCT month) AS months
FROM deposit_snapshots GROUP BY 2
UNION ALL
SELECT 'behaviour' AS feed, CAST(loaded_at AS DATE) AS delivery_date, count(*) AS rows,
       count(DISTINCT cust_no) AS customers, count(DISTINCT month) AS months
FROM behaviour_snapshots GROUP BY 2
